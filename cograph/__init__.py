"""Co-mention graphs of news records on Spark.

Records become typed tables and positioned mentions (``operators.records``);
mentions close to each other in one record become weighted, undirected edges
(``operators.graph``); a Parquet graph store keeps vertices and edges as write
logs (``sources.store``); batch jobs and streams update it (``plans.batch``,
``streaming``); lookups, samples, triangle statistics, communities and SimHash
fingerprints read it (``operators``).
"""
