"""How many links lie between people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators.communities import simple_edges


def degrees_of_separation(names: DataFrame, edges: DataFrame) -> DataFrame:
    """``(watched, name, hops)``: everyone reachable from each of ``names.name``, with the fewest links between.

    All searches advance together, and each round follows only the links of those
    reached in the one before.  As links work both ways, these lead back at most one
    round, so new names are told apart by the last two rounds alone.  It ends when
    nobody new is reached.  Names without links give no rows.
    """
    simple = simple_edges(edges)
    links = simple.union(simple.select("b", "a")).checkpoint()
    start = names.select("name").distinct().join(links.select(F.col("a").alias("name")), "name", "left_semi")
    latest = start.select(F.col("name").alias("watched"), "name", F.lit(0).alias("hops")).checkpoint()
    rounds, before = [latest], latest
    while not latest.isEmpty():
        onward = latest.join(links, latest["name"] == links["a"]).select("watched", F.col("b").alias("name")).distinct()
        known = latest.union(before).select("watched", "name")
        before, latest = latest, onward.join(known, ["watched", "name"], "left_anti").withColumn("hops", F.lit(len(rounds))).checkpoint()
        rounds.append(latest)
    found = rounds[0]
    for more in rounds[1:-1]:
        found = found.union(more)
    return found
