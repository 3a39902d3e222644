"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Links for each task; few links need few tasks, which leave few files between the steps.
TASK_LINKS = 1 << 16


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Each task first links the nodes that it has to the smallest they lead to, which
    leaves at most one link for each.  Then two steps alternate until nothing
    changes and connect what the tasks have found: each node links its larger
    neighbours, then itself and its smaller ones, to the smallest node it sees.
    The number of rounds grows with the logarithm of the longest path, and no task
    holds many more than :data:`TASK_LINKS` links, however large a component is.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        """Links of every neighbour to the smallest of its node's neighbours, the node included."""
        lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
        return pairs.join(lowest, "a").coalesce(tasks)

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of a task's nodes to the smallest node that its links lead to."""
        lead: dict = {}

        def root(node):
            while lead.setdefault(node, node) != node:
                lead[node] = node = lead[lead[node]]
            return node

        for batch in batches:
            for b, a in zip(*(batch.column(c).to_pylist() for c in ("b", "a"))):
                low, high = sorted((root(a), root(b)))
                lead[high] = low
        found = [(root(node), node) for node in list(lead) if root(node) != node]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], node_type) for i in (0, 1)], ["b", "a"])

    def observed(links: DataFrame) -> tuple[DataFrame, dict]:
        """The distinct links in a checkpoint, with their number and checksum."""
        # Observed while the table is written, which saves a shuffle a round.
        seen = Observation()
        checksum = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("checksum")
        links = links.where("a != b").select("a", "b").distinct().observe(seen, F.count("*").alias("n"), checksum)
        return links.coalesce(tasks).checkpoint(), seen.get

    # Spark 4.1 can't plan the union below over columns that are never null.
    links = links.select(*(F.nullif(c, F.lit(None)).alias(c) for c in ("a", "b")))
    links = links.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).where("a != b")
    tasks = 1 + links.count() // TASK_LINKS
    node_type = to_arrow_type(links.schema["a"].dataType)
    links, before = observed(links.coalesce(tasks).mapInArrow(forest, links.schema))
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).where("a != b")
        small = hang(large)
        links = small.select("a", F.col("lowest").alias("b")).union(small.select(F.col("b").alias("a"), F.col("lowest").alias("b")))
        links, state = observed(links)
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
