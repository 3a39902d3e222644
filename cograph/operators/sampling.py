"""The first ``n`` edges in endpoint order, at any ``n``.

The edges are range-partitioned and sorted, cut from lineage with a reliable
checkpoint (so the range bounds cannot change between the count and the cut),
counted per partition, and whole partitions are kept plus a prefix of the one
where the ``n``-th row falls.  No task ever merges the samples of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_edges(edges: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows of ``edges`` ordered by ``src`` then ``dst`` (UTF-8 byte order)."""
    if n < 0:
        raise ValueError("n must not be negative")
    spark = edges.sparkSession
    ordered = (
        edges.repartitionByRange("src", "dst")
        .sortWithinPartitions("src", "dst")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # One row per partition: bounded by the partition count, not by the data.
    counts = sorted(
        (r["_part"], r["rows"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows")).collect()
    )
    before, total = [], 0
    for part, rows in counts:
        before.append((part, total))
        total += rows
    offsets = spark.createDataFrame(before, "_part int, _before bigint")
    index = F.col("_before") + (F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .where(index < F.lit(n))
        .drop("_part", "_row", "_before")
    )
