"""A bit table of fixed size that tells tasks which hashes may matter.

It costs the same for any number of hashes and can only err by letting through
too much, so a join on the exact values follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table; at most a 64th as many rows reach Spark's driver.
BITS = 1 << 24


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """Which slots a ``bigint`` column of hashes uses."""
    at = F.shiftright(F.col(column).bitwiseAND(F.lit(BITS - 1)), 6)
    bit = F.expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")
    table = np.zeros(BITS >> 6, np.int64)
    for slot, bits in hashes.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).collect():
        table[slot] = bits
    return table.view(np.uint64)


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose slots are used."""
    slot = hashes & np.uint64(BITS - 1)
    return np.flatnonzero((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))


def rows_listed(rows: DataFrame, column: str, table: np.ndarray, wanted: bool = True) -> DataFrame:
    """The rows whose ``bigint`` hash in ``column`` has a used slot, or the others.

    Both parts together are all rows, so what is known of a few can be joined to
    these alone, while the others pass without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.full(len(batch), not wanted)
            keep[listed(table, batch.column(column).to_numpy().view(np.uint64))] = wanted
            yield batch.filter(pa.array(keep))

    return rows.mapInArrow(run, rows.schema)


def drop_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents less those whose ``doc_id`` and ``text_hash`` are in ``gone``; only likely ones are shuffled."""
    gone = gone.select("doc_id", "text_hash").distinct().withColumn("key", F.xxhash64("doc_id", "text_hash")).checkpoint()
    # The user's columns travel in one, so that none can clash.
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    table = bit_table(gone, "key")
    same = (
        (F.col("d.key") == F.col("g.key"))
        & F.col("d.row.doc_id").eqNullSafe(F.col("g.doc_id"))
        & (F.xxhash64("d.row.text") == F.col("g.text_hash"))
    )
    left = rows_listed(packed, "key", table).alias("d").join(gone.alias("g"), same, "left_anti")
    return left.union(rows_listed(packed, "key", table, wanted=False)).select("row.*")
