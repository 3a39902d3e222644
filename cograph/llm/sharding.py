"""Balanced shards through virtual slots.

A record's key hashes to one of a fixed number of slots, and a small versioned
table maps slots to shards.  Data moves between shards only when an edit of
that table moves a slot, so readers need the table's version, never a list of
records.  Rebalancing weighs the slots by their bytes and edits the map: a slot
stays where it is while its shard has room, and the rest go, largest first, to
the shard with the least load.

Everything here is DataFrame code.  Only the slot table, whose rows are the
constant number of slots, is ever gathered in one row or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(*key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; null keys count as values of their own."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: slots dealt in turn to shards ``0 .. shards - 1``."""
    return spark.range(slots).select(
        F.lit(1).alias("version"), F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def rebalance(current: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, edited so that every shard of ``0 .. shards - 1`` holds about the same bytes.

    ``weights`` has ``(slot, bytes)`` for the slots in use.  Slots are taken from
    the heaviest to the lightest.  One keeps its shard while that shard stays
    within its fair share; the rest then go one by one to the least loaded shard.
    Slots of shards that no longer exist always move.
    """
    row = (
        current.join(F.broadcast(weights), "slot", "left")
        .select("version", F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "slot", "shard").alias("s"))
        .agg(
            (F.max("version") + 1).alias("version"),
            F.sort_array(F.collect_list("s"), asc=False).alias("slots"),
            F.ceil(F.sum("s.bytes") / shards).alias("share"),
        )
    )
    stay = f"""aggregate(slots,
        named_struct('load', array_repeat(0L, {shards}), 'stay', filter(slots, s -> false), 'go', filter(slots, s -> false)),
        (a, s) -> IF(s.shard < {shards} AND coalesce(get(a.load, s.shard) + s.bytes <= share, false),
            named_struct('load', transform(a.load, (l, i) -> IF(i = s.shard, l + s.bytes, l)),
                         'stay', a.stay || array(s), 'go', a.go),
            named_struct('load', a.load, 'stay', a.stay, 'go', a.go || array(s))))"""
    lightest = "CAST(array_position(a.load, array_min(a.load)) - 1 AS INT)"
    go = f"""aggregate(k.go, named_struct('load', k.load, 'slots', k.stay),
        (a, s) -> named_struct(
            'load', transform(a.load, (l, i) -> IF(i = {lightest}, l + s.bytes, l)),
            'slots', a.slots || array(named_struct('bytes', s.bytes, 'slot', s.slot, 'shard', {lightest})))).slots"""
    return (
        row.select("version", F.expr(stay).alias("k"))
        .select("version", F.expr(go).alias("slots"))
        .select("version", F.explode("slots").alias("s"))
        .select("version", "s.slot", "s.shard")
    )


def assign(records: DataFrame, shards: int, size: str = "size", slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Puts every record into a shard so that shard sizes are nearly equal: ``(placed, slot_map)``.

    ``placed`` has the records' columns plus ``virtual_slot``, ``shard`` and
    ``place``, the record's gapless position from 0 within its shard.
    ``slot_map`` has both versions of the map, the even one and the balanced one
    in force; save it to find a record's shard later or to edit it further.

    Records are whole rows: pass keys, sizes and digests, not texts.  Equal rows
    are counted before they are shuffled, so no number of repeats burdens a
    slot, and each gets a place of its own.
    """
    columns = records.columns
    counted = records.withColumn("virtual_slot", slot_of(*columns, slots=slots)).groupBy("virtual_slot", *columns)
    counted = counted.agg(F.count("*").alias("copies"))
    per_slot = counted.groupBy(F.col("virtual_slot").alias("slot")).agg(
        F.sum(F.col(size) * F.col("copies")).alias("bytes"), F.sum("copies").alias("rows")
    )
    even = first_map(records.sparkSession, shards, slots)
    balanced = rebalance(even, per_slot.select("slot", "bytes"), shards)

    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slot.join(F.broadcast(balanced), "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    before = Window.partitionBy("virtual_slot").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        counted.withColumn("before", F.coalesce(F.sum("copies").over(before), F.lit(0)))
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("first", F.col("start") + F.col("before"))
        .select(*columns, "virtual_slot", "shard", F.explode(F.expr("sequence(first, first + copies - 1)")).alias("place"))
    )
    return placed, even.union(balanced)
