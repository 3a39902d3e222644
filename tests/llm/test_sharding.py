"""Shards through virtual slots: balance, gapless places and small edits of the slot map."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cograph.llm import sharding


def test_every_row_has_its_own_place_and_shards_weigh_alike(spark):
    rows = [(i, 10 + i * 7919 % 400) for i in range(3000)] + [(None, 5)] * 700 + [(7, 90)] * 300
    placed, slot_map = sharding.assign(spark.createDataFrame(rows, "id long, size long"), 5)
    got = placed.collect()
    assert Counter((r.id, r["size"]) for r in got) == Counter(rows)
    load, places = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r["size"]
        places[r.shard].append(r.place)
    assert set(load) == set(range(5))
    assert max(load.values()) - min(load.values()) < 27_000  # the weight of one slot: equal rows share it
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    in_force = {r.slot: r.shard for r in slot_map.where("version = 2").collect()}
    assert len(in_force) == sharding.SLOTS
    assert all(in_force[r.virtual_slot] == r.shard for r in got)


def test_rebalancing_moves_few_slots_and_can_add_or_drop_shards(spark):
    weights = spark.range(64).select(F.col("id").cast("int").alias("slot"), (F.col("id") % 7 + 20).alias("bytes"))
    even = sharding.first_map(spark, 4, slots=64)
    before = {r.slot: r.shard for r in even.collect()}

    def edited(shards):
        rows = sharding.rebalance(even, weights, shards).collect()
        assert {r.version for r in rows} == {2}
        return {r.slot: r.shard for r in rows}

    same, grown, shrunk = edited(4), edited(5), edited(3)
    assert len(same) == len(grown) == len(shrunk) == 64
    assert sum(same[s] != before[s] for s in same) <= 4
    moved = [s for s in grown if grown[s] != before[s]]
    assert len(moved) <= 64 // 5 + 4 and Counter(grown.values())[4] >= 10
    assert set(shrunk.values()) == {0, 1, 2}


def test_no_rows_give_no_places(spark):
    placed, slot_map = sharding.assign(spark.createDataFrame([], "id long, size long"), 3)
    assert placed.count() == 0
    assert slot_map.count() == 2 * sharding.SLOTS
