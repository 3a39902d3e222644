"""Co-mention graph construction on hand-sized records."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cograph.operators import graph as g
from cograph.plans import batch

from .records import mentions_record, record

# Invented records covering the proximity rules.
ROWS = [
    (1, mentions_record("r1", "Bob,600;Alice,0;Carol,1000;Alice,1001")),
    (2, mentions_record("r2", "Alice,10;;Bob,20;")),
    (3, mentions_record("r3", "Dave,5;Dave,50")),
    (4, mentions_record("r4", "Erin,0;Frank,1001")),
    (5, "r5\ta\tb\tc\td"),
    (6, mentions_record("r6", "Carol,7;Bob,7")),
    (7, mentions_record("r7", "Erin,0;Alice,999")),
]


def _raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, "seq bigint, value string")


def test_edges_follow_the_distance_rules(spark):
    graph = g.records_to_graph(_raw(spark))
    edges = {(r.src, r.dst): r.weight for r in graph.edges.collect()}
    assert edges == {("Alice", "Bob"): 3, ("Alice", "Carol"): 2, ("Alice", "Erin"): 1, ("Bob", "Carol"): 2}
    names = {r.name for r in graph.vertices.collect()}
    assert names == {"Alice", "Bob", "Carol", "Dave", "Erin", "Frank"}
    assert all(r.community == r.name and r.fullrun is False for r in graph.vertices.collect())


def test_batch_stats_counts_mentions_and_pairs(spark):
    row = batch.batch_stats(_raw(spark)).first()
    assert (row.records, row.mentions, row.pairs) == (7, 14, 8)


def test_pruned_graph_and_lookups(spark):
    graph = g.records_to_graph(_raw(spark))
    pruned = {(r.src, r.dst) for r in g.prune_edges(graph.edges).collect()}
    assert pruned == {("Alice", "Bob"), ("Alice", "Carol"), ("Bob", "Carol")}


def test_appending_a_batch(spark):
    graph = g.records_to_graph(_raw(spark))
    extra = g.records_to_graph(_raw(spark, [(8, mentions_record("r8", "Alice,0;Zoe,10;Bob,20"))]))
    merged = g.append_graph(graph, extra)
    edges = {(r.src, r.dst): r.weight for r in merged.edges.collect()}
    assert edges[("Alice", "Bob")] == 4 and edges[("Alice", "Zoe")] == 1 and edges[("Bob", "Zoe")] == 1
    assert len(edges) == 6
    assert merged.vertices.count() == 7


def test_equal_offsets_and_orientation(spark):
    pairs = g.proximity_pairs(g.mention_lists(_raw(spark, [ROWS[5]])))
    row = pairs.first()
    assert (row.pos_a, row.pos_b, row.name_a, row.name_b) == (0, 1, "Carol", "Bob")
    edge = g.canonical_edges(pairs).first()
    assert (edge.src, edge.dst) == ("Bob", "Carol")


def test_order_mentions_sorts_by_offset_then_position(spark):
    lists = g.mention_lists(_raw(spark, [(1, mentions_record("r", "B,5;A,1;C,5"))]))
    row = g.order_mentions(lists).first()
    assert [(m.name, m.offset) for m in row.mentions] == [("A", 1), ("B", 5), ("C", 5)]


def _brute_force(mentions, distance):
    out = Counter()
    for (pa, a), (pb, b) in combinations(enumerate(mentions), 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= distance:
            out[(min(a[0], b[0]), max(a[0], b[0]))] += 1
    return out


names = st.sampled_from(["Ana", "Bo", "bo", "Bo ", "Zoë", "Ωmega", "Łukasz"])
mention = st.tuples(names, st.integers(min_value=-50, max_value=3000))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(mention, max_size=12), min_size=1, max_size=4))
def test_pairing_methods_match_brute_force(spark, recs):
    rows = [(i, mentions_record(f"r{i}", ";".join(f"{n},{o}" for n, o in ms))) for i, ms in enumerate(recs)]
    lists = g.mention_lists(_raw(spark, rows))
    expected = Counter()
    for ms in recs:
        expected.update(_brute_force(ms, 1000))
    for method, limit in (("array", 0), ("join", 0), ("auto", 5)):
        got = Counter()
        for r in g.edge_weights(g.proximity_pairs(lists, method=method, array_limit=limit)).collect():
            got[(r.src, r.dst)] = r.weight
        assert got == expected, method
    assert all(src.encode() < dst.encode() for src, dst in expected)
    # The order of items in the field does not matter.
    reversed_rows = [(i, mentions_record(f"r{i}", ";".join(f"{n},{o}" for n, o in reversed(ms)))) for i, ms in enumerate(recs)]
    again = Counter()
    for r in g.records_to_graph(_raw(spark, reversed_rows)).edges.collect():
        again[(r.src, r.dst)] = r.weight
    assert again == expected


def test_repeated_lines_count_twice(spark):
    line = mentions_record("r", "A,0;B,10")
    edges = g.records_to_graph(_raw(spark, [(1, line), (2, line)])).edges.collect()
    assert [(r.src, r.dst, r.weight) for r in edges] == [("A", "B", 2)]


def test_strict_mode_rejects_bad_items(spark):
    import pytest
    from pyspark.errors import PySparkException

    raw = _raw(spark, [(1, record("r", {12: "Smith, Jr,40;Ann,5"}))])
    with pytest.raises((PySparkException, Exception)):
        g.records_to_graph(raw).edges.collect()
    dropped = g.records_to_graph(raw, on_error="drop").vertices.select(F.col("name")).collect()
    assert [r.name for r in dropped] == ["Ann"]


def test_graph_building_shuffles_only_for_dedup_and_edge_counts(spark):
    from cograph.operators import records as rec

    raw = _raw(spark).withColumn("ts", F.current_timestamp())
    plan = g.records_to_graph(rec.distinct_records(raw)).edges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan
    assert "partial_count" in plan
