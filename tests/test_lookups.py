"""Lookups read only what they need and agree with each other."""

from __future__ import annotations

from cograph.operators import lookups
from cograph.plans import queries
from cograph.sources.store import GraphStore

from .conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_literal_lookups_push_the_name_to_the_scan(spark):
    where = folder("sf0.01")
    store = GraphStore.over(spark, where)
    plan = _plan(lookups.vertex_lookup(store.log("entities"), "Marta Vengholm"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Marta Vengholm)]" in plan
    edges = _plan(lookups.neighbor_lookup(store.log("relations"), "Marta Vengholm", "both"))
    assert "EqualTo(src,Marta Vengholm)" in edges and "EqualTo(dst,Marta Vengholm)" in edges


def test_literal_and_list_lookups_agree(spark):
    where = folder("sf0.01")
    store = GraphStore.over(spark, where)
    names = queries.watch(spark, where)
    by_list = {(r.name, r.neighbor, r.weight) for r in lookups.neighbors(store.log("relations"), names, "both").collect()}
    by_name = set()
    for row in names.collect():
        by_name |= {(r.name, r.neighbor, r.weight) for r in lookups.neighbor_lookup(store.log("relations"), row.name, "both").collect()}
    assert by_list == by_name


def test_top_neighbors_rank_without_gaps(spark):
    rows = queries.top_neighbors(spark, folder("sf0.01")).collect()
    per = {}
    for r in rows:
        per.setdefault(r.name, []).append((r.rank, r.weight))
    for ranks in per.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert [w for _, w in ranks] == sorted((w for _, w in ranks), reverse=True)
