"""The graph store: column-wise vertex resolution, counter edges, batches and samples."""

from __future__ import annotations

import io
import zipfile

from cograph.operators import graph as g
from cograph.plans import batch
from cograph.sources.store import GraphStore, resolve_vertices, upsert_vertices
from cograph.streaming import updates as u

from .conftest import folder
from .records import mentions_record


def _vertices(store):
    return {r.name: (r.community, r.comm2, r.fullrun) for r in store.vertices().collect()}


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


def test_upsert_sequence(spark, scratch):
    store = GraphStore(spark, scratch)
    store.create_tables()
    archives = spark.createDataFrame([("a.zip", _zip([("x.txt", mentions_record("r1", "Alice,0") + "\n")]))], "path string, content binary")
    batch.bulk_load(store, archives)
    assert _vertices(store) == {"Alice": ("Alice", None, False)}

    labels = spark.createDataFrame([("Alice", "Bob")], "id string, community string")
    batch.persist_communities(store, labels)
    assert _vertices(store) == {"Alice": ("Bob", None, True)}

    feed = spark.createDataFrame([(1, mentions_record("r2", "Alice,0;Zoe,10"))], "seq bigint, value string")
    batch.write_record_batch(store, feed, ("seq",), store.next_batch_id(), "comm2")
    assert _vertices(store) == {"Alice": ("Bob", "Alice", False), "Zoe": (None, "Zoe", False)}

    feed2 = spark.createDataFrame([(2, mentions_record("r3", "Alice,0"))], "seq bigint, value string")
    batch.write_record_batch(store, feed2, ("seq",), store.next_batch_id(), "community", "sample_relations")
    assert _vertices(store) == {"Alice": ("Alice", "Alice", False), "Zoe": (None, "Zoe", False)}


def test_rerunning_a_batch_replaces_it(spark, scratch):
    store = GraphStore(spark, scratch)
    feed = spark.createDataFrame([(1, mentions_record("r", "A,0;B,5"))], "seq bigint, value string")
    bid = batch.accumulate_record_edges(store, feed)
    batch.accumulate_record_edges(store, feed, batch_id=bid)
    assert [(r.src, r.dst, r.weight) for r in store.edges().collect()] == [("A", "B", 1)]
    batch.accumulate_record_edges(store, feed)
    assert [r.weight for r in store.edges().collect()] == [2]
    assert store.max_batch_id() == bid + 1


def test_sample_overwrite_hides_older_batches(spark, scratch):
    store = GraphStore(spark, scratch)
    rows = [(1, mentions_record(f"r{i}", f"N{i},0;M{i},5")) for i in range(5)]
    batch.accumulate_record_edges(store, spark.createDataFrame(rows, "seq bigint, value string"))
    first = batch.write_edge_sample(store, 2).collect()
    assert [(r.src, r.dst) for r in sorted(first)] == [("M0", "N0"), ("M1", "N1")]
    again = batch.write_edge_sample(store, 3).collect()
    assert len(again) == 3


def test_large_samples_cut_partitions_exactly(spark):
    from cograph.operators.sampling import first_edges

    edges = spark.range(500).selectExpr("lpad(cast(id as string), 4, '0') as src", "'z' as dst", "id as weight").repartition(7)
    got = first_edges(edges, 123).collect()
    assert sorted(r.src for r in got) == [str(i).zfill(4) for i in range(123)]


def test_upsert_without_store_keeps_unwritten_columns(spark):
    current = spark.createDataFrame([("A", "X", "Y", True)], "name string, community string, comm2 string, fullrun boolean")
    updates = spark.createDataFrame([("A", "A", False), ("B", "B", False)], "name string, community string, fullrun boolean")
    got = {r.name: (r.community, r.comm2, r.fullrun) for r in upsert_vertices(current, updates).collect()}
    assert got == {"A": ("A", "Y", False), "B": ("B", None, False)}


def test_same_batch_conflicts_resolve_deterministically(spark):
    log = spark.createDataFrame(
        [("A", "x", None, False, 1), ("A", "z", None, True, 2), ("A", "y", None, None, 2)],
        "name string, community string, comm2 string, fullrun boolean, batch_id bigint",
    )
    row = resolve_vertices(log.repartition(3)).first()
    assert (row.community, row.comm2, row.fullrun) == ("z", None, True)


def test_vertex_ids_are_stable_and_checked(spark):
    log = spark.createDataFrame([("A", "A", None, False, 1), ("B", "B", None, False, 1)], "name string, community string, comm2 string, fullrun boolean, batch_id bigint")
    ids = {r.name: r.id for r in resolve_vertices(log, with_ids=True).collect()}
    again = {r.name: r.id for r in g.assign_vertex_ids(log.select("name")).collect()}
    assert ids == again and ids["A"] != ids["B"]


def test_stream_append_counts_each_epoch_once(spark, scratch):
    store = GraphStore(spark, scratch + "/store")
    rows = [(1, mentions_record("r", "A,0;B,5"))]
    batch.accumulate_record_edges(store, spark.createDataFrame(rows, "seq bigint, value string"))
    batch.upsert_record_vertices(store, spark.createDataFrame(rows, "seq bigint, value string"))
    job = u.StreamAppend(store, 10, scratch + "/state")
    delivery = spark.createDataFrame([(2, mentions_record("r2", "A,0;C,5;B,9"))], "seq bigint, value string")
    sample = sorted(map(tuple, store.log("sample_relations").collect()))
    assert [r[:3] for r in sample] == [("A", "B", 1)]
    job.apply(delivery, 0)
    job.apply(delivery, 0)
    # A restart keeps the base graph, whatever the store has got since, and leaves the sample table alone.
    batch.accumulate_record_edges(store, spark.createDataFrame(rows, "seq bigint, value string"))
    restarted = u.StreamAppend(store, 10, scratch + "/state")
    restarted.apply(delivery, 0)
    edges = {(r.src, r.dst): r.weight for r in restarted.graph().edges.collect()}
    assert edges == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    assert {r.name for r in restarted.graph().vertices.collect()} == {"A", "B", "C"}
    assert sorted(map(tuple, store.log("sample_relations").collect())) == sample


def test_stream_refresh_samples_once_and_replays_safely(spark, scratch):
    store = GraphStore(spark, scratch + "/store")
    rows = [(i, mentions_record(f"r{i}", f"N{i},0;M{i},5")) for i in range(5)]
    feed = spark.createDataFrame(rows, "seq bigint, value string")
    batch.accumulate_record_edges(store, feed)
    batch.upsert_record_vertices(store, feed)
    job = u.StreamRefresh(store, 2, scratch + "/checkpoint")
    delivery = spark.createDataFrame([(9, mentions_record("r9", "M0,0;N0,3;Z,9"))], "seq bigint, value string")
    job.apply(delivery, 0)
    restarted = u.StreamRefresh(store, 2, scratch + "/checkpoint")
    restarted.apply(delivery, 0)
    edges = {(r.src_name, r.dst_name): r.weight for r in restarted.reload(materialize=False).edges.collect()}
    assert edges == {("M0", "N0"): 2, ("M1", "N1"): 1, ("M0", "Z"): 1, ("N0", "Z"): 1}


def test_ids_are_reserved_and_empty_reruns_leave_nothing(spark, scratch):
    store = GraphStore(spark, scratch)
    reserved = store.next_batch_id()  # as after a crash before anything is registered
    feed = spark.createDataFrame([(1, mentions_record("r", "A,0;B,5"))], "seq bigint, value string")
    bid = batch.accumulate_record_edges(store, feed)
    assert bid > reserved
    batch.accumulate_record_edges(store, feed.limit(0), batch_id=bid)
    assert store.edges().count() == 0


def test_a_missing_table_is_created_empty(spark, scratch):
    seeds = {t: f"{folder('sf0.001')}/{t}.parquet" for t in ("entities", "relations")}
    store = GraphStore(spark, scratch, seeds | {"sample_relations": f"{scratch}/none.parquet"})
    assert store.create_tables() == ["sample_relations"] and store.create_tables() == []
    described = {(r.table_name, r.column_name): r.data_type for r in store.describe().collect()}
    assert described["sample_relations", "weight"] == described["relations", "batch_id"] == "bigint"
    assert store.sample_edges().count() == 0


def test_loaded_graphs_drop_edges_with_unknown_endpoints(spark, scratch):
    store = GraphStore(spark, scratch)
    store.write_vertices(spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "x")], "name string, community string"), 1)
    edges = [("A", "B", 2), ("A", "C", 1), ("B", "unknown", 9)]
    store.write_edges(spark.createDataFrame(edges, "src string, dst string, weight bigint"), 2)
    names = [(r.src_name, r.dst_name, r.weight) for r in batch.load_graph(store, min_weight=2).edges.collect()]
    assert names == [("A", "B", 2)]
    sample = batch.load_sample_graph(store, 2)
    assert sorted((r.src_name, r.dst_name) for r in sample.edges.collect()) == [("A", "B"), ("A", "C")]
    assert {(r.name, r.community) for r in sample.vertices.collect()} == {("A", "A"), ("B", "B"), ("C", "C")}
