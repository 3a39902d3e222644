"""The command-line modes, end to end on a small store (archives made up for the tests)."""

from __future__ import annotations

import io
import os
import zipfile

from cograph import app
from cograph.sources.store import GraphStore

from .records import mentions_record


def test_bulk_then_lookup(spark, scratch, capsys):
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("day.txt", mentions_record("r1", "Ann,0;Bo,10") + "\n")
    with open(os.path.join(zips, "day.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    store_dir = os.path.join(scratch, "store")
    assert app.run(spark, ["bulk", "--store", store_dir, "--archives", os.path.join(zips, "*.zip")]) == 0
    out = os.path.join(scratch, "report")
    assert app.run(spark, ["lookup", "--store", store_dir, "--names", "Ann", "Nobody", "--out", out]) == 0
    rows = {r.name: (r.found, r.out_degree, r.degree, r.strength) for r in spark.read.parquet(out).collect()}
    assert rows == {"Ann": (True, 1, 1, 1), "Nobody": (False, 0, 0, 0)}
    assert GraphStore(spark, store_dir).edges().count() == 1


def test_stream_and_label_modes(spark, scratch):
    # Deliveries made up for the test, landed as one Parquet file.
    feed = os.path.join(scratch, "feed")
    rows = [(1, None, None, mentions_record("r1", "Ann,0;Bo,10")), (2, None, None, mentions_record("r2", "Bo,0;Cy,5"))]
    spark.createDataFrame(rows, "seq bigint, ts timestamp, host string, value string").coalesce(1).write.parquet(os.path.join(feed, "part"))
    store_dir = os.path.join(scratch, "store")
    common = ["--store", store_dir, "--feed", os.path.join(feed, "*")]
    assert app.run(spark, ["persist", *common, "--checkpoint", os.path.join(scratch, "persist")]) == 0
    store = GraphStore(spark, store_dir)
    assert {(r.src, r.dst): r.weight for r in store.edges().collect()} == {("Ann", "Bo"): 1, ("Bo", "Cy"): 1}
    assert app.run(spark, ["memory", *common, "--checkpoint", os.path.join(scratch, "memory"), "--sample", "10"]) == 0
    labels = os.path.join(scratch, "labels.parquet")
    spark.createDataFrame([("Ann", "Bo")], "id string, community string").write.parquet(labels)
    assert app.run(spark, ["labels", "--store", store_dir, "--labels", labels]) == 0
    got = {r.name: (r.community, r.fullrun) for r in GraphStore(spark, store_dir).vertices().collect()}
    assert got["Ann"] == ("Bo", True) and got["Cy"] == ("Cy", True)


def test_refresh_and_compact_modes(spark, scratch):
    # Deliveries made up for the test, landed as one Parquet file.
    feed = os.path.join(scratch, "feed")
    rows = [(1, None, None, mentions_record("r1", "Ann,0;Bo,10")), (2, None, None, mentions_record("r2", "Bo,0;Cy,5"))]
    spark.createDataFrame(rows, "seq bigint, ts timestamp, host string, value string").coalesce(1).write.parquet(os.path.join(feed, "part"))
    store_dir = os.path.join(scratch, "store")
    common = ["--store", store_dir, "--feed", os.path.join(feed, "*")]
    assert app.run(spark, ["refresh", *common, "--checkpoint", os.path.join(scratch, "refresh"), "--sample", "5"]) == 0
    store = GraphStore(spark, store_dir)
    assert {(r.src, r.dst): r.weight for r in store.sample_edges().collect()} == {("Ann", "Bo"): 1, ("Bo", "Cy"): 1}
    assert store.edges().count() == 0
    target = os.path.join(scratch, "compacted")
    assert app.run(spark, ["compact", "--store", store_dir, "--to", target]) == 0
    compacted = GraphStore(spark, target)
    assert sorted(compacted.sample_edges().collect()) == sorted(store.sample_edges().collect())
    assert sorted(compacted.vertices().collect()) == sorted(store.vertices().collect())
