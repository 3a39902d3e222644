"""Streams agree with batch jobs across file splits, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cograph.plans import queries
from cograph.sources.feed import DeliveryLog, read_record_stream, read_text_stream
from cograph.sources.store import GraphStore
from cograph.streaming import updates as u
from cograph.streaming import windows as w

from .conftest import folder
from .records import mentions_record


def _land(spark, feed, landing, lo, hi, name):
    part = feed.where((F.col("seq") >= lo) & (F.col("seq") < hi))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def _files(landing):
    return os.path.join(landing, "*")


def test_stream_persist_matches_batch_after_restart(spark, scratch):
    where = folder("sf0.001")
    feed = spark.read.parquet(f"{where}/gkg_feed.parquet")
    top = feed.agg(F.max("seq")).first()[0] + 1
    landing = os.path.join(scratch, "landing")
    # Deliveries land in three files; the middle one is delivered twice.
    _land(spark, feed, landing, 0, top // 3, "f1")
    _land(spark, feed, landing, top // 3, 2 * top // 3, "f2")
    store = GraphStore.over(spark, where, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    stream = read_record_stream(spark, _files(landing), max_files_per_trigger=1)
    u.stream_persist(stream, store, checkpoint)
    _land(spark, feed, landing, top // 3, 2 * top // 3, "f2again")
    _land(spark, feed, landing, 2 * top // 3, top, "f3")
    stream = read_record_stream(spark, _files(landing), max_files_per_trigger=1)
    query = u.stream_persist(stream, store, checkpoint)
    observed = [p["observedMetrics"]["deliveries"]["records"] for p in query.recentProgress if p.get("observedMetrics")]
    assert observed and sum(observed) > 0

    expected = {(r.src, r.dst): r.weight for r in queries.accumulate_edges(spark, where).collect()}
    got = {(r.src, r.dst): r.weight for r in store.edges().collect()}
    assert got == expected
    names = {r.name for r in store.vertices().collect()}
    assert names == {r.name for r in queries.stream_persist_vertices(spark, where).collect()}


def test_windowed_counts_sum_to_ten_per_delivery(spark):
    where = folder("sf0.001")
    counts = queries.windowed_record_counts(spark, where)
    distinct = spark.read.parquet(f"{where}/gkg_feed.parquet").select("seq").distinct().count()
    assert counts.agg(F.sum("records")).first()[0] == 10 * distinct


def test_pane_windows_equal_direct_sliding_windows(spark):
    where = folder("sf0.001")
    records = queries.feed_records(spark, where)
    direct = w.windowed_edges(records)
    panes = w.pane_edges(records)
    slid = w.slide_panes(panes, ["src", "dst"], "weight")
    cols = ["window_start", "window_end", "src", "dst", "weight"]
    assert direct.select(cols).exceptAll(slid.select(cols)).count() == 0
    assert slid.select(cols).exceptAll(direct.select(cols)).count() == 0


def test_event_time_windows_are_exact_without_late_records(spark):
    rows = [
        (1, "r1\t20260301010500\t" + "\t" * 10 + "A,0;B,5"),
        (2, "r2\t20260301011000\t" + "\t" * 10 + "A,0;B,5"),
        (3, "r3\t20260301020000\t" + "\t" * 10 + "A,0;C,5"),
        (4, "r4\tnot a date\t" + "\t" * 10 + "A,0;D,5"),
    ]
    # Field 12 sits after ten empty fields following the date.
    df = spark.createDataFrame(rows, "seq bigint, value string")
    got = {(str(r.window_start), r.src, r.dst): r.weight for r in w.event_time_windowed_edges(df).collect()}
    assert got == {("2026-03-01 01:00:00", "A", "B"): 2, ("2026-03-01 02:00:00", "A", "C"): 1}


def _edges(store):
    return {(r.src, r.dst): r.weight for r in store.edges().collect()}


def _write_text(landing, name, text):
    os.makedirs(landing, exist_ok=True)
    with open(os.path.join(landing, name), "w", newline="") as fh:
        fh.write(text)


def test_every_text_line_is_a_record(spark, scratch):
    landing, store = os.path.join(scratch, "text"), GraphStore(spark, os.path.join(scratch, "store"))
    twice, other = mentions_record("r1", "A,0;B,5"), mentions_record("r2", "A,0;C,5;bad")
    _write_text(landing, "a.txt", f"{twice}\n{twice}\r\n\n{other}")
    for _ in range(2):  # the second run restarts the stream without new files
        u.stream_persist(read_text_stream(spark, landing), store, os.path.join(scratch, "checkpoint"))
        assert _edges(store) == {("A", "B"): 2, ("A", "C"): 1}
    _write_text(landing, "b.txt", f"{twice}\n")
    u.stream_persist(read_text_stream(spark, landing), store, os.path.join(scratch, "checkpoint"))
    assert _edges(store) == {("A", "B"): 3, ("A", "C"): 1}
    assert [r.item for r in store.quarantine().collect()] == ["bad"]


def test_known_deliveries_are_kept_as_ranges(spark, scratch):
    log = DeliveryLog(spark, scratch)
    batches = [[*range(1, 9000)], [5, 9000, 9001, 9001, 20_000], [8999, 9002], [10_000, 9001, 1, 9003], [2]]
    delivered = set()
    for epoch, numbers in enumerate(batches):
        df = spark.createDataFrame([(n, "x") for n in numbers], "seq bigint, value string")
        for _ in range(2):  # repeated as after a failure
            fresh = log.unseen(df, epoch)
            assert sorted(r.seq for r in fresh.collect()) == sorted(set(numbers) - delivered)
            log.record(fresh, epoch)
        delivered |= set(numbers)
    assert sorted(map(tuple, log.ranges(4).collect())) == [(1, 9003), (10_000, 10_000), (20_000, 20_000)]


@pytest.mark.parametrize("stop", ["after a commit", "before the commit", "before the write"])
def test_a_stopped_stream_goes_on_in_a_compacted_store(spark, scratch, monkeypatch, stop):
    landing, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    old = GraphStore(spark, os.path.join(scratch, "old"))
    old.write_edges(spark.createDataFrame([("A", "B", 10)], "src string, dst string, weight bigint"), old.next_batch_id())

    def run(store):
        u.stream_persist(read_record_stream(spark, _files(landing), 1), store, checkpoint)

    _deliver(spark, landing, "a", 1, "A,0;B,5")
    run(old)
    _deliver(spark, landing, "b", 2, "A,0;C,5")
    with monkeypatch.context() as broken:

        def fail(*args, **kwargs):
            raise RuntimeError("stopped")

        if stop == "before the commit":
            broken.setattr(DeliveryLog, "record", fail)
        elif stop == "before the write":
            # Edges are written by then, but the batch isn't finished.
            broken.setattr(GraphStore, "write_quarantine", fail)
        if stop == "after a commit":
            run(old)
        else:
            with pytest.raises(StreamingQueryException):
                run(old)
    new = old.compact_to(os.path.join(scratch, "new"))
    before = _edges(old)
    _deliver(spark, landing, "c", 1, "A,0;B,5")  # a replay of the first delivery
    _deliver(spark, landing, "d", 3, "C,0;D,5")
    run(new)
    assert _edges(new) == {("A", "B"): 11, ("A", "C"): 1, ("C", "D"): 1}
    assert {r.name: r.comm2 for r in new.vertices().collect()} == {n: n for n in "ABCD"}
    assert _edges(old) == before
    origin = new.log("relations").where("src = 'A' AND dst = 'B'").first().batch_id
    assert origin > old.max_batch_id() and new.log("relations").where("dst = 'D'").first().batch_id > origin


def test_two_writers_never_share_a_batch_id(spark, scratch, monkeypatch):
    store = GraphStore(spark, scratch)
    monkeypatch.setattr(GraphStore, "max_batch_id", lambda self: 4)  # as if both read it at once
    assert [store.next_batch_id(), GraphStore(spark, scratch).next_batch_id()] == [5, 6]


def test_event_time_windows_count_records_however_late(spark, scratch):
    def line(rid, date, mentions):
        # Field 1 is the record's date, field 12 its person mentions.
        return f"{rid}\t{date}\t" + "\t" * 10 + mentions

    landing = os.path.join(scratch, "feed")
    first = [(1, line("r1", "20260301100000", "A,0;B,5")), (2, line("r2", "20260301103000", "A,0;C,5"))]
    second = [
        (3, line("r3", "20260301083000", "A,0;B,5")),  # 2 hours behind the newest: must count
        (4, line("r4", "20260301050000", "A,0;D,5")),  # 5.5 hours behind
        (3, line("r3", "20260301083000", "A,0;B,5")),  # replayed delivery
    ]
    schema = "seq bigint, ts timestamp, host string, value string"
    for name, rows in (("f1", first), ("f2", second)):
        df = spark.createDataFrame([(s, None, None, v) for s, v in rows], "seq bigint, ts timestamp, host string, value string")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    out = os.path.join(scratch, "windows")
    rows = w.run_to_table(stream, w.event_time_windowed_edges, "weight", out, out + "_ck").collect()
    got = {(str(r.window_start), r.src, r.dst): r.weight for r in rows}
    assert got[("2026-03-01 10:00:00", "A", "B")] == 1
    assert got[("2026-03-01 10:00:00", "A", "C")] == 1
    assert got[("2026-03-01 08:00:00", "A", "B")] == 1
    assert got[("2026-03-01 05:00:00", "A", "D")] == 1


def _part_files(spark, where, scratch):
    """The folder's tables with the feed as three part files."""
    copy = os.path.join(scratch, "tables")
    feed = spark.read.parquet(f"{where}/gkg_feed.parquet").withColumn("part", F.col("seq") % 3)
    for part in range(3):
        feed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{copy}/gkg_feed.parquet")
    for name in "entities", "relations", "sample_relations":
        spark.read.parquet(f"{where}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    return copy


def test_stream_jobs_read_part_files_like_one_file(spark, scratch):
    where = folder("sf0.001")
    copy = _part_files(spark, where, scratch)
    for job in queries.read_record_stream, queries.windowed_record_counts, queries.stream_persist:
        one, many = job(spark, where), job(spark, copy)
        assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    total = [F.sum("records"), F.sum("mentions"), F.sum("pairs")]
    assert queries.stream_batches(spark, where).agg(*total).first() == queries.stream_batches(spark, copy).agg(*total).first()


def _deliver(spark, landing, name, seq, pair, late=False):
    ts = "2026-03-01 05:00:00" if late else "2026-03-01 09:00:00"
    row = spark.createDataFrame([(seq, ts, None, mentions_record(f"r{seq}", pair))], "seq bigint, ts string, host string, value string")
    row.withColumn("ts", F.to_timestamp("ts")).coalesce(1).write.parquet(os.path.join(landing, name))


def test_streams_and_jobs_take_turns_on_one_store(spark, scratch):
    from cograph.plans import batch

    store = GraphStore(spark, os.path.join(scratch, "store"))
    landings = [os.path.join(scratch, "one"), os.path.join(scratch, "two")]

    def run(i):
        u.stream_persist(read_record_stream(spark, _files(landings[i]), 1), store, os.path.join(scratch, f"check{i}"))

    _deliver(spark, landings[0], "a", 1, "A,0;B,5")
    run(0)
    for n in range(3):
        record = [(n, mentions_record(f"x{n}", f"N{n},0;O,5"))]
        batch.accumulate_record_edges(store, spark.createDataFrame(record, "seq bigint, value string"))
    _deliver(spark, landings[1], "a", 1, "C,0;D,5")
    run(1)
    _deliver(spark, landings[0], "b", 2, "A,0;B,5", late=True)
    run(0)
    _deliver(spark, landings[1], "b", 2, "C,0;E,5", late=True)
    run(1)
    got = {(r.src, r.dst): r.weight for r in store.edges().collect()}
    assert got == {("A", "B"): 2, ("N0", "O"): 1, ("N1", "O"): 1, ("N2", "O"): 1, ("C", "D"): 1, ("C", "E"): 1}


def test_increments_are_summed_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(w, "TASK_INCREMENTS", 10)
    feed = queries.feed_stream(spark, folder("sf0.001"))
    panes = w.run_to_table(feed, w.pane_edges, "weight", scratch + "/panes", scratch + "/checkpoint")
    rows = spark.read.parquet(scratch + "/panes").count()
    assert rows > 100 and panes.rdd.getNumPartitions() == -(-rows // 10)
    assert panes.count() == panes.select("window_start", "src", "dst").distinct().count()
