"""Zipped archives to lines, and the bulk load built on them (archives made up for the tests)."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.operators import graph as g
from cograph.plans import batch
from cograph.sources import archives
from cograph.sources.archives import entry_lines, read_zip_lines
from cograph.sources.store import GraphStore

from .records import mentions_record


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_entry_lines_rules():
    def lines(data):
        return list(entry_lines(io.BytesIO(data)))

    assert lines(b"") == []
    assert lines(b"a\n") == ["a"]
    assert lines(b"a\r\nb") == ["a", "b"]
    assert lines(b"a\n\nb\n") == ["a", "", "b"]
    assert lines(b"a\rb\r") == ["a\rb\r"]


def _archives(spark):
    l1 = mentions_record("r1", "Bob,600;Alice,0;Carol,1000;Alice,1001")
    l2 = mentions_record("r2", "Alice,10;;Bob,20;")
    l3 = mentions_record("r6", "Carol,7;Bob,7")
    first = _zip([("one.txt", l1 + "\r\n" + l2), ("empty.txt", "")])
    second = _zip([("two.txt", l3 + "\n"), ("dir/", "")])
    return spark.createDataFrame(
        [("a.zip", first), ("b.zip", second), ("b.retry.zip", second)], "path string, content binary"
    )


def test_zip_lines(spark):
    rows = sorted((r.path, r.entry, r.line_no) for r in read_zip_lines(_archives(spark)).collect())
    assert rows == [("a.zip", "one.txt", 1), ("a.zip", "one.txt", 2), ("b.retry.zip", "two.txt", 1), ("b.zip", "two.txt", 1)]
    values = {r.value for r in read_zip_lines(_archives(spark)).collect()}
    assert not any(v.endswith("\r") for v in values)


def test_bulk_load_equals_graph_of_lines(spark, scratch):
    store = GraphStore(spark, scratch)
    bid = batch.bulk_load(store, _archives(spark))
    lines = read_zip_lines(_archives(spark))
    expected = {(r.src, r.dst): r.weight for r in g.records_to_graph(lines, batch.ARCHIVE_KEYS).edges.collect()}
    got = {(r.src, r.dst): r.weight for r in store.edges().collect()}
    assert got == expected == {("Alice", "Bob"): 3, ("Alice", "Carol"): 2, ("Bob", "Carol"): 3}
    batch.bulk_load(store, _archives(spark), batch_id=bid)
    assert {(r.src, r.dst): r.weight for r in store.edges().collect()} == expected


lines = st.lists(st.text(alphabet="ab é\tЖ", max_size=6), max_size=6)
entry = st.tuples(lines, st.sampled_from(["\n", "\r\n"]), st.booleans())


@settings(max_examples=10, deadline=None)
@given(st.lists(entry, min_size=1, max_size=4))
def test_zip_round_trip(spark, entries):
    files, expected = [], []
    for k, (text_lines, ending, final) in enumerate(entries):
        data = ending.join(text_lines) + (ending if final and text_lines else "")
        files.append((f"e{k}.txt", data))
        want = list(text_lines)
        if want and not final and want[-1] == "":
            want.pop()
        if data == "":
            want = []
        expected += [(f"e{k}.txt", n, v) for n, v in enumerate(want, start=1)]
    archives = spark.createDataFrame([("x.zip", _zip(files))], "path string, content binary")
    got = sorted((r.entry, r.line_no, r.value) for r in read_zip_lines(archives).collect())
    assert got == sorted(expected)


def test_archives_are_dealt_out_by_their_bytes_and_lines_leave_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(archives, "TASK_BYTES", 1000)
    table = spark.range(30).selectExpr("cast(id as string) AS path", "cast(repeat('x', 300) as binary) AS content")
    assert archives.spread(table.coalesce(1), 2).rdd.getNumPartitions() == 9

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("long.csv", "\n".join(["y" * 1_000_000] * 12))
    batch = pa.RecordBatch.from_pydict({"path": ["a"], "content": [packed.getvalue()]})
    sizes = [b.num_rows for b in archives._unzip_batches(iter([batch]))]
    assert sum(sizes) == 12 and max(sizes) <= 5
