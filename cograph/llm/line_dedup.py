"""Removes passages that repeat elsewhere in the corpus.

Every three consecutive lines of a document form a window, and windows overlap.
Lines end at line feeds and also after sentences, so that a passage of some fifty
words holds three, however the text is wrapped.  A text of fewer lines is one
window, so its exact copies are seen.

The corpus-wide first occurrence of a window stays; the text under any later
occurrence goes.  Overlapping windows merge, so a long repeated passage disappears
as a whole, while single lines that many documents share, such as a heading, stay.

First only the windows' hashes are counted.  Places are then listed for those that
repeat, and only documents that lose something are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.bits import bit_table, listed, rows_listed
from cograph.llm.text import NOT_NEWLINE, NOT_SPACE, byte_table, counts_per_row, hash_spans, ngrams_at, signed, spans, text_runs, whole_ngrams

WINDOW = 3
SENTENCE_END = byte_table(lambda b: chr(b) in ".!?")


def _windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(row, hash, start, end)`` of every window of some texts.

    Blank lines are passed over: they neither count in a window nor separate its
    lines.  The space after a sentence ends a line like a line feed.
    """
    feeds = data.copy()
    feeds[1:][SENTENCE_END[data[:-1]] & (data[1:] == 0x20)] = 0x0A
    start, end, row = spans(feeds, offsets, NOT_NEWLINE)
    word = spans(data, offsets, NOT_SPACE)[0]
    worded = np.searchsorted(word, end) > np.searchsorted(word, start)
    start, end, row = start[worded], end[worded], row[worded]
    lines = hash_spans(data, start, end)
    count = counts_per_row(row, len(offsets) - 1)[row]
    found = []
    for size in range(1, window + 1):
        # Fewer lines than a window has are one only if they are the whole text.
        whole = whole_ngrams(row, size)
        at = np.flatnonzero(whole & (count[: len(whole)] == size) if size < window else whole)
        found.append((row[at], ngrams_at(lines, at, size), start[at], end[at + size - 1]))
    return tuple(np.concatenate(c) for c in zip(*found))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hashes (``window``) that more than one window of the corpus has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch):
                hashes, times = np.unique(_windows(data, offsets, window)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)), pa.array(times)], ["window", "times"])

    counted = docs.select("text").mapInArrow(run, "window long, times long")
    return counted.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window")


def window_places(docs: DataFrame, table: np.ndarray, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, window, start, end)``: bytes of every window whose hash the table lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_runs(batch):
                row, hashes, start, end = _windows(data, offsets, window)
                at = listed(table, hashes)
                row = row[at]
                columns = [
                    *(batch.column(c).take(pa.array(first + row)) for c in ("doc_id", "text_hash")),
                    pa.array(signed(hashes[at])),
                    pa.array(start[at] - offsets[row]),
                    pa.array(end[at] - offsets[row]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "window", "start", "end"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = keyed.select("doc_id", "text_hash", *(F.lit(None).cast("long").alias(n) for n in ("window", "start", "end"))).schema
    return keyed.mapInArrow(run, schema)


def _without(text: str, start: np.ndarray, end: np.ndarray) -> tuple[str, int]:
    """The text less byte ranges and the lines they cover, and how many lines lost something."""
    data = np.frombuffer(text.encode(), np.uint8)
    # A range that ends inside a line takes the space behind it along.
    end = end + (np.append(data, 0)[end] == 0x20)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change) > 0
    feeds = np.flatnonzero(data == 0x0A)
    first, last = np.append(0, feeds + 1), np.append(feeds, len(data))
    total = np.append(0, np.cumsum(gone))
    lost = total[last] - total[first]
    covered = np.where(last > first, lost == last - first, gone[first - 1] & gone[first])
    keep = ~gone[:-1]
    # Line feeds stand between the lines that are left.
    keep[feeds] = ~covered[1:] & (np.cumsum(~covered)[:-1] > 0)
    return data[keep].tobytes().decode(), int(((lost > 0) | covered).sum())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops what the ranges in ``cuts`` cover."""
    for batch in batches:
        texts, cuts = batch.column("text").to_pylist(), batch.column("cuts")
        removed = [0] * len(texts)
        for i in np.flatnonzero(cuts.is_valid()):
            ranges = cuts[int(i)].values
            texts[i], removed[i] = _without(texts[i], *(ranges.field(n).to_numpy() for n in ("start", "end")))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["row", "text", "removed"])


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with its text less repeated passages, and ``n_removed_lines``, the lines that lost text.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept, whatever their
    names, but for an ``n_removed_lines`` of its own.  A window's first occurrence
    is the one with the lowest ``doc_id`` (null lowest), then text hash, then place.
    Rows that repeat both id and text are one document: they keep or lose the same
    lines.  Null texts stay null.
    """
    places = window_places(docs, bit_table(repeated_windows(docs, window), "window"), window).checkpoint()
    place = F.struct("doc_id", "text_hash", "start", "end")
    repeated = places.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept < last")
    cuts = (
        places.join(repeated.select("window", "kept").checkpoint(), "window")
        .where(place != F.col("kept"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
        .withColumn("key", F.xxhash64("doc_id", "text_hash"))
        .checkpoint()
    )
    kept = docs.drop("n_removed_lines")
    # The user's columns travel in one, so that none can clash.
    packed = kept.select(F.struct(*kept.columns).alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    table = bit_table(cuts, "key")
    touched = rows_listed(packed, "key", table).alias("d").join(
        cuts.alias("c"),
        (F.col("d.key") == F.col("c.key"))
        & F.col("d.row.doc_id").eqNullSafe(F.col("c.doc_id"))
        & (F.xxhash64("d.row.text") == F.col("c.text_hash")),
        "left",
    )
    schema = packed.select("row", F.col("row.text").alias("text"), F.lit(0).cast("long").alias("removed")).schema
    cut = touched.select("row", "row.text", "cuts").mapInArrow(_cut, schema)
    whole = rows_listed(packed, "key", table, wanted=False).select("row", "row.text", F.lit(0).cast("long").alias("removed"))
    both = cut.union(whole)
    columns = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in kept.columns]
    return both.select(*columns, F.col("removed").alias("n_removed_lines"))
