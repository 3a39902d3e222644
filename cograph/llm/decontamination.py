"""Finds benchmark passages in documents by a prefix-filtered set join.

Every run of ``window`` words of a benchmark item (or a whole shorter item) is a
set of shingles that a document must hold completely.  Ordered by rarity, the
rarest shingle alone is then the prefix a match can't do without, so only it is
joined: one pass over the documents notes the places of the benchmark's
shingles, their counts give the order, and each window is looked up by its
rarest one.  A window with a shingle that no document has is out at once.  Where
a prefix occurs, the shingle's place in the window must leave room for the rest,
and the document's words there must equal the window.

Of a document, only those places leave its task.  What the tasks hold of the
benchmark is a bit table of fixed size, so neither table has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.bits import bit_table, drop_documents, listed
from cograph.llm.text import ALPHANUMERIC, counts_per_row, lower_words, ngrams, ngrams_at, signed, text_runs, whole_ngrams

WINDOW = 10
SHINGLE = 5

_ITEM = pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("window", pa.int64()), ("shingle", pa.int64()), ("place", pa.int32())])


def _item_windows(batches: Iterator[pa.RecordBatch], window: int, shingle: int) -> Iterator[pa.RecordBatch]:
    """One row per shingle of every window of every item."""
    for batch in batches:
        ids = batch.column("item_id")
        for first, end, data, offsets in text_runs(batch):
            row, word = lower_words(data, offsets, ALPHANUMERIC)
            length = counts_per_row(row, end - first)
            for size in range(1, window + 1):
                s = min(shingle, size)
                fits = whole_ngrams(row, size)
                at = np.flatnonzero(fits if size == window else fits & (length[row[: len(fits)]] == size))
                whole, part = ngrams(word, size), ngrams(word, s)
                for place in range(size - s + 1):
                    columns = [
                        ids.take(pa.array(first + row[at])).cast(pa.string()),
                        pa.array(np.full(len(at), size, np.int32)),
                        pa.array(signed(whole[at])),
                        pa.array(signed(part[at + place])),
                        pa.array(np.full(len(at), place, np.int32)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ITEM)


def _rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window's rarest shingle over all documents; none for windows that can't occur."""
    return (
        windows.drop("item_id")
        .distinct()
        .join(counts, "shingle", "left")
        .groupBy("size", "window")
        .agg(F.min(F.struct("n", "shingle", "place")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent"))
        .where("absent = 0")
        .select("size", "window", "rarest.shingle", "rarest.place")
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``(doc_id, text_hash, n_words, n_hit, items)``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of ASCII letters and digits and of other
    characters beyond ASCII; case doesn't count for A-Z.  ``n_hit`` counts the
    document's words inside any occurrence of a benchmark window, ``items`` lists
    the items with such windows as strings in order.  Null and empty texts have
    no words.  Rows that repeat both id and text are one document and come out
    as often as they came in.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    schema = "item_id string, size int, window long, shingle long, place int"
    windows = items.mapInArrow(lambda batches: _item_windows(batches, window, shingle), schema).distinct().checkpoint()
    sizes = sorted(r.size_ for r in windows.select(F.col("size").alias("size_")).distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(bit_table(windows, "shingle"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the word count of each document, and one per candidate place with the windows around it."""
        names = ["doc_id", "text_hash", "n_words", "size", "shingle", "at", "windows"]
        for batch in batches:
            for first, end, data, offsets in text_runs(batch):
                row, word = lower_words(data, offsets, ALPHANUMERIC)
                length = counts_per_row(row, end - first)
                begin = np.cumsum(length) - length
                part = batch.slice(first, end - first)

                def rows(which: np.ndarray, size: int, grams: np.ndarray, at: np.ndarray, around: np.ndarray) -> pa.RecordBatch:
                    lists = np.arange(len(which) + 1, dtype=np.int32) * around.shape[1]
                    columns = [
                        part.column("doc_id").take(pa.array(which)),
                        part.column("text_hash").take(pa.array(which)),
                        pa.array(length[which]),
                        pa.array(np.full(len(which), size, np.int32)),
                        pa.array(signed(grams)),
                        pa.array(at.astype(np.int64)),
                        pa.ListArray.from_arrays(lists, signed(np.ascontiguousarray(around).reshape(-1))),
                    ]
                    return pa.RecordBatch.from_arrays(columns, names)

                every = np.arange(end - first)
                none = np.zeros(len(every), np.uint64)
                yield rows(every, 0, none, none, np.zeros((len(every), 0), np.uint64))
                listed_grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}
                for size in sizes:
                    n = min(shingle, size)
                    if n not in listed_grams:
                        grams = ngrams(word, n)
                        at = listed(table.value, grams)
                        at = at[whole_ngrams(row, n)[at]]
                        listed_grams[n] = at, grams[at]
                    at, grams = listed_grams[n]
                    places = at[:, None] - np.arange(size - n + 1)
                    fits = places >= 0
                    fits[fits] = places[fits] + size <= len(row)
                    fits[fits] = row[places[fits]] == row[places[fits] + size - 1]
                    around = np.zeros(places.shape, np.uint64)
                    around[fits] = ngrams_at(word, places[fits], size)
                    yield rows(row[at], size, grams, at - begin[row[at]], around)

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    types = {"n_words": "long", "size": "int", "shingle": "long", "at": "long", "windows": "array<long>"}
    schema = keyed.select("doc_id", "text_hash", *(F.lit(None).cast(t).alias(n) for n, t in types.items())).schema
    found = keyed.mapInArrow(run, schema).checkpoint()
    places = found.where("size > 0")
    # A shingle is counted once a place, whatever the sizes of the windows that want it.
    counts = places.groupBy("size", "shingle").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max("n").alias("n"))
    matches = (
        places.join(_rarest(windows, counts), ["size", "shingle"])
        .where(F.expr("get(windows, place) = window"))
        .select("doc_id", "text_hash", "size", "window", (F.col("at") - F.col("place")).alias("start"))
    )
    holders = windows.select("size", "window", "item_id").distinct()
    covered = F.expr(
        """aggregate(array_sort(collect_set(struct(start, start + size AS stop))), named_struct('n', 0L, 'stop', 0L),
            (a, s) -> named_struct('n', a.n + greatest(0L, s.stop - greatest(s.start, a.stop)), 'stop', greatest(a.stop, s.stop)),
            a -> a.n)"""
    )
    hits = (
        matches.join(holders, ["size", "window"])
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
        .agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_hash").eqNullSafe(F.col("hit_hash"))
    return (
        found.where("size = 0")
        .join(hits, same, "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return drop_documents(docs, find_passages(docs, benchmark).where("n_hit > 0"))
