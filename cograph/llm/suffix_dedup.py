"""Removes long byte strings that occur earlier in the corpus, with merged suffix arrays.

Every string of ``length`` bytes is dealt to a group by the lowest hash among
the shorter grams inside it, so equal strings always meet.  Neighbouring strings
mostly fall into one group and travel together as a piece of text.  Grams that
occur once in the corpus can't be part of a repeat, and their pieces stay
behind.

A task takes groups in turn and cuts their pieces into shards.  Each shard's
suffixes are sorted once.  In a single shard, equal strings are then neighbours.
The order of several shards gives their Burrows-Wheeler transforms, which are
merged without sorting again: starting from any interleaving, dealing the shards'
symbols stably by the symbol in front orders the suffixes by one more character
per round.  The borders that appear in a round mark common prefixes of that
length; after ``length`` rounds the intervals between borders are the repeated
strings.  All but the earliest of each are removed.

A phrase that stands in many surroundings makes a group that grows with the
corpus.  Such groups aren't merged in a task: their distinct pieces are searched
as texts of their own, grouped by longer grams, which reach into the
surroundings.  Each search cuts a piece into a few at most, and most of these
occur once and stay behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm.bits import bit_table, listed
from cograph.llm.text import mix, rolling, signed, text_runs
from cograph.sources.store import scratch_path

LENGTH = 100
GRAM = 24
#: Bytes whose suffixes are sorted together, and bytes after which a task merges what it holds; larger groups are divided.
SHARD = 1 << 17
MERGED = 1 << 19

_U = np.uint64


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the shuffle files of each query that ends in here, which otherwise stay until the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """Hash of the ``gram`` bytes from each place on."""
    if len(data) < gram:
        return np.zeros(0, _U)
    total, back = rolling(data)
    return mix((total[gram:] - total[:-gram]) * back[: len(data) - gram + 1])


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def groups(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the group of the string from each place on, and whether it ends in the same row."""
    grams = gram_hashes(data, gram)
    if len(data) < length:
        return grams, np.zeros(0, _U), np.zeros(0, dtype=bool)
    group = sliding(grams, length - gram + 1, np.minimum)
    fits = np.zeros(len(data) + 1, dtype=np.int8)
    last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(fits, offsets[:-1], 1)
    np.add.at(fits, last, -1)
    return grams, group, np.cumsum(fits)[: len(group)] > 0


def _repeated_grams(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``(gram, n)``: grams that decide a string's group at two places or more, with the number of places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = length - gram + 1
        for batch in batches:
            for _, _, data, offsets in text_runs(batch):
                grams, group, fits = groups(data, offsets, length, gram)
                if len(group):
                    edge = np.zeros(width - 1, _U)
                    highest = sliding(np.concatenate([edge, np.where(fits, group, _U(0)), edge]), width, np.maximum)
                    yield pa.RecordBatch.from_arrays([pa.array(signed(grams[highest == grams]))], ["gram"])

    found = docs.select("text").mapInArrow(run, "gram long")
    return found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")


def _pieces(docs: DataFrame, table, length: int, gram: int) -> DataFrame:
    """``(doc_id, text_hash, at, n, group, piece)``: ``n`` neighbouring strings from byte ``at`` on that share a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = length - gram + 1
        for batch in batches:
            for first, _, data, offsets in text_runs(batch):
                _, group, fits = groups(data, offsets, length, gram)
                at = np.flatnonzero(fits)
                at = at[listed(table.value, group[at])]
                if not len(at):
                    continue
                row = np.searchsorted(offsets, at, "right") - 1
                new = np.append(True, (at[1:] != at[:-1] + 1) | (group[at[1:]] != group[at[:-1]]) | (row[1:] != row[:-1]))
                run_start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                begin = np.flatnonzero((np.arange(len(at)) - run_start) % longest == 0)
                n = np.diff(np.append(begin, len(at)))
                start = at[begin]
                raw = data.tobytes()
                columns = [
                    *(batch.column(c).take(pa.array(first + row[begin])) for c in ("doc_id", "text_hash")),
                    pa.array(start - offsets[row[begin]]),
                    pa.array(n),
                    pa.array(signed(group[start])),
                    pa.array([raw[s : s + k + length - 1] for s, k in zip(start.tolist(), n.tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "at", "n", "group", "piece"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    types = {"at": "long", "n": "long", "group": "long", "piece": "binary"}
    return keyed.mapInArrow(run, keyed.select("doc_id", "text_hash", *(F.lit(None).cast(t).alias(c) for c, t in types.items())).schema)


def merged_intervals(pieces: list[bytes], length: int = LENGTH, shard: int = SHARD) -> tuple[np.ndarray, np.ndarray]:
    """``(place, interval)`` of every suffix of the joined pieces, each ended by a zero.

    Suffixes with equal intervals share their first ``length`` bytes.  UTF-8
    has no byte 255, so every byte is raised by one and zero is free to end a
    piece.
    """
    joined = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    width = max(map(len, pieces)) + 1
    padded = np.concatenate([joined, np.zeros(width, np.uint8)])
    ends = np.flatnonzero(joined == 0)
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(shard, len(joined), shard))] + 1, len(joined)))
    arrays = []
    for a, b in zip(np.append(0, cuts[:-1]), cuts):
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[a:b]
        # Fixed-width strings compare up to their first zero, the end of the piece.
        arrays.append(a + np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable"))
    if len(arrays) == 1:
        place = arrays[0]
        heads = np.lib.stride_tricks.sliding_window_view(padded, min(length, width))[place]
        heads = heads.view(f"S{heads.shape[1]}").ravel()
        short = ends[np.searchsorted(ends, place)] - place < length
        return place, np.cumsum(np.append(False, (heads[1:] != heads[:-1]) | short[1:]))
    fronts = [joined[s - 1] for s in arrays]  # the transforms; a piece's first suffix has a zero in front
    source = np.repeat(np.arange(len(arrays)), [len(s) for s in arrays])
    interval = np.zeros(len(source), np.int64)
    for _ in range(length):
        front = np.empty(len(source), np.uint8)
        for i, symbols in enumerate(fronts):
            front[source == i] = symbols
        order = np.argsort(front, kind="stable")
        source, front, before = source[order], front[order], interval[order]
        border = np.append(False, (front[1:] != front[:-1]) | (before[1:] != before[:-1]) | (front[1:] == 0))
        interval = np.cumsum(border)
    place = np.empty(len(source), np.int64)
    for i, suffixes in enumerate(arrays):
        place[source == i] = suffixes
    return place, interval


def _with_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """The rows whose piece has a string that may occur twice among them, by its hash."""
    n = np.array([len(r[1]) - length + 1 for r in rows])
    piece = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(piece)) + piece * (length - 1)
    string = gram_hashes(np.frombuffer(b"".join(r[1] for r in rows), np.uint8), length)[start]
    order = np.argsort(string)
    same = np.flatnonzero(string[order[1:]] == string[order[:-1]])
    return [rows[i] for i in np.unique(piece[order[np.append(same, same + 1)]])]


def _repeats(rows: list[tuple], length: int) -> list[tuple[int, list[int]]]:
    """``(id, offsets)`` per piece: its strings that also start earlier.

    ``rows`` has ``(id, piece, rank)``, with ranks in order of first occurrence.
    """
    rows = _with_repeats(rows, length)
    if not rows:
        return []
    place, interval = merged_intervals([r[1] for r in rows], length)
    sizes = np.array([len(r[1]) + 1 for r in rows])
    begin = np.cumsum(sizes) - sizes
    piece = np.searchsorted(begin, place, "right") - 1
    offset = place - begin[piece]
    whole = offset + length < sizes[piece]
    piece, offset, interval = piece[whole], offset[whole], interval[whole]
    rank = np.array([r[2] for r in rows])[piece]
    order = np.lexsort((offset, rank, interval))
    later = order[1:][interval[order[1:]] == interval[order[:-1]]]
    found: dict[int, list[int]] = {}
    for p, o in zip(piece[later].tolist(), offset[later].tolist()):
        found.setdefault(p, []).append(o)
    return [(rows[p][0], sorted(o)) for p, o in found.items()]


def _merged_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_hash, first, end)``: ranges of places where strings start that also start earlier, for groups that fit a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            at, n, ids, place = (rows.column(c).to_numpy() for c in ("at", "n", "id", "place"))
            # Within a group, pieces come in order of occurrence.
            _, first, kind = np.unique(ids, return_index=True, return_inverse=True)
            copies = np.flatnonzero(place != place[first[kind]])
            texts = rows.column("piece").take(pa.array(first)).to_pylist()
            found = dict(_repeats(list(zip(range(len(first)), texts, first.tolist())), length))
            own = np.flatnonzero((place == place[first[kind]]) & np.isin(kind, list(found)))
            offsets = [np.array(found[k]) for k in kind[own].tolist()]
            row = np.concatenate([copies, np.repeat(own, [len(o) for o in offsets])]).astype(np.int64)
            start = np.concatenate([at[copies], *(at[r] + o for r, o in zip(own, offsets))])
            end = np.concatenate([at[copies] + n[copies], start[len(copies) :] + 1])
            taken = [rows.column(c).take(pa.array(row)).combine_chunks() for c in ("doc_id", "text_hash")]
            return pa.RecordBatch.from_arrays([*taken, pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "text_hash", "first", "end"])

        for batch in batches:
            if not len(batch):
                continue
            group = batch.column("group").to_numpy()
            total = np.append(0, np.cumsum(batch.column("n").to_numpy() + length - 1))
            begin = 0
            for new in np.flatnonzero(np.append(group[0] != last, group[1:] != group[:-1])).tolist():
                if size + total[new] - total[begin] >= MERGED:
                    held.append(batch.slice(begin, new - begin))
                    yield flush()
                    size, begin = 0, new
            held.append(batch.slice(begin))
            size, last = size + total[-1] - total[begin], group[-1]
        if held:
            yield flush()

    ordered = pieces.withColumn("place", F.xxhash64("doc_id", "text_hash", "at")).repartition("group")
    ordered = ordered.sortWithinPartitions("group", "doc_id", "text_hash", "at")
    return ordered.mapInArrow(run, ordered.select("doc_id", "text_hash", F.col("at").alias("first"), F.col("at").alias("end")).schema)


def _spread_repeats(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """What :func:`_merged_repeats` finds, for groups of any size."""
    occurrence = F.struct("doc_id", "text_hash", "at")
    # Written as tables, which take far less room than checkpoints.
    spark, path = pieces.sparkSession, scratch_path(pieces.sparkSession, "pieces")
    pieces.write.parquet(f"{path}/all")
    pieces = spark.read.parquet(f"{path}/all")
    pieces.groupBy("id", "piece").agg(F.min(occurrence).alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    texts = distinct.select(F.struct("first", "id").alias("doc_id"), F.col("piece").alias("text"))
    within = repeated_strings(texts, length, (gram + length + 1) // 2).select("doc_id.id", "starts")
    firsts = distinct.select("id", F.col("first").alias("earliest")).join(within, "id", "left")

    def places(first, end):
        return F.struct((F.col("at") + first).alias("first"), (F.col("at") + end).alias("end"))

    own = F.transform("starts", lambda s: places(s["first"], s["end"]))
    starts = F.when(occurrence == F.col("earliest"), own).otherwise(F.array(places(0, F.col("n"))))
    found = pieces.drop("piece").join(firsts, "id").select("doc_id", "text_hash", starts.alias("starts"))
    return found.select("doc_id", "text_hash", F.inline("starts"))


def repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, text_hash, starts)``: ranges of places where strings start that also start earlier, for documents that have any."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "grams")
    _repeated_grams(docs, length, gram).write.parquet(path)
    grams = spark.read.parquet(path)
    # A group has at most one piece for each place of its gram, and a piece is shorter than two strings.
    large = grams.where(F.col("n") * 2 * length > MERGED).select(F.col("gram").alias("group"))

    def pieces(chosen: DataFrame, column: str) -> DataFrame:
        table = spark.sparkContext.broadcast(bit_table(chosen, column))
        return _pieces(docs, table, length, gram).withColumn("id", F.xxhash64("piece"))

    found = _merged_repeats(pieces(grams, "gram").join(F.broadcast(large), "group", "left_anti"), length)
    if not large.isEmpty():
        found = found.union(_spread_repeats(pieces(large, "group").join(F.broadcast(large), "group", "left_semi"), length, gram))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "end")).alias("starts"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every document.

    ``kept`` are the bytes outside all strings of ``length`` bytes that also start
    earlier: in a document with a lower ``doc_id`` (null lowest), then text hash,
    or before in the same one.  What is left may break a character, so it is
    binary.  Null texts are empty.  Rows that repeat both id and text are one
    document.
    """
    # Written first, so that the pieces' shuffle can go before the texts are shuffled.
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "cuts")
    with shuffles_removed(spark):
        repeated_strings(docs, length, gram).write.parquet(path)
    cuts = spark.read.parquet(path).select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(change, starts.values.field("first").to_numpy(), 1)
                    np.add.at(change, starts.values.field("end").to_numpy() + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0)
                kept.append(data[~gone].tobytes())
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_hash"))
    joined = docs.select("doc_id", "text").join(cuts.hint("shuffle_hash"), same, "left").select("doc_id", "text", "starts")
    types = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    return joined.mapInArrow(run, joined.select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in types.items())).schema)
