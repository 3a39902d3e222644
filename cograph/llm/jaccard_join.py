"""Finds documents with nearly the same word shingles, by a join on parity sketches.

A document's distinct shingles each flip one bit of a wide sketch.  Two
sketches then differ in at most as many bits as the sets differ in shingles.
For a size band, the similarity asked for bounds that difference by some ``d``,
so of more than ``d`` parts of a sketch at least one must be equal in both
documents.  Sketches have some parts more, so similar documents share many.  Documents
that share fewer with all others can't be similar to any and are left out.  The rest
are joined on equal parts, and the candidates verified on their whole sets.

The result is exact.  Equal sets are joined as one.  Every document is first
compared with the leader it shares most parts with, then every component of a
group of equal parts with the group's leader, which connects large groups of near
copies without listing their pairs.  Only documents that are still in different
components are then compared with each other, and only if the bits in which their
outlines, short parity sketches of the whole sets, differ allow them to be similar.
Similar documents share many parts, and each part lists them as a pair.  So some of
the parts are taken first, and all parts only for what these leave apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.bits import bit_table, drop_documents, listed
from cograph.llm.text import NOT_SPACE, counts_per_row, lower_words, mix, ngrams, ngrams_at, repeats, signed, text_runs, whole_ngrams
from cograph.operators.components import components
from cograph.sources.store import scratch_path

_U = np.uint64
#: Ratio of the largest to the smallest set size of a band.
BAND = 1.6
#: Independent ways to deal shingles to parts, for documents that leave too many parts empty.
DEALS = 3
#: One part is spare for so many that may differ.
SPARE = 4
#: The first listing of pairs takes one part of so many; similar documents share more parts than that.
SOME = 8
#: 64-bit words of an outline.
OUTLINE = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every row's distinct shingles; a row of fewer words is one shingle."""
    row, word = lower_words(data, offsets, NOT_SPACE)
    length = counts_per_row(row, len(offsets) - 1)
    at = np.flatnonzero(whole_ngrams(row, words))
    rows, hashes = [row[at]], [ngrams(word, words)[at]]
    begin = np.cumsum(length) - length
    for size in range(1, words):
        short = np.flatnonzero(length == size)
        rows.append(short)
        hashes.append(ngrams_at(word, begin[short], size))
    row, shingle = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(row, kind="stable")
    row, shingle = row[order], shingle[order]
    copy, _ = repeats(row, shingle)
    return row[~copy], shingle[~copy]


def sketch_parts(row: np.ndarray, shingle: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, key, need)``: the parts of each row's sketches, hashed with their band and place.

    A row is sketched for its own size band and for the next one if a similar
    set may lie there.  Some parts may get no shingle.  Equal empty parts say
    nothing, so spare parts make up for them; a row with more empty parts
    than that is dealt anew, and after the last deal its empty parts count too.

    ``need`` has a value for every row: how many of its keys any similar set shares
    at least.  The spare parts raise it above what sets share by chance.
    """
    size = np.bincount(row, minlength=rows)
    band = np.floor(np.log(np.maximum(size, 1)) / np.log(BAND)).astype(np.int64)
    largest_partner = size * 100 // percent
    next_band = np.floor(np.log(np.maximum(largest_partner, 1)) / np.log(BAND)).astype(np.int64)
    found_rows, found_keys = [], []
    need = np.full(rows, np.iinfo(np.int16).max, np.int64)
    for level, signs in (band, size > 0), (next_band, (size > 0) & (next_band > band)):
        largest = np.floor(BAND ** (level + 1.0)).astype(np.int64) + 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = np.where(signs, differ + 2 + differ // SPARE, 0)
        own_differ = (size + np.minimum(largest, largest_partner)) * (100 - percent) // (100 + percent)
        for deal in range(DEALS):
            chosen = parts[row] > 0
            if not chosen.any():
                break
            r, h = row[chosen], mix(shingle[chosen] + _U(deal))
            base = np.cumsum(parts) - parts
            slot = base[r] + ((h >> _U(32)) * parts[r].astype(_U) >> _U(32)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            slot, bit = slot[order], h[order]
            first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
            owner = np.repeat(np.arange(rows), parts)
            value = np.zeros(len(owner), _U)
            value[slot[first]] = np.bitwise_xor.reduceat(mix(bit), first)
            used = np.zeros(len(owner), dtype=bool)
            used[slot[first]] = True
            shared = np.bincount(owner[used], minlength=rows) - own_differ
            sparse = (parts > 0) & (shared < 1)
            need = np.where(parts > 0, np.minimum(need, np.maximum(shared, 1)), need)
            emit = used | sparse[owner] if deal == DEALS - 1 else used
            place = (np.arange(len(owner)) - base[owner]) * DEALS + deal
            key = mix(value ^ mix((level[owner] << 40).astype(_U) + place.astype(_U)))
            found_rows.append(owner[emit])
            found_keys.append(key[emit])
            parts = np.where(sparse, parts, 0)
    if not found_rows:
        return np.zeros(0, np.int64), np.zeros(0, _U), need
    row, key = np.concatenate(found_rows), np.concatenate(found_keys)
    order = np.argsort(row, kind="stable")
    return row[order], key[order], need


def set_ids(row: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each row's set, whatever the order of its shingles."""
    total = np.bincount(row, minlength=rows).astype(_U)
    if len(row):
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        total[row[starts]] += np.add.reduceat(mix(shingle), starts)
    return signed(mix(total))


def outlines(row: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """A parity sketch of :data:`OUTLINE` words per row; two differ in at most as many bits as their sets in shingles."""
    bit = mix(~shingle)
    word = row * OUTLINE + (bit >> _U(32)).astype(np.int64) % OUTLINE
    order = np.argsort(word, kind="stable")
    word, bit = word[order], _U(1) << (bit[order] & _U(63))
    out = np.zeros(rows * OUTLINE, _U)
    if len(word):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[first]] = np.bitwise_xor.reduceat(bit, first)
    return out


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, signed(np.ascontiguousarray(values)))


def summaries(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_id)`` per document; equal sets have equal ``set_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch):
                rows = end - first
                row, shingle = shingle_sets(data, offsets, words)
                part = batch.slice(first, rows)
                columns = [part.column("doc_id"), part.column("text_hash"), pa.array(counts_per_row(row, rows)), pa.array(set_ids(row, shingle, rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    types = {"n_shingles": "long", "set_id": "long"}
    schema = keyed.select("doc_id", "text_hash", *(F.lit(None).cast(t).alias(n) for n, t in types.items())).schema
    return keyed.mapInArrow(run, schema)


def _dealt_parts(docs: DataFrame, words: int, percent: int, lots: int) -> DataFrame:
    """``(lot, set_id, need, high, low)``: the parts of every set's sketches, dealt to ``lots`` lots by their own leading bits.

    Nearly all of what the join shuffles is these parts, so only 48 bits of each
    travel, as an ``int`` and a ``short``.  Equal parts meet in one lot.  A row has
    what a run of texts sends to a lot, as arrays with an item for each part, so
    the rows don't multiply with the lots.  A task sends the parts of equal sets once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_runs(batch):
                rows = end - first
                row, shingle = shingle_sets(data, offsets, words)
                ids = set_ids(row, shingle, rows)
                fresh = np.zeros(rows, dtype=bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, sent)
                sent = np.union1d(sent, ids)
                keep = fresh[row]
                row, key, need = sketch_parts(row[keep], shingle[keep], rows, percent)
                lot = ((key >> _U(32)) * _U(lots) >> _U(32)).astype(np.int32)
                order = np.argsort(lot, kind="stable")
                lot, row, key = lot[order], row[order], mix(key[order])
                begin = np.flatnonzero(np.append(True, lot[1:] != lot[:-1])) if len(lot) else np.zeros(0, np.int64)
                ends = pa.array(np.append(begin, len(lot)).astype(np.int32))
                values = [ids[row], need[row].astype(np.int16), (key >> _U(32)).astype(np.uint32).view(np.int32), (key >> _U(16)).astype(np.uint16).view(np.int16)]
                columns = [pa.array(lot[begin]), *(pa.ListArray.from_arrays(ends, v) for v in values)]
                yield pa.RecordBatch.from_arrays(columns, ["lot", "set_id", "need", "high", "low"])

    return docs.select("text").mapInArrow(run, "lot int, set_id array<long>, need array<short>, high array<int>, low array<short>")


def _common_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(part, set_id, need)`` of the parts that several sets have."""
    lots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _dealt_parts(docs, words, percent, lots).repartitionById(lots, "lot")
    part = F.expr("shiftleft(CAST(high AS BIGINT), 16) | (low & 65535)")
    one = dealt.select("lot", F.inline(F.arrays_zip("set_id", "need", "high", "low"))).select("lot", part.alias("part"), "set_id", "need")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads sorted rows; the last one waits for the next batch, with whether its part has another set before it."""
        held, several = None, False
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                rows = held
            else:
                rows = [batch.column(c).to_numpy() for c in ("lot", "part", "set_id", "need")]
                if held is not None:
                    rows = [np.append(h, r) for h, r in zip(held, rows)]
            if rows is None or not len(rows[0]):
                continue
            lot, part, ids, need = rows
            same = (part[1:] == part[:-1]) & (lot[1:] == lot[:-1])
            other = same & (ids[1:] != ids[:-1])
            # Copies of a row follow each other; the last of them stands for all.
            last = np.append(~same | other, batch is None)
            run_of = np.cumsum(np.append(False, ~same))
            many = np.zeros(run_of[-1] + 1, dtype=bool)
            many[run_of[1:][other]] = True
            many[0] |= several
            out = np.flatnonzero(last & many[run_of])
            name = mix(part[out].view(_U) ^ (lot[out].astype(_U) << _U(48)))
            yield pa.RecordBatch.from_arrays([pa.array(signed(name)), pa.array(ids[out]), pa.array(need[out])], ["part", "set_id", "need"])
            held, several = [r[-1:] for r in rows], bool(many[-1])

    return one.sortWithinPartitions("part", "lot", "set_id").mapInArrow(run, "part long, set_id long, need short")


def _shared_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(part, set_id, leader)`` of the parts that several sets have; a part's leader is its smallest set.

    Sets that share fewer parts with all others than with a similar one are left out.
    """
    # Written as a table, which takes far less room than a checkpoint.
    path = scratch_path(docs.sparkSession, "parts")
    _common_parts(docs, words, percent).write.parquet(path)
    common = docs.sparkSession.read.parquet(path)
    likely = common.groupBy("set_id").agg(F.count("*").alias("n"), F.min("need").alias("least")).where("n >= least")
    kept = common.select("part", "set_id").join(likely, "set_id", "left_semi")
    leaders = kept.groupBy("part").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    return kept.join(leaders.drop("last"), "part").select("part", "set_id", "leader")


def _whole_sets(docs: DataFrame, holders: DataFrame, words: int, outlined: bool = False) -> DataFrame:
    """``(set_id, shingles)``, or ``(set_id, size, outline)``, of the documents whose hashed keys are in ``holders.key``, and perhaps of a few more."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(holders, "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(_U)
            batch = batch.take(pa.array(listed(table.value, keys)))
            for first, end, data, offsets in text_runs(batch):
                rows = end - first
                row, shingle = shingle_sets(data, offsets, words)
                ids = pa.array(set_ids(row, shingle, rows))
                if outlined:
                    outline = _lists(np.repeat(np.arange(rows), OUTLINE), outlines(row, shingle, rows), rows)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(counts_per_row(row, rows)), outline], ["set_id", "size", "outline"])
                else:
                    yield pa.RecordBatch.from_arrays([ids, _lists(row, shingle, rows)], ["set_id", "shingles"])

    keyed = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), "text")
    kind = "size long, outline array<long>" if outlined else "shingles array<long>"
    return keyed.mapInArrow(run, f"set_id long, {kind}").dropDuplicates(["set_id"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that share enough of their shingles."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("both"))
    return compared.where(f"100 * common >= {percent} * (both - common)").select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, group_hash)`` of every document.

    Two documents are linked when they share at least ``percent`` percent (63 or
    more) of all their distinct shingles of ``words`` words.  ``component_id`` is
    the smallest non-null ``doc_id`` that links lead to.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased.  A document without
    words has no shingles and no links; its component is its own id.
    ``group_hash`` names the component whatever its ids, and is null without words.
    """
    if not 63 <= percent <= 100:
        raise ValueError("percent must be from 63 to 100, so that similar sets lie in one size band or the next")
    found = summaries(docs, words).checkpoint()
    holders = found.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("holder"))
    holders = holders.select("set_id", F.xxhash64("holder.doc_id", "holder.text_hash").alias("key"))
    path = scratch_path(docs.sparkSession, "shared")
    _shared_parts(docs, words, percent).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)

    def similar(pairs: DataFrame) -> DataFrame:
        """The similar ones of the pairs; only the sets they name are made again."""
        pairs = pairs.checkpoint()
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        return _similar(pairs, _whole_sets(docs, holders.join(ids, "set_id"), words), percent).checkpoint()

    links = similar(_best_leaders(members))
    named, short = components(links), None
    for turn in ("leaders", "some", "all"):
        open_parts = _unsettled(members, named).checkpoint()
        if open_parts.isEmpty():
            break
        if short is None:  # Later rounds only open parts that this one has.
            ids = open_parts.select("set_id").distinct()
            short = _whole_sets(docs, holders.join(ids, "set_id"), words, outlined=True).checkpoint()
        if turn == "leaders":
            pairs = _leader_pairs(open_parts, short, percent)
        else:
            pairs = _open_pairs(open_parts.where(f"part % {SOME} = 0") if turn == "some" else open_parts, short, percent)
        new = similar(pairs)
        if not new.isEmpty():
            links = links.union(new)
            named = components(links)

    labelled = found.join(named.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id")).where("n_shingles > 0")
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "text_hash", "n_shingles", "component_id"]
    linked = labelled.join(lowest, "component").select(*columns, F.col("component").alias("group_hash"))
    alone = found.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.union(alone.select(*columns, F.lit(None).cast("long")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents less all but one of each group of near duplicates, with all their columns.

    The one with the lowest ``doc_id`` (null lowest), then text hash, stays.
    Documents without words all stay.  Of rows that repeat both id and text, one
    stays at most.
    """
    document = F.struct("doc_id", "text_hash")
    found = near_duplicates(docs, words, percent).where("group_hash IS NOT NULL").select("group_hash", document.alias("document")).checkpoint()
    kept = found.groupBy("group_hash").agg(F.min("document").alias("kept"))
    gone = found.join(kept, "group_hash").where("document != kept").select("document.*")
    kept_docs = drop_documents(docs, gone)

    worded = docs.where(F.col("text").rlike(r"[^ \t-\r]"))
    repeated = worded.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("n")).where("n > 1")
    if repeated.isEmpty():  # as in any table with unique ids, whose texts needn't be shuffled again
        return kept_docs
    packed = kept_docs.select(F.struct(*docs.columns).alias("row"))
    packed = packed.withColumns({"id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text"), "worded": F.coalesce(F.col("row.text").rlike(r"[^ \t-\r]"), F.lit(False))})
    return packed.where("worded").dropDuplicates(["id", "text_hash"]).union(packed.where("NOT worded")).select("row.*")


def _unsettled(members: DataFrame, named: DataFrame) -> DataFrame:
    """``(part, set_id, component)`` of the parts whose documents are in several components."""
    led = members.where("set_id != leader").select("set_id", "leader").distinct()
    own, leaders = (named.select(F.col("node").alias(n), F.col("component").alias(f"{n}_component")) for n in ("set_id", "leader"))
    placed = led.join(own, "set_id", "left").join(leaders, "leader", "left")
    apart = placed.where("coalesce(set_id_component, set_id) != coalesce(leader_component, leader)").select("set_id", "leader")
    parts = members.join(apart, ["set_id", "leader"], "left_semi").select("part").distinct()
    rows = members.join(parts, "part", "left_semi").join(own, "set_id", "left")
    return rows.select("part", "set_id", F.coalesce("set_id_component", "set_id").alias("component"))


def _best_leaders(members: DataFrame) -> DataFrame:
    """``(a, b)``: every set with the one that leads most of its parts."""
    led = members.where("set_id != leader").groupBy(F.col("set_id").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("n"))
    return led.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def _may_be_similar(percent: int):
    """Condition on two outlined sets: neither their sizes nor their outlines show that they differ too much."""
    differ = sum((F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("other_outline")[i])) for i in range(OUTLINE)), F.lit(0))
    sizes = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return sizes & ((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other_size")))


def _other(placed: DataFrame) -> DataFrame:
    return placed.select("part", *(F.col(c).alias(f"other_{c}") for c in placed.columns if c != "part"))


def _leader_pairs(open_parts: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: one set of every component in a part with the part's leader, if they may be similar."""
    lot = F.struct(F.xxhash64("set_id"), "set_id")
    chosen = open_parts.groupBy("part", "component").agg(F.min(lot).alias("lot"))
    leader = chosen.groupBy("part").agg(F.min("lot").alias("leader"))
    pairs = chosen.join(leader, "part").where("lot != leader").select(F.col("lot.set_id").alias("a"), F.col("leader.set_id").alias("b")).distinct()
    other = short.select(F.col("set_id").alias("b"), F.col("size").alias("other_size"), F.col("outline").alias("other_outline"))
    return pairs.join(short.withColumnRenamed("set_id", "a"), "a").join(other, "b").where(_may_be_similar(percent)).select("a", "b")


def _open_pairs(open_parts: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """Pairs with an equal part, from different components, that may be similar.

    The sets of a part's largest component are only held against the others.
    """
    counts = open_parts.groupBy("part", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("part").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    placed = open_parts.join(largest, "part").withColumn("minor", F.expr("component != largest")).drop("largest").join(short, "set_id").checkpoint()
    apart = F.expr("component != other_component AND (NOT other_minor OR set_id < other_set_id)")
    found = placed.where("minor").join(_other(placed), "part").where(apart & _may_be_similar(percent))
    return found.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()
