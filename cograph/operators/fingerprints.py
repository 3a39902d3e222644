"""SimHash fingerprints of document texts and near-duplicate search.

Shingles are overlapping word pairs: whitespace runs collapse to one space,
the text is split at spaces (trailing empty parts dropped, so a leading space
leaves an empty first word), and adjacent words are joined by one space.  One
word is its own shingle; the empty text has one empty shingle; whitespace-only
text has none.  A shingle's hash is the 32-bit polynomial string hash used by
the Java platform (``h = 31 * h + unit`` over UTF-16 code units), evaluated in
the JVM through ``java.util.Objects.hashCode``.

A fingerprint sets bit ``b`` when the shingles' votes for ``b`` sum to more
than zero (+1 per shingle with the bit set, -1 otherwise); the weighted
variant gives shingle ``i`` of ``n`` the integer weight ``n - i``.
Fingerprints are held as unsigned 32-bit values in ``bigint``.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.sources.store import work_root

BITS = 32
# Whitespace as the JVM's regular expressions define ``\s``.
_WHITESPACE_ONLY = "\\A[ \\t\\n\\x0B\\f\\r]*\\z"


def words(text: Column) -> Column:
    """The text's words after collapsing whitespace (see the module docstring)."""
    collapsed = F.regexp_replace(text, "\\s+", " ")
    trimmed = F.regexp_replace(collapsed, " \\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def shingles_of(w: Column) -> Column:
    """Word pairs of a projected words column ``w`` (a single word is kept alone)."""
    n = F.size(w)
    pairs = F.transform(F.slice(w, 1, F.greatest(n - 1, F.lit(0))), lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1)))
    return F.when(n == 1, w).otherwise(pairs)


def java_string_hash(s: Column) -> Column:
    """The platform string hash of ``s`` as a signed 32-bit int.

    Spark marks reflective calls non-deterministic, so project this in its own
    ``select`` before any aggregate.
    """
    return F.call_function("java_method", F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("int")


def shingle_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shingle: ``(doc_id, pos, hash)``."""
    w = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("_w"))
    s = w.select("doc_id", F.posexplode(shingles_of(F.col("_w"))).alias("pos", "_sh"))
    return s.select("doc_id", F.col("pos").cast("int").alias("pos"), java_string_hash(F.col("_sh")).alias("hash"))


def _votes(docs: DataFrame, id_col: str, text_col: str, weighted: bool) -> DataFrame:
    """Per-shingle rows with the vote weight; texts without shingles keep one null row."""
    w = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("_w"))
    # The count is projected before the explode: computed beside the generator
    # it would carry the whole shingle array into every exploded row.
    sh = w.select("doc_id", shingles_of(F.col("_w")).alias("_sh")).select("doc_id", "_sh", F.size("_sh").alias("_n"))
    ex = sh.select("doc_id", "_n", F.posexplode_outer("_sh").alias("pos", "_s"))
    hashed = ex.select("doc_id", "_n", "pos", java_string_hash(F.col("_s")).cast("bigint").alias("hash"))
    weight = (F.col("_n") - F.col("pos")) if weighted else F.lit(1)
    return hashed.select("doc_id", "hash", F.when(F.col("hash").isNotNull(), weight).otherwise(0).cast("bigint").alias("_wt"))


def _fingerprint(votes: DataFrame) -> DataFrame:
    sums = [
        F.sum(
            F.when(F.col("hash").bitwiseAND(F.lit(1 << b)) != 0, F.col("_wt")).otherwise(-F.col("_wt"))
        ).alias(f"_b{b}")
        for b in range(BITS)
    ]
    agg = votes.groupBy("doc_id").agg(*sums)
    packed = F.lit(0).cast("bigint")
    for b in range(BITS):
        packed = packed + F.when(F.col(f"_b{b}") > 0, F.lit(1 << b)).otherwise(F.lit(0)).cast("bigint")
    return agg.select("doc_id", packed.alias("simhash"))


def simhash_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, simhash)`` with the unsigned fingerprint.

    Shingles are exploded next to their document, so the partial aggregation
    leaves one row per document and partition before the shuffle.
    """
    return _fingerprint(_votes(docs, id_col, text_col, weighted=False))


def weighted_simhash_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`simhash_table`, with earlier shingles voting more (exact integer sums)."""
    return _fingerprint(_votes(docs, id_col, text_col, weighted=True))


def signed(simhash: Column) -> Column:
    """The unsigned 32-bit value read as a two's complement ``int``."""
    return F.when(simhash >= F.lit(1 << 31), simhash - F.lit(1 << 32)).otherwise(simhash).cast("int")


def bit_string(simhash: Column) -> Column:
    """32 characters of ``0``/``1``, most significant bit first."""
    return F.lpad(F.bin(simhash), BITS, "0")


def fingerprint_report(fps: DataFrame) -> DataFrame:
    """``(doc_id, simhash, signed_hash, bits)`` for every fingerprint."""
    return fps.select("doc_id", "simhash", signed(F.col("simhash")).alias("signed_hash"), bit_string(F.col("simhash")).alias("bits"))


def has_words(text: Column) -> Column:
    """False for empty and whitespace-only texts."""
    return ~text.rlike(_WHITESPACE_ONLY)


def fingerprint_groups(fps: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more documents: ``(simhash, docs, first_doc)``."""
    return (
        fps.groupBy("simhash")
        .agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc"))
        .where(F.col("docs") >= 2)
    )


def _blocks(n_blocks: int) -> list[int]:
    """Bit masks of ``n_blocks`` contiguous blocks covering the 32 bits."""
    sizes = [BITS // n_blocks + (1 if i < BITS % n_blocks else 0) for i in range(n_blocks)]
    masks, start = [], 0
    for size in sizes:
        masks.append(((1 << size) - 1) << start)
        start += size
    return masks


def choose_blocks(distinct_fingerprints: int, max_distance: int, largest: int = 16) -> int:
    """Block count that minimises the rows of the candidate join.

    Each fingerprint is keyed once per combination of ``blocks - max_distance``
    blocks, and each key bucket pairs up everything in it.  More blocks mean
    more keys per fingerprint but longer keys, so fewer candidates; the best
    count grows with the number of distinct fingerprints.
    """
    n = max(distinct_fingerprints, 1)
    best, best_cost = None, None
    for b in range(max_distance + 1, min(largest, BITS) + 1):
        keys = comb(b, b - max_distance)
        # The shortest keys (the smallest blocks) give the most crowded buckets.
        key_bits = bin(sum(_blocks(b)[max_distance:])).count("1")
        cost = n * keys + keys * n * n / 2 ** (key_bits + 1)
        if best_cost is None or cost < best_cost:
            best, best_cost = b, cost
    return best


def near_duplicate_pairs(fps: DataFrame, max_distance: int = 3, blocks: int | None = None) -> DataFrame:
    """Document pairs whose fingerprints differ in at most ``max_distance`` bits.

    Output ``(a, b, distance)`` with ``a < b`` by doc id.  Candidate search
    runs on distinct fingerprints: the 32 bits are cut into ``blocks`` blocks,
    and two fingerprints within the distance agree on at least
    ``blocks - max_distance`` whole blocks, so joining on every combination of
    that many blocks finds every pair.  Without ``blocks`` the count is chosen
    from the number of distinct fingerprints (:func:`choose_blocks`).  Each
    pair is kept only under the first
    combination it matches, so no distinct is needed.  Documents sharing a
    fingerprint pair up at distance 0.
    """
    k = max_distance
    if not 0 <= k < BITS:
        raise ValueError("max_distance must be between 0 and 31")
    if blocks is None:
        # Counting fingerprints and joining them would compute them twice;
        # a reliable checkpoint computes them once for both.
        work_root(fps.sparkSession)
        fps = fps.select("doc_id", "simhash").checkpoint(eager=True)
    distinct = fps.select("simhash").distinct()
    n_blocks = blocks or choose_blocks(distinct.count(), k)
    if n_blocks <= k or n_blocks > BITS:
        raise ValueError("blocks must exceed max_distance and be at most 32")
    masks = _blocks(n_blocks)
    combos = [sum(masks[i] for i in c) for c in combinations(range(n_blocks), n_blocks - k)]

    keyed = distinct.select(
        "simhash",
        F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in combos])).alias("combo", "key"),
    )
    left = keyed.select(F.col("simhash").alias("f1"), "combo", "key")
    right = keyed.select(F.col("simhash").alias("f2"), "combo", "key")
    diff = F.col("f1").bitwiseXOR(F.col("f2"))
    first_combo = F.lit(None).cast("int")
    for i in reversed(range(len(combos))):
        first_combo = F.when(diff.bitwiseAND(F.lit(combos[i])) == 0, F.lit(i)).otherwise(first_combo)
    close = (
        left.join(right, ["combo", "key"])
        .where((F.col("f1") < F.col("f2")) & (F.bit_count(diff) <= k))
        .where(first_combo == F.col("combo"))
        .select("f1", "f2", F.bit_count(diff).cast("int").alias("distance"))
    )
    d1 = fps.select(F.col("doc_id").alias("d1"), F.col("simhash").alias("f1"))
    d2 = fps.select(F.col("doc_id").alias("d2"), F.col("simhash").alias("f2"))
    different = close.join(d1, "f1").join(d2, "f2").select(
        F.least("d1", "d2").alias("a"), F.greatest("d1", "d2").alias("b"), "distance"
    )
    same = (
        d1.join(d2, F.col("f1") == F.col("f2"))
        .where(F.col("d1") < F.col("d2"))
        .select(F.col("d1").alias("a"), F.col("d2").alias("b"), F.lit(0).alias("distance"))
    )
    return different.unionByName(same)
