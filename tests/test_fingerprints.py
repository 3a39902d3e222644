"""SimHash fingerprints: shingle hashes, bit votes and near-duplicate search."""

from __future__ import annotations

import random
from itertools import combinations

from cograph.operators import fingerprints as h

# Texts with their shingle hashes, plain and weighted fingerprints (signed).
CASES = [
    ("", [0], 0, 0),
    (" ", [], 0, 0),
    ("a", [97], 97, 97),
    ("a b", [94307], 94307, 94307),
    ("a  b ", [94307], 94307, 94307),
    (" a b", [1089, 94307], 65, 1089),
    ("a b c", [94307, 95269], 94241, 94307),
    ("\U0001F600 x", [1703757051], 1703757051, 1703757051),
    ("the quick brown fox jumps", [2119967102, -1290152637, -981791003, 645536628], 643301732, 1985479014),
    ("the quick brown fox leaps", [2119967102, -1290152637, -981791003, 646895482], 639108450, 1985480038),
]


def _docs(spark):
    return spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(CASES)], "doc_id bigint, text string")


def test_shingle_hashes(spark):
    got = {}
    for r in h.shingle_table(_docs(spark)).collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.hash))
    for i, (_, hashes, _, _) in enumerate(CASES):
        assert [x for _, x in sorted(got.get(i, []))] == hashes


def test_plain_and_weighted_fingerprints(spark):
    plain = {r.doc_id: r.simhash for r in h.simhash_table(_docs(spark)).collect()}
    weighted = {r.doc_id: r.simhash for r in h.weighted_simhash_table(_docs(spark)).collect()}
    for i, (_, _, p, w) in enumerate(CASES):
        assert plain[i] == p % (1 << 32)
        assert weighted[i] == w % (1 << 32)


def test_report_renders_bits(spark):
    fps = spark.createDataFrame([(1, 643301732), (2, 4294967295)], "doc_id bigint, simhash bigint")
    rows = {r.doc_id: r for r in h.fingerprint_report(fps).collect()}
    assert rows[1].bits == "00100110010110000000000101100100" and rows[1].signed_hash == 643301732
    assert rows[2].signed_hash == -1 and rows[2].bits == "1" * 32


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(7)
    base = [rnd.getrandbits(32) for _ in range(60)]
    values = []
    for b in base:
        values.append(b)
        for _ in range(rnd.randint(0, 3)):
            flipped = b
            for bit in rnd.sample(range(32), rnd.randint(0, 4)):
                flipped ^= 1 << bit
            values.append(flipped)
    fps = spark.createDataFrame(list(enumerate(values)), "doc_id bigint, simhash bigint")
    expected = {
        (a, b, bin(x ^ y).count("1"))
        for (a, x), (b, y) in combinations(enumerate(values), 2)
        if bin(x ^ y).count("1") <= 3
    }
    for blocks in (None, 4, 8):
        got = {(r.a, r.b, r.distance) for r in h.near_duplicate_pairs(fps, 3, blocks).collect()}
        assert got == expected, blocks


def test_fingerprints_shuffle_once_after_partial_sums(spark):
    plan = h.simhash_table(_docs(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert "partial_sum" in plan
