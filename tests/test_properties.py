"""Parsers and fingerprints against plain-Python statements of their rules.

Inputs are generated (made up for the tests) and include the awkward cases:
empty items, commas inside names, signed and padded offsets, out-of-range
numbers, every whitespace character the JVM's ``\\s`` covers, no-break
spaces (not whitespace there), Cyrillic and characters outside the BMP.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.operators import fingerprints as h
from cograph.operators import records as r

from .records import mentions_record

INT32 = (-(2**31), 2**31 - 1)


def expected_mentions(field: str):
    out = []
    items = [x for x in field.split(";") if x != ""]
    for pos, item in enumerate(items):
        pieces = item.split(",")
        if len(pieces) < 2:
            continue
        text = pieces[1].strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            continue
        value = int(text)
        if not INT32[0] <= value <= INT32[1]:
            continue
        out.append((pos, pieces[0], value))
    return out


names = st.sampled_from(["Ana", "Bo Li", "Smith, Jr", "Zoë", "Кира", "", " x "])
offsets = st.sampled_from(["0", "5", " 7 ", "+3", "-2", "007", "x", "", "1.5", "2147483647", "2147483648", "-2147483649"])
item = st.one_of(
    st.tuples(names, offsets).map(lambda t: f"{t[0]},{t[1]}"),
    st.tuples(names, offsets).map(lambda t: f"{t[0]},{t[1]},extra"),
    names,
    st.just(""),
)
field12 = st.lists(item, max_size=8).map(";".join)


@settings(max_examples=12, deadline=None)
@given(st.lists(field12, min_size=1, max_size=20))
def test_person_mentions_follow_the_item_rules(spark, fields):
    raw = spark.createDataFrame(
        [(i, mentions_record(f"r{i}", f)) for i, f in enumerate(fields)], "seq bigint, value string"
    )
    got = sorted((x.seq, x.pos, x.name, x.offset) for x in r.person_mentions(raw, on_error="drop").collect())
    want = sorted((i, pos, name, off) for i, f in enumerate(fields) for pos, name, off in expected_mentions(f))
    assert got == want


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-le")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "little")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def expected_shingles(text: str) -> list[int]:
    if text == "":
        return [0]
    collapsed = re.sub("[ \t\n\x0b\f\r]+", " ", text)
    words = collapsed.split(" ")
    while words and words[-1] == "":
        words.pop()
    if not words:
        return []
    if len(words) == 1:
        return [java_hash(words[0])]
    return [java_hash(words[i] + " " + words[i + 1]) for i in range(len(words) - 1)]


def expected_simhash(hashes: list[int], weighted: bool) -> int:
    n = len(hashes)
    out = 0
    for b in range(32):
        total = 0
        for i, v in enumerate(hashes):
            w = n - i if weighted else 1
            total += w if (v >> b) & 1 else -w
        if total > 0:
            out |= 1 << b
    return out


texts = st.text(alphabet=st.sampled_from(list("ab é") + ["\t", "\n", "\x0b", "\x0c", "\r", " ", "Ж", "\U0001F600"]), max_size=30)


@settings(max_examples=12, deadline=None)
@given(st.lists(texts, min_size=1, max_size=25))
def test_shingles_and_fingerprints_follow_the_rules(spark, docs):
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    shingles = {}
    for x in h.shingle_table(df).collect():
        shingles.setdefault(x.doc_id, []).append((x.pos, x.hash))
    plain = {x.doc_id: x.simhash for x in h.simhash_table(df).collect()}
    weighted = {x.doc_id: x.simhash for x in h.weighted_simhash_table(df).collect()}
    for i, text in enumerate(docs):
        want = expected_shingles(text)
        assert [v for _, v in sorted(shingles.get(i, []))] == want, repr(text)
        assert plain[i] == expected_simhash(want, False), repr(text)
        assert weighted[i] == expected_simhash(want, True), repr(text)
