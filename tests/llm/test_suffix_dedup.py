"""Repeated strings against a scan that remembers every string."""

import os
import random

import numpy as np

from cograph.llm import suffix_dedup
from cograph.sources.store import work_root


def scan(rows, length):
    seen, out = set(), []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = [True] * length
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_removed_bytes_equal_a_scan(spark):
    draw = random.Random(2)
    passages = ["".join(draw.choices("abcdé \n\0", k=draw.randint(30, 220))) for _ in range(12)]
    texts = ["".join(draw.choice(passages)[draw.randint(0, 9) :] + draw.choice(["", "x", "yz"]) for _ in range(draw.randint(1, 5))) for _ in range(50)]
    texts += [None, "", "ab" * 300, "a" * 99, "a" * 100, "a" * 101, passages[0], texts[0], texts[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length, gram in (100, 24), (40, 9):
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs, length, gram).collect())
        assert got == scan(rows, length)
    assert suffix_dedup.remove_repeated_strings(docs.limit(0)).count() == 0


def test_shards_merge_to_the_same_intervals():
    draw = random.Random(4)
    pieces = ["".join(draw.choices("ab", k=draw.randint(5, 40))).encode() for _ in range(40)]
    joined = b"\xff".join(pieces) + b"\xff"
    place, interval = suffix_dedup.merged_intervals(pieces, length=6, shard=100)
    alone, same = suffix_dedup.merged_intervals(pieces, length=6)
    assert len(set(zip(interval[np.argsort(place)], same[np.argsort(alone)]))) == len(set(interval)) == len(set(same))
    heads = {}
    for p, i in zip(place, interval):
        head = joined[p : p + 6]
        heads.setdefault(int(i), set()).add(head if b"\xff" not in head else (int(p), head))
    assert sorted(place) == list(range(len(joined)))
    assert all(len(h) == 1 for h in heads.values())
    assert len({h for s in heads.values() for h in s if isinstance(h, bytes)}) == sum(isinstance(next(iter(h)), bytes) for h in heads.values())


def test_a_phrase_in_many_surroundings_is_not_held_in_one_task(spark, monkeypatch):
    draw = random.Random(6)
    most, merge = 4000, suffix_dedup._repeats

    def bounded(rows, length):
        assert sum(len(r[1]) for r in rows) <= 2 * most
        return merge(rows, length)

    monkeypatch.setattr(suffix_dedup, "MERGED", most)
    monkeypatch.setattr(suffix_dedup, "_repeats", bounded)
    phrase, passage = "".join(draw.choices("abcdé", k=70)), "".join(draw.choices("abcdé", k=130))
    texts = ["".join(draw.choices("efgh", k=90)) + draw.choice([phrase, phrase, passage]) + "".join(draw.choices("efgh", k=90)) for _ in range(300)]
    texts += [texts[4][30:], "x" + texts[5][:150], texts[6]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs).collect())
    assert got == scan(rows, 100)


def test_pieces_of_usual_groups_are_not_stored(spark):
    def stored():
        root = work_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names)

    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefghijklmnop", k=4000)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "x" + t[7:]) for i, t in enumerate(texts)]
    before = stored()
    found = suffix_dedup.repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(100, 160))
    assert stored() - before < 4000 * 60 / 2


def test_rows_grow_with_the_texts_when_groups_outgrow_a_task(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)
    draw = random.Random(10)
    phrases = ["".join(draw.choices("abcdé", k=30)) for _ in range(5)]
    rows = [(i, "".join(draw.choices("efgh", k=90)) + phrases[i % 5] + "".join(draw.choices("efgh", k=90))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = type(docs).mapInArrow

    def counted(self, run, schema):
        def counting(batches):
            for batch in run(batches):
                made.add(len(batch))
                yield batch

        return plain(self, counting, schema)

    def rows_made(n):
        before = made.value
        suffix_dedup.repeated_strings(docs.where(f"doc_id < {n}")).collect()
        return made.value - before

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    monkeypatch.setattr(suffix_dedup, "MERGED", 200 * 50)
    assert rows_made(500) < 2 * 5 * rows_made(100)
