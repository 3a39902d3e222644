"""Packing: every token once, in gapless sequences with little padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from cograph.llm import packing
from cograph.llm.jobs import packed_documents, vocabulary

from tests.conftest import folder


def padding(total: int, capacity: int) -> int:
    return 0 if total & (total - 1) == 0 else capacity - total


def check(pieces, texts, end_id, capacity):
    """``texts`` as (key, text) rows; returns the padding and the tokens."""
    words = vocabulary()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        sequences[p.sequence_id].append((p.offset, len(ids)))
        documents[p.doc_id, p.doc_tokens].append((p.start, ids))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [o for o, _ in places] == [0, *ends[:-1]] and ends[-1] <= capacity
    expected = defaultdict(list)
    for key, text in texts:
        ids = [*np.frombuffer(words.encode(text or ""), np.int32), end_id]
        expected[key, len(ids)].append(ids)
    assert set(documents) == set(expected)
    for key, parts in documents.items():
        if len(expected[key]) == 1:
            parts.sort(key=lambda part: part[0])
            assert np.concatenate([ids for _, ids in parts]).tolist() == expected[key][0]
            assert [s for s, _ in parts] == [0, *np.cumsum([len(ids) for _, ids in parts])[:-1]]
        else:
            assert sum(len(ids) for _, ids in parts) == key[1] * len(expected[key])
    totals = [sum(n for _, n in places) for places in sequences.values()]
    return sum(padding(t, capacity) for t in totals), sum(totals)


@pytest.mark.parametrize("capacity", [7, 64, 2048])
def test_pieces_cover_a_document_and_waste_little(capacity):
    for length in range(3 * capacity):
        pieces = packing.cut_lengths(length, capacity)
        assert sum(pieces) == length and all(0 < p <= capacity for p in pieces)
        assert all(capacity // (capacity // p) - p <= p * packing.PADDING for p in pieces)


def test_odd_documents(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (3, " "), (4, "one two three " * 4000), (5, "x" * 9000), (5, "x" * 9000), (6, "é<|endoftext|>🙂")]
    rows += [(i, "word " * (i % 90)) for i in range(10, 400)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, start int, ids int").repartition(3)
    pieces = packing.pack(docs, vocabulary(), end_id=1, capacity=256).collect()
    wasted, tokens = check(pieces, rows, 1, 256)
    assert wasted < 0.02 * tokens


def test_no_documents_give_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary(), 1).count() == 0


def test_very_long_white_space_is_encoded(spark):
    encoder = packing.TextEncoder(vocabulary())
    text = "a" + " " * 1_000_000 + "b"
    assert vocabulary().decode(encoder.encode(text).tolist()) == text


def test_job_packs_the_whole_table(spark):
    path = folder("sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    pieces = packing.pack(docs, vocabulary(), end_id=1).collect()
    wasted, tokens = check(pieces, [(r.doc_id, r.text) for r in docs.collect()], 1, 2048)
    assert wasted < 0.01 * tokens
    found = {(r.doc_id, r.start): r for r in packed_documents(spark, path).collect()}
    assert len(found) == len(pieces)
    for p in pieces:
        row = found[p.doc_id, p.start]
        assert (row.length, row.ids_crc32, row.doc_tokens) == (len(p.ids) // 4, zlib.crc32(p.ids), p.doc_tokens)
