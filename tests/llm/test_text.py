"""Spans and hashes of text columns against plain-Python rules."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.llm import text as T

TEXTS = st.lists(st.one_of(st.none(), st.text(st.sampled_from("aB \n\t\r\x0b\x0c\x1fé z0#"), max_size=30)), max_size=8)


def pieces(texts, keep):
    got = []
    for first, _, data, offsets in T.text_runs(pa.record_batch({"text": pa.array(texts, pa.string())})):
        start, end, row = T.spans(data, offsets, keep)
        got += [(first + int(r), bytes(data[s:e]).decode()) for s, e, r in zip(start, end, row)]
    return got


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_spans_equal_regular_expressions(texts):
    want = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert pieces(texts, T.NOT_SPACE) == want
    want = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    assert pieces(texts, T.ALPHANUMERIC) == want


def test_equal_spans_hash_alike_wherever_they_lie():
    long = "x" * 10_000 + "y"
    texts = ["ab", "", "ba ab", long, "q " + long, "y" + "x" * 10_000]
    values = {}
    for _, _, data, offsets in T.text_runs(pa.record_batch({"text": texts})):
        start, end, _ = T.spans(data, offsets, T.NOT_SPACE)
        for s, e, h in zip(start, end, T.hash_spans(data, start, end)):
            values.setdefault(bytes(data[s:e]), set()).add(int(h))
    assert all(len(v) == 1 for v in values.values())
    assert len({next(iter(v)) for v in values.values()}) == len(values) == 5


def test_runs_cover_every_row_once(monkeypatch):
    monkeypatch.setattr(T, "RUN_BYTES", 10)
    texts = ["abc", None, "x" * 25, "", "de", "f" * 9, "g"]
    got = []
    for first, end, data, offsets in T.text_runs(pa.record_batch({"text": texts}).slice(1)):
        assert first == len(got)
        got += [bytes(data[offsets[i] : offsets[i + 1]]).decode() for i in range(end - first)]
    assert got == [t or "" for t in texts[1:]]


def test_ngrams_depend_on_order_and_stay_in_rows():
    h = np.array([1, 2, 1, 2, 1], dtype=np.uint64)
    g = T.ngrams(h, 2)
    assert g[0] == g[2] and g[1] == g[3] and g[0] != g[1]
    assert list(T.whole_ngrams(np.array([0, 0, 1, 1, 1]), 2)) == [True, False, True, True]
    assert len(T.ngrams(h[:1], 3)) == 0
