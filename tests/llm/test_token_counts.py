"""Piece counts against a splitter that backs up."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cograph.llm.jobs import vocabulary
from cograph.llm.token_counts import PieceCounter, count_tokens


def split(word, pieces):
    rest, n = b" " + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not size:
            return 1
        rest, n = rest[size:], n + 1
    return n


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("ab ", min_size=1, max_size=5), max_size=12), st.text("abc", min_size=1, max_size=12))
def test_counts_equal_backing_up(pieces, word):
    pieces = {p.encode() for p in pieces}
    assert PieceCounter(pieces).count(word.encode()) == split(word.encode(), pieces)


def test_rows(spark):
    pieces = set(vocabulary().pieces)
    texts = [None, "", "the  unbelievable\n漢字", "x" * 20_000, "the the", "the the"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, PieceCounter(pieces)).collect()}
    assert got == {i: (len((t or "").split()), sum(split(w.encode(), pieces) for w in (t or "").split())) for i, t in enumerate(texts)}
