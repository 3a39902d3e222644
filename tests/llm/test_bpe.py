"""Byte-pair encoding against the tokenizers library, and exact round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cograph.llm import bpe
from cograph.llm.jobs import vocabulary


@pytest.fixture(scope="module")
def words():
    return vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids(words, text):
    return np.frombuffer(words.encode(text), np.int32).tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(st.sampled_from("abeht 's<|endoftx>\n\r\t0é́ 漢 \x85"), max_size=60)))
def test_ids_equal_the_library_and_decode_back(words, library, text):
    want = library.encode(text, add_special_tokens=False).ids
    assert ids(words, text) == want
    assert words.decode(want) == text == library.decode(want, skip_special_tokens=False)


def test_every_character_is_cut_alike_by_both_patterns(words):
    for first in [*range(0, 0xD800, 64), *range(0xE000, 0x10000, 64)]:
        text = "".join(f"a{chr(c)} {chr(c)}1{chr(c)}" for c in range(first, first + 64))
        assert words.cut_plain.findall(text) == words.cut.findall(text)


def test_special_tokens_long_runs_and_broken_ids(words, library):
    for text in ["a <|endoftext|> b", "<|endoftext|>" * 3, " \n<|endoftext|>", "ab" * 20_000, " " * 5000 + "x", "the " * 5000]:
        assert ids(words, text) == library.encode(text, add_special_tokens=False).ids
    half = ids(words, "漢")[:1]
    assert words.decode(half) == library.decode(half, skip_special_tokens=False) == "�"


def test_rows_keep_their_columns(spark, words):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    tokens = bpe.encode(docs.withColumnRenamed("token_ids", "other").selectExpr("*", "'old' token_ids"), words)
    assert tokens.columns == ["doc_id", "other", "token_ids"]
    got = sorted(map(tuple, bpe.decode(tokens, words).collect()), key=str)
    want = [(i, o, t or "") for i, t, o in rows]
    assert got == sorted(want, key=str)
    assert bpe.encode(docs.limit(0), words).count() == 0
