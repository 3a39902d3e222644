"""The whole pipeline on the small tables: what each stage must drop is gone and the rest is intact."""

import re

import numpy as np
import pytest

import corpus_pipeline
from cograph.llm.jobs import table, vocabulary
from tests.conftest import folder


def sentences(text):
    return [part for part in re.split(r"\n|(?<=[.!?]) ", text) if part]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pipeline(spark, name):
    docs = table(spark, folder(name), "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = corpus_pipeline.run(spark, folder(name)).collect()
    assert 0.6 * len(before) < len(after) < len(before)
    words = vocabulary()
    for row in after:
        text = words.decode(np.array(row.token_ids).tolist())
        have = iter(sentences(before[row.doc_id]))
        assert all(part in have for part in sentences(text)), "whole lines and sentences are only ever removed"
        assert row.n_tokens == len(row.token_ids) and row.n_chars == len(text)
