"""Quality scores: held-out accuracy, and the pull of a site on its documents."""

import numpy as np
from pyspark.sql import functions as F

from cograph.llm import site_quality
from cograph.llm.jobs import scored_documents, table
from tests.conftest import folder


def test_held_out_labels_are_ranked_well(spark):
    labels = table(spark, folder("sf0.1"), "labels").select("doc_id", F.col("quality").alias("label"))
    rows = scored_documents(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id").select("quality", "label").collect()
    good, bad = (np.array([r.quality for r in rows if r.label == v]) for v in (1, 0))
    assert len(bad) > 50 and (good[:, None] > bad[None, :]).mean() > 0.9


def test_a_good_site_lifts_its_documents_and_odd_rows_have_scores(spark):
    weights = np.zeros(site_quality.N_FEATURES + 1)
    weights[1] = -8.0  # capitals are bad
    rows = [(i, "plain words", "good", "a") for i in range(80)] + [(100 + i, "LOUD WORDS", "bad", "a") for i in range(80)]
    rows += [(1000, "Some Words", "good", "a"), (1001, "Some Words", "bad", "a"), (1002, "Some Words", "new", None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    got = {r.doc_id: r.quality for r in site_quality.score(docs, weights, "host", "path").collect()}
    assert len(got) == len(rows) and all(0 <= q <= 1 for q in got.values())
    assert got[1000] > got[1002] > got[1001]
    assert site_quality.score(docs.limit(0), weights, "host", "path").count() == 0
