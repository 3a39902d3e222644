"""Language identification: held-out accuracy, and texts that have no language."""

import pytest
from pyspark.sql import functions as F

from cograph.llm import language_id
from cograph.llm.jobs import identified_documents, table
from tests.conftest import folder


@pytest.fixture(scope="module")
def small():
    return tuple(sorted({
        "de": language_id.plain("der die das und ist nicht ein eine mit von auf werden haben wir sie ich auch nach wird bei"),
        "en": language_id.plain("the of and is not a an with from on they have we you she also after will be at which would"),
    }.items()))


def test_held_out_documents_are_recognised(spark):
    truth = table(spark, folder("sf0.01"), "documents").select("doc_id", "lang").where("lang IS NOT NULL")
    found = identified_documents(spark, folder("sf0.01")).where("held_out").join(truth, "doc_id")
    right, n = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right / n > 0.97


def test_texts_without_letters_and_close_calls(small):
    assert language_id.classify("", small) == language_id.classify("12 !? \n", small) == ("und", 0.0)
    assert language_id.classify("漢", small)[1] == 0.0
    assert language_id.classify("WIR haben das nicht auch nach der mit!", small)[0] == "de"
    assert language_id.classify("they would also have the which", small)[0] == "en"
    assert language_id.classify("they would " * 9000, small)[0] == "en"
    assert language_id.classify("text", ()) == ("und", 0.0)


def test_rows_keep_their_columns(spark, small):
    docs = spark.createDataFrame([(1, None, "a"), (None, "they would also have the which", None), (1, None, "a")], "doc_id long, text string, score string")
    got = language_id.identify(docs, dict(small)).collect()
    assert sorted(r.lang_pred for r in got) == ["en", "und", "und"]
    assert got[0].asDict().keys() == {"doc_id", "text", "lang_pred", "score"}
    assert [r.lang_pred for r in language_id.identify(docs, dict(small)).where(language_id.accepted()).collect()] == ["en"]
    assert language_id.train(docs.limit(0).withColumn("lang", F.lit("x"))) == {}


def test_short_texts_and_copies_train(spark):
    long = "the cat and the dog were in the house with the other animals " * 5
    rows = [(f"el gato y el perro {i}", "es") for i in range(9)] + [("12 34", "xx"), (None, "es")]
    rows += [(long, "en")] * 100 + [(long + "while it rained", "en"), ("a short one", "en")]
    learned = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert set(learned) == {"en", "es"}
    assert learned["es"].count(b"gato") == 9
    assert learned["en"].count(b"house") == 10 and b"rained" in learned["en"] and b"short" in learned["en"]
    found = language_id.identify(spark.createDataFrame([("el perro y el gato",)], "text string"), learned).first()
    assert found.lang_pred == "es"
