"""Prepares a document table for language-model training.

The stages keep documents in a known language, cut repeated passages, keep one
of each group of near duplicates, drop documents that hold benchmark passages,
and turn the texts into token ids.  ``run`` applies them in turn; each stage's
result is written as Parquet and read again, so a lost executor or a failed
stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from cograph.llm.jobs import table, vocabulary
from cograph.sources.store import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language or too close between two; learns from the rows that name theirs."""
    identified = language_id.identify(docs, language_id.train(docs))
    return identified.where(language_id.accepted()).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of lines that an earlier document has, and drops documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs).where("n_removed_lines = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its shingles of five words."""
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the texts by their token ids."""
    return bpe.encode(docs, vocabulary()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents under ``sf_dir``; results lie in the session's shared checkpoint folder."""
    docs, root = table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
