"""Named jobs: each applies one corpus operator to a folder of tables.

Every job takes ``(spark, folder)``, reads whole tables from
``<folder>/<table>.parquet`` and returns one row per document with short
digests of what the operator produced (counts, hashes, verdicts), so results
can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    sharding,
    site_quality,
    suffix_dedup,
    token_counts,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bpe.BytePairVocabulary:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.BytePairVocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    words = vocabulary()
    tokens = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), words)
    # As text, an array reads "[1, 2, 3]".
    joined = F.btrim(F.replace(F.col("token_ids").cast("string"), F.lit(" "), F.lit("")), F.lit("[]"))
    digests = tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = bpe.decode(digests, words)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and place of every document, with shard sizes in bytes nearly equal.

    A document weighs its UTF-8 bytes and one more; ``slot`` is its place in the
    shard.
    """
    sizes = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed, _ = sharding.assign(sizes, shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it and its source pass the quality rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules.judge(docs, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "n_lines"
    )


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters that aren't held out.

    A document is held out, for measuring accuracy, by a checksum of its id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    dictionaries = language_id.train(docs.where("NOT held_out"))
    return language_id.identify(docs.drop("lang"), dictionaries).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and which items those come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, folder, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that lost a passage an earlier one has, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id",
        "n_removed_lines",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_kept_bytes"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles of four words, directly or through others."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicates(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document, for token budgets and batch sizes."""
    counter = token_counts.PieceCounter(vocabulary().pieces)
    return token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), counter)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its site: the source, with languages as the source's sections.

    Learns from the labels of three quarters of the documents; ``held_out`` marks the rest.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    # The sample's ids are drawn first, so that only these few are sent to the texts.
    drawn = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "label").limit(site_quality.SAMPLE)
    weights = site_quality.train(docs.join(F.broadcast(drawn), "doc_id"), "label")
    return site_quality.score(docs, weights, "source", "lang").withColumn("held_out", held_out)


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 bytes around them starts earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeated_strings(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens; every document ends with id 1."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary(), end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
