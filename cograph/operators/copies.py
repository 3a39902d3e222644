"""Copies among article texts, found by fingerprint and confirmed by what the texts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.operators import fingerprints as h
from cograph.operators.components import components

OVERLAP = 0.8


def article_copies(docs: DataFrame, max_distance: int = 3, overlap: float = OVERLAP) -> DataFrame:
    """``(doc_id, kept_id, copies)``: for every text with words the one kept for its group, and the group's size.

    Two texts are copies if their fingerprints differ in at most ``max_distance`` bits
    and their sets of word pairs overlap by at least ``overlap``.  Copies of copies
    belong together.  The earliest ``published`` stays, ties by ``doc_id``.

    Texts with equal fingerprints and word pairs are compared as one, so a large group
    of exact copies costs no pairs.
    """
    texts = docs.where(h.has_words(F.col("text")))
    pairs = h.shingle_table(texts).groupBy("doc_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
    marked = pairs.join(h.simhash_table(texts), "doc_id").withColumn("same", F.xxhash64("simhash", "hashes")).checkpoint()
    alike = marked.groupBy("same").agg(F.min(F.struct("doc_id", "simhash", "hashes")).alias("one")).select("same", "one.*").checkpoint()

    close = h.near_duplicate_pairs(alike.select("doc_id", "simhash"), max_distance).checkpoint()
    close = close.select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"))
    left, right = (alike.select(F.col("doc_id").alias(f"doc_{side}"), F.col("same").alias(side), F.col("hashes").alias(f"hashes_{side}")) for side in "ab")
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    either = F.size("hashes_a") + F.size("hashes_b") - common
    links = close.join(left, "doc_a").join(right, "doc_b").where(common >= overlap * either).select("a", "b")
    groups = components(links.checkpoint())

    named = marked.select("doc_id", "same").join(groups.withColumnRenamed("node", "same"), "same", "left")
    named = named.select("doc_id", F.coalesce("component", "same").alias("group")).join(texts.select("doc_id", "published"), "doc_id").checkpoint()
    kept = named.groupBy("group").agg(F.min(F.struct("published", "doc_id")).alias("first"), F.count("*").alias("copies"))
    return named.join(kept, "group").select("doc_id", F.col("first.doc_id").alias("kept_id"), "copies")


def deduplicate_articles(docs: DataFrame, max_distance: int = 3, overlap: float = OVERLAP) -> DataFrame:
    """The articles that :func:`article_copies` keeps, unchanged, with ``copies``, the size of each one's group."""
    kept = article_copies(docs, max_distance, overlap).where("doc_id = kept_id").select("doc_id", "copies")
    return docs.join(kept, "doc_id")
