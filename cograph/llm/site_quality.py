"""Document quality from a classifier's evidence and the standing of the site.

A small classifier judges the text alone.  Sites are judged by the average of
their documents: a host's rate is shrunk towards the corpus, a section's
towards its host, both the more the fewer documents there are and the less such
rates differ in this corpus.  The section's
rate, without the document itself, is the prior that the text's evidence updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.llm.text import NOT_SPACE, byte_table, counts_per_row, hash_spans, repeats, spans, sums_per_row, text_runs

#: Bound of the training sample, in labelled documents.
SAMPLE = 20_000
#: Bounds of how many documents a prior may count for.
PRIOR = (1.0, 1e6)

#: Shares of bytes that the classifier looks at.
_KINDS = [byte_table(lambda b, k=k: chr(b) in k) for k in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!", "#$%&*", "<>{}[]=\\/_", ".,;:?", "\n")]
N_FEATURES = len(_KINDS) + 4


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of kinds of bytes, word length, repetition, length."""
    rows = len(offsets) - 1
    start, end, row = spans(data, offsets, NOT_SPACE)
    words, size = np.maximum(counts_per_row(row, rows), 1), np.maximum(np.diff(offsets), 1)
    earlier, _ = repeats(row, hash_spans(data, start, end))
    longest = np.zeros(rows)
    np.maximum.at(longest, row, end - start)
    columns = [np.sqrt(sums_per_row(k[data], offsets) / size) for k in _KINDS]
    columns += [size / words / 10, counts_per_row(row[earlier], rows) / words, np.log1p(words) / 10, np.log1p(longest) / 10]
    return np.column_stack(columns)


def _with_numbers(docs: DataFrame, name: str, numbers) -> DataFrame:
    """Replaces the text by an array of numbers computed from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch):
                values = numbers(features(data, offsets))
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                part = batch.slice(first, end - first).select([n for n in batch.schema.names if n != "text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, values.reshape(-1))], [*part.schema.names, name])

    schema = docs.select(*(c for c in docs.columns if c != "text"), F.lit(None).cast("array<double>").alias(name)).schema
    return docs.mapInArrow(run, schema)


def train(labelled: DataFrame, label: str = "quality", steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on at most :data:`SAMPLE` labelled documents, those with the lowest text hashes."""
    chosen = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).cast("double").alias("y"), "text")
    measured = _with_numbers(chosen.withColumn("lot", F.xxhash64("text")), "x", lambda x: x)
    rows = measured.orderBy("lot", "y").limit(SAMPLE).select("x", "y").collect()
    weights = np.zeros(N_FEATURES + 1)
    if not rows:
        return weights
    x = np.column_stack([np.ones(len(rows)), np.array([r.x for r in rows])])
    y = np.array([r.y for r in rows])
    for _ in range(steps):  # Newton's method with a light ridge penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
    return weights


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, within: float) -> float:
    """How many documents a parent's rate counts for in its children's, from the spread of these.

    ``groups`` has each child's ``n`` and ``sum`` and its ``parent_n`` and ``parent_sum``;
    ``within`` is the variance inside the smallest groups.  Children that differ by no more
    than chance tell nothing of their own, so the prior gets its greatest strength.
    """
    apart = F.col("sum") / F.col("n") - F.col("parent_sum") / F.col("parent_n")
    # Each child's share of its parent's documents; these add up to the number of parents.
    share = F.col("n") / F.col("parent_n")
    spread, free, weight = groups.agg(F.sum(F.col("n") * apart * apart), F.sum(1 - share), F.sum(F.col("n") * (1 - share))).first()
    between = (spread - free * within) / weight if weight else 0.0
    return min(max(within / between, PRIOR[0]), PRIOR[1]) if between > 0 else PRIOR[1]


def score(docs: DataFrame, weights: np.ndarray, host: str, section: str) -> DataFrame:
    """Every document with ``text_quality``, ``host_quality``, ``site_quality`` and ``quality`` (0 to 1) in place of its text.

    ``docs`` has ``doc_id``, ``text`` and the two site columns; null hosts and
    sections are sites of their own, and null texts count as empty.  Rows that repeat
    an id are documents of their own.
    """
    judged = _with_numbers(
        docs.select("doc_id", "text", F.col(host).alias("host"), F.col(section).alias("section")),
        "p",
        lambda x: 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))[:, None],
    )
    judged = judged.select("doc_id", "host", "section", F.col("p")[0].alias("p")).checkpoint()
    sections = judged.groupBy("host", "section").agg(F.sum("p").alias("section_sum"), F.count("*").alias("section_n"), F.sum(F.col("p") * F.col("p")).alias("squares"))
    hosts = sections.groupBy("host").agg(F.sum("section_sum").alias("host_sum"), F.sum("section_n").alias("host_n"))
    total, n = judged.agg(F.sum("p"), F.count("*")).first()
    overall = F.lit(total / n if n else 0.5)
    sites = sections.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h"))).drop("h")
    squares = F.sum(F.col("squares") - F.col("section_sum") * F.col("section_sum") / F.col("section_n"))
    inside, free = sections.agg(squares, F.sum(F.col("section_n") - 1)).first()
    within = max(inside / free, 1e-9) if free else 1e-9
    names = {"section_n": "n", "section_sum": "sum", "host_n": "parent_n", "host_sum": "parent_sum"}
    section_prior = prior_strength(sites.withColumnsRenamed(names), within)
    whole = hosts.select(F.col("host_n").alias("n"), F.col("host_sum").alias("sum"), F.lit(n or 1).alias("parent_n"), F.lit(total or 0.0).alias("parent_sum"))
    host_prior = prior_strength(whole, within)
    sites = sites.drop("squares").withColumnsRenamed({"host": "site_host", "section": "site_section"})
    same = F.col("host").eqNullSafe(F.col("site_host")) & F.col("section").eqNullSafe(F.col("site_section"))
    host_rate = (F.col("host_sum") - F.col("p") + host_prior * overall) / (F.col("host_n") - 1 + host_prior)
    site_rate = (F.col("section_sum") - F.col("p") + section_prior * F.col("host_quality")) / (F.col("section_n") - 1 + section_prior)
    posterior = _odds(F.col("text_quality")) + _odds(F.col("site_quality")) - _odds(overall)
    return (
        judged.join(sites, same)
        .withColumn("host_quality", host_rate)
        .withColumn("site_quality", site_rate)
        .withColumnRenamed("p", "text_quality")
        .withColumn("quality", 1 / (1 + F.exp(-posterior)))
        .select("doc_id", "host", "section", "text_quality", "host_quality", "site_quality", "quality")
    )
