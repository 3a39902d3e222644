"""Quality rules judged per document and per host.

Documents are measured word by word and tested against simple rules.  A host
whose documents fail a rule too often is rejected as a whole, so its remaining
pages go too.  Small hosts have noisy rates; each rate is therefore shrunk
towards the corpus by a beta prior fitted to the spread of all hosts' rates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.text import (
    NOT_NEWLINE,
    NOT_SPACE,
    byte_table,
    counts_per_row,
    hash_spans,
    ngrams,
    repeats,
    spans,
    sums_per_row,
    text_runs,
    whole_ngrams,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOL = byte_table(lambda b: chr(b) in "#*$%&|<>")
_FIRST_BYTE = byte_table(lambda b: b & 0xC0 != 0x80)

#: A document fails as soon as one of these holds.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
#: Counted against a host, though they don't fail a document.
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

#: A host is rejected above this share of failures.
MAX_RATE = 0.5
#: Documents that the prior may count for at most, when all hosts are alike.
MAX_PRIOR = 1000.0


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text by :data:`MEASURES` (``bigint``); a null text counts as empty.

    Words are runs of anything but ASCII white space.  ``n_lines`` are lines with
    a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words in three-word windows that the text has twice
    or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch, text):
                rows = end - first
                start, stop, row = spans(data, offsets, NOT_SPACE)
                inside = NOT_SPACE[data]
                triple = ngrams(hash_spans(data, start, stop), 3)
                whole = np.flatnonzero(whole_ngrams(row, 3))
                _, again = repeats(row[whole], triple[whole])
                covered = np.zeros(len(row), dtype=bool)
                for j in range(3):
                    covered[whole[again] + j] = True
                line, line_end, line_row = spans(data, offsets, NOT_NEWLINE)
                worded = np.searchsorted(start, line_end) > np.searchsorted(start, line)
                line, line_end, line_row = line[worded], line_end[worded], line_row[worded]
                copied, _ = repeats(line_row, hash_spans(data, line, line_end))
                values = [
                    counts_per_row(row, rows),
                    sums_per_row(inside & _FIRST_BYTE[data], offsets),
                    sums_per_row(_SYMBOL[data], offsets),
                    counts_per_row(line_row, rows),
                    counts_per_row(line_row[copied], rows),
                    counts_per_row(row[covered], rows),
                ]
                part = batch.slice(first, rows).select([n for n in batch.schema.names if n != text and n not in MEASURES])
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, values)], [*part.schema.names, *MEASURES])

    kept = docs.drop(*(m for m in MEASURES if m != text))
    schema = kept.drop(text).withColumns({m: F.lit(None).cast("long") for m in MEASURES}).schema
    return kept.mapInArrow(run, schema)


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_RATE) -> DataFrame:
    """``(host, n_docs, worst_rate, host_failed)`` for every host, null among them.

    For each rule, the hosts' failure rates give a beta prior: its mean is the
    corpus rate, its strength follows from how much more the rates differ than
    chance explains.  A host fails if a posterior rate exceeds ``max_rate``.
    """
    rules = list(HOST_RULES)
    failures = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(HOST_RULES[r])).alias(r) for r in rules)
    )
    long = failures.select(
        "host", "n_docs", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules))).alias("f")
    ).select("host", "n_docs", "f.*")
    n, rate = F.col("n_docs"), F.col("failed") / F.col("n_docs")
    moments = long.groupBy("rule").agg(
        (F.sum("failed") / F.sum(n)).alias("mean"),
        (F.sum(n * rate * rate) / F.sum(n)).alias("square"),
        (F.count("*") / F.sum(n)).alias("hosts_per_doc"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    excess = F.col("square") - F.col("mean") * F.col("mean") - chance * F.col("hosts_per_doc")
    strength = F.when(excess * (MAX_PRIOR + 1) <= chance, F.lit(MAX_PRIOR)).otherwise(F.greatest(chance / excess - 1, F.lit(1.0)))
    priors = moments.select("rule", "mean", strength.alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    worst = long.join(priors, "rule").groupBy("host").agg(F.max("n_docs").alias("n_docs"), F.max(shrunk).alias("worst_rate"))
    return worst.withColumn("host_failed", F.col("worst_rate") > max_rate)


def judge(docs: DataFrame, host: str, text: str = "text", max_rate: float = MAX_RATE) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept`` in place of its text.

    A document is kept if it passes :data:`BASE_RULES` and its host isn't
    rejected.  Documents without a host form one host.  Columns of the
    same names are replaced.
    """
    measured = measure(docs, text).checkpoint()
    rejected = host_verdicts(measured, host, max_rate).where("host_failed").select(F.col("host").alias("rejected_host"), "host_failed")
    base_failed = F.expr(" OR ".join(f"({r})" for r in BASE_RULES.values()))
    return (
        measured.drop("base_failed", "kept", "host_failed", "rejected_host")
        .join(rejected, F.col(host).eqNullSafe(F.col("rejected_host")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull())
        .drop("rejected_host", "host_failed")
    )
