"""People whose names differ only in case, spacing or Unicode form."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get the functions themselves and needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold(name: str) -> str:
    """The name in lower case and composed form, with single spaces between words and none around."""
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split())


def folded_names(names: DataFrame) -> DataFrame:
    """``(name, folded)`` for every distinct ``name``; SQL has no function that composes characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = pa.array([fold(name) for name in batch.column("name").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("name"), folded], ["name", "folded"])

    return names.select("name").where("name IS NOT NULL").distinct().mapInArrow(run, "name string, folded string")


def merge_name_variants(edges: DataFrame) -> DataFrame:
    """The edges between folded names, weights summed over all variants and both orientations.

    Edges between variants of one name, and names that fold to nothing, are left out.
    """
    names = folded_names(edges.select(F.explode(F.array("src", "dst")).alias("name"))).where("folded != ''").checkpoint()
    sides = [names.select(F.col("name").alias(side), F.col("folded").alias(f"{side}_folded")) for side in ("src", "dst")]
    merged = edges.join(sides[0], "src").join(sides[1], "dst").where("src_folded != dst_folded")
    ends = F.least("src_folded", "dst_folded").alias("src"), F.greatest("src_folded", "dst_folded").alias("dst")
    return merged.groupBy(*ends).agg(F.sum("weight").cast("bigint").alias("weight"))
