"""Language identification by compression.

Each language has a dictionary: text written in it, given to the Zstandard
compressor as raw content.  A document is compressed once with each
dictionary, and the one that makes it smallest names its language.  Texts are
cut into blocks that are compressed apart, so the whole text counts and not only
the start, after which a text would serve as its own dictionary.  When two
dictionaries do nearly as well, the document may be rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cograph.llm.text import text_runs

#: Bound of the training sample: excerpts per language, and characters of each.
EXCERPTS = 64
EXCERPT_CHARS = 2000
#: Bytes compressed at a time.
BLOCK = 2048
LEVEL = 6
UNKNOWN = "und"
#: Documents whose best dictionary saves less than this over the next are rejected.
MIN_MARGIN = 0.005

_LETTER = regex.compile(r"\p{L}")
_SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalpha())


def plain(text: str) -> bytes:
    """What of a text tells its language: no capitals, ASCII digits or signs."""
    return text.lower().encode().translate(None, _SIGNS)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from at most :data:`EXCERPTS` excerpts of its documents.

    The excerpts are those with the lowest hashes among all labelled documents,
    so the same table always gives the same dictionaries.  Equal excerpts count
    once, and short ones only fill places that longer ones leave.  Texts without
    letters and null languages are passed over.
    """
    excerpt = F.substring(text, 1, EXCERPT_CHARS)
    excerpts = (
        labelled.where(F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), excerpt.alias("excerpt"))
        .where(F.col("excerpt").rlike(r"\p{L}"))
        .withColumns({"short": F.length("excerpt") <= EXCERPT_CHARS // 10, "lot": F.xxhash64("excerpt")})
    )
    # Only hashes are ranked, so the excerpts themselves aren't shuffled.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("short", "lot"))
    chosen = excerpts.select("lang", "short", "lot").distinct().withColumn("place", place).where(F.col("place") <= EXCERPTS)
    sample = excerpts.join(F.broadcast(chosen), ["lang", "short", "lot"]).groupBy("lang", "place").agg(F.min("excerpt").alias("excerpt"))
    parts: dict[str, list[str]] = {}
    for row in sorted(sample.select("lang", "place", "excerpt").collect()):
        parts.setdefault(row.lang, []).append(row.excerpt)
    return {name: plain("\n".join(texts)) for name, texts in parts.items()}


@functools.lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    ready = []
    for name, content in dictionaries:
        prefix = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prefix.precompute_compress(level=LEVEL)
        ready.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=prefix, write_content_size=False)))
    return ready


def classify(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language whose dictionary compresses the text best, and its saving over the runner-up from 0 to 1."""
    if not dictionaries or not _LETTER.search(text):
        return UNKNOWN, 0.0
    content = plain(text)
    blocks = [content[i : i + BLOCK] for i in range(0, len(content), BLOCK)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in _compressors(dictionaries))
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to every document, from its text alone.

    A text without letters, or a null one, is :data:`UNKNOWN` with score 0.
    Equal savings go to the language that sorts first.  Columns of the same
    names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch, text):
                raw = data.tobytes()
                found = [classify(raw[a:b].decode(), known.value) for a, b in zip(offsets[:-1], offsets[1:])]
                part = batch.slice(first, end - first)
                columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return docs.mapInArrow(run, schema)


def accepted(min_margin: float = MIN_MARGIN):
    """Condition on an identified document: a known language, by more than a narrow margin."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)
