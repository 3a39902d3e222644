"""Zipped record archives to lines.

Spark's text reader does not open zip files, so archives are expanded in a
Python worker with ``mapInArrow``: each task reads whole archives from its
partition (an archive is never split) and emits lines in bounded Arrow
batches.  Everything downstream is native Spark.

Input is any DataFrame with ``path`` and ``content`` (binary) columns: a table
of archives, or ``spark.read.format("binaryFile")`` over a glob of zip files.

Memory per Python worker is bounded: an Arrow batch never spans partitions,
and a partition holds about :data:`TASK_BYTES` of compressed archives.  One archive
is expanded at a time, and lines leave in batches of :data:`BATCH_LINES` or about
:data:`BATCH_BYTES`.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder runs in Python workers; shipping this module's functions by
# value means executors need pyarrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "path string, entry string, line_no int, value string"
_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("entry", pa.string()), ("line_no", pa.int32()), ("value", pa.string())]
)
#: Lines per Arrow batch handed back to Spark.
BATCH_LINES = 8192
#: Bytes of text after which a batch is handed back, however few its lines are.
BATCH_BYTES = 4 << 20
#: Compressed archives, about, that one task expands.
TASK_BYTES = 16 << 20


def entry_lines(entry: BinaryIO) -> Iterator[str]:
    """Lines of one entry, decoded as they are read.

    Lines end at LF; a CR just before an LF is removed; a final line without LF
    counts when non-empty; an entry ending in LF adds no empty line; empty lines
    inside the entry are kept.
    """
    for line in entry:
        if line.endswith(b"\n"):
            line = line[:-2] if line.endswith(b"\r\n") else line[:-1]
        yield line.decode("utf-8", errors="replace")


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {"path": [], "entry": [], "line_no": [], "value": []}
    held = 0

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            if not contents[i].is_valid:
                continue
            # The archive is read where it lies in the batch.
            with zipfile.ZipFile(pa.BufferReader(contents[i].as_buffer())) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as entry:
                        for n, line in enumerate(entry_lines(entry), start=1):
                            cols["path"].append(path)
                            cols["entry"].append(info.filename)
                            cols["line_no"].append(n)
                            cols["value"].append(line)
                            held += len(line)
                            if len(cols["value"]) >= BATCH_LINES or held >= BATCH_BYTES:
                                yield flush()
                                held = 0
    if cols["value"]:
        yield flush()


def spread(archives: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Archives over at least ``min_partitions`` tasks (default: the cluster's cores), each with about :data:`TASK_BYTES`.

    A small archive table may be one file and so one task; moving its
    compressed bytes is cheap and lets every core unzip and parse.  A table
    that already has enough partitions is left alone.
    """
    size = archives.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    want = max(min_partitions or archives.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    if archives.rdd.getNumPartitions() >= want:
        return archives
    return archives.repartition(want)


def read_zip_lines(archives: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Every line of every entry of every archive: ``(path, entry, line_no, value)``.

    An archive repeated under another path yields its lines again under that
    path.  Entries are decoded as UTF-8 (undecodable bytes become U+FFFD).
    """
    return spread(archives.select("path", "content"), min_partitions).mapInArrow(_unzip_batches, LINES_SCHEMA)


def archive_files(spark: SparkSession, glob: str) -> DataFrame:
    """The zip files matching ``glob`` as ``(path, content)``, read with the binary file source."""
    return spark.read.format("binaryFile").load(glob).select("path", "content")


def read_zip_files(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the zip files matching ``glob``."""
    return read_zip_lines(archive_files(spark, glob))
