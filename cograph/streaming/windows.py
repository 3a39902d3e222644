"""Windowed aggregates over the record stream.

Each micro-batch's own counts are written as increments, and a window's value is
their sum when the table is read.  So a delivery counts however late it comes,
the stream keeps no state per window, and a replayed micro-batch overwrites its
own increments.  The functions that count take any table of records with one
row per delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import graph as g
from cograph.streaming.updates import run_stream


#: Increments, about, that one task sums; sliding windows make several rows of each.
TASK_INCREMENTS = 100_000


def _edges_with_time(records: DataFrame, time_col: str, distance: int) -> DataFrame:
    lists = g.mention_lists(records, ("seq", time_col), on_error="drop")
    pairs = g.proximity_pairs(lists, ("seq", time_col), distance)
    return g.canonical_edges(pairs).select(time_col, "src", "dst")


def _flat_window(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in df.columns if c != "window"],
    )


def _seconds(duration: str) -> int:
    """Whole seconds of a duration such as ``"10 seconds"`` or ``"1 hour"``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def pane_edges(records: DataFrame, slide: str = "1 second", distance: int = g.DEFAULT_DISTANCE) -> DataFrame:
    """Co-mention edges per tumbling pane of arrival time: ``(window_start, window_end, src, dst, weight)``.

    Panes as long as the slide are the building blocks of sliding windows;
    :func:`slide_panes` sums them into windows, which spares expanding every
    pair into each window it lies in.
    """
    edges = _edges_with_time(records, "ts", distance)
    return _flat_window(edges.groupBy(F.window("ts", slide), "src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def pane_record_counts(records: DataFrame, slide: str = "1 second") -> DataFrame:
    """Deliveries per tumbling pane of arrival time."""
    return _flat_window(records.groupBy(F.window("ts", slide)).agg(F.count(F.lit(1)).alias("records")))


def slide_panes(panes: DataFrame, keys: Sequence[str], value: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Sliding windows from panes: each window sums the ``size / slide`` panes it covers.

    ``panes`` has ``window_start`` and ``window_end`` of panes one slide long;
    windows start at every multiple of ``slide`` (aligned to the epoch), as
    Spark's sliding windows do.  Only windows holding at least one pane appear.
    """
    n = _seconds(size) // _seconds(slide)
    if n * _seconds(slide) != _seconds(size):
        raise ValueError("the window size must be a whole number of slides")
    step = F.make_dt_interval(secs=F.lit(_seconds(slide)))
    starts = panes.select(
        *keys,
        value,
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"),
        "window_start",
    ).withColumn("window_start", F.col("window_start") - step * F.col("_k"))
    summed = starts.groupBy("window_start", *keys).agg(F.sum(value).cast("bigint").alias(value))
    return summed.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(_seconds(size)))).alias("window_end"),
        *keys,
        value,
    )


def windowed_edges(
    records: DataFrame, size: str = "10 seconds", slide: str = "1 second", distance: int = g.DEFAULT_DISTANCE
) -> DataFrame:
    """Co-mention edges per sliding arrival-time window: ``(window_start, window_end, src, dst, weight)``.

    Each delivery lands in ``size / slide`` windows; for long runs prefer
    :func:`pane_edges` with :func:`slide_panes`.
    """
    edges = _edges_with_time(records, "ts", distance)
    return _flat_window(edges.groupBy(F.window("ts", size, slide), "src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def event_time_windowed_edges(records: DataFrame, size: str = "1 hour", distance: int = g.DEFAULT_DISTANCE) -> DataFrame:
    """Co-mention edges per tumbling window of the record's own date (field 1, UTC).

    Records whose date does not parse are ignored; all others count, however old.
    """
    date = fx.parse_epoch_time(fx.field(fx.split_fields(F.col("value")), fx.DATE))
    timed = records.select("seq", date.alias("event_time"), "value").where(F.col("event_time").isNotNull())
    edges = _edges_with_time(timed, "event_time", distance)
    return _flat_window(edges.groupBy(F.window("event_time", size), "src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def run_to_table(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    value: str,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Counts a stream of deliveries with ``aggregate``; returns the sums of ``value`` per other column.

    ``trigger`` defaults to ``{"availableNow": True}``: process what has
    arrived, then stop.  Pass ``{"processingTime": "1 second"}`` to keep running
    (the returned frame then reads whatever has been written so far).
    """
    spark = stream.sparkSession
    counted = aggregate(spark.createDataFrame([], stream.schema))
    # The folder exists, though empty, before the first delivery.
    counted.write.mode("overwrite").parquet(f"{path}/_epoch=-1")

    def write(df: DataFrame, epoch: int) -> None:
        aggregate(df).write.mode("overwrite").parquet(f"{path}/_epoch={epoch}")

    run_stream(stream, write, checkpoint, trigger)
    increments = spark.read.schema(counted.schema).parquet(path)
    keys = [c for c in counted.columns if c != value]
    # Dealt out by what is counted, not by time, a table needs no other shuffle for its sliding windows.
    counted_by = [c for c in keys if c not in ("window_start", "window_end")]
    if counted_by:
        tasks = max(spark.sparkContext.defaultParallelism, -(-increments.count() // TASK_INCREMENTS))
        increments = increments.repartition(tasks, *counted_by)
    return increments.groupBy(*keys).agg(F.sum(value).alias(value))
