"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC timestamps, adaptive execution (runtime
#: join selection, partition coalescing and skew splitting), and small Arrow
#: batches so one task never holds many whole archives in Python.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cograph", master: str | None = None, **extra: str) -> SparkSession:
    """A session with :data:`SETTINGS` (plus ``extra``) applied.

    ``spark.checkpoint.dir`` must name a folder every executor can reach; jobs
    keep their own tables and checkpoints there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
