"""The live record feed: one row per delivery ``(seq, ts, host, value)``.

``seq`` numbers deliveries; a replayed delivery repeats ``seq`` (and ``ts``,
``host`` and ``value``).  ``ts`` is the arrival time.  One line is one record.
The same functions read the feed as a static table or as a stream of Parquet
files landing in a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEED_SCHEMA = "seq bigint, ts timestamp, host string, value string"
RANGE_SCHEMA = "first bigint, last bigint"
#: Delivery numbers are compared with earlier ranges in blocks of two to this power.
BLOCK_BITS = 12
#: Records, about, that one task pairs at most.
TASK_RECORDS = 4096


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a static table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_record_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as an unbounded stream of the Parquet files under ``path``.

    ``path`` may be a folder new files land in, or a glob.  The file source
    is replayable, so a restarted query resumes from its checkpoint.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw record lines landing as text files: ``(file, value)``, one row per line.

    Lines carry no delivery number, so equal lines are separate records; a file is
    read once, as the stream's checkpoint remembers it.  Lines end at LF only, and
    a CR before it is dropped.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.regexp_replace("value", r"\r\z", "").alias("value")
    )


def dealt_out(records: DataFrame, key: str = "seq", count: int = 0) -> DataFrame:
    """Records spread by their key over as many partitions as the session shuffles into, or more.

    Adaptive execution joins small partitions, but not these: records are small and
    what is made of them is not, so pairing would else run on a few cores.  If their
    ``count`` is given, a task gets about :data:`TASK_RECORDS` at most.
    """
    usual = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(max(usual, -(-count // TASK_RECORDS)), key)


def _block(seq: str):
    return F.shiftright(seq, BLOCK_BITS)


class DeliveryLog:
    """The delivery numbers that a stream has had, as ranges without gaps.

    Deliveries are numbered almost without gaps, so the ranges stay few however
    long the stream runs, and a replay is known however late it comes.  The ranges
    after a micro-batch replace those after the last but one, so a micro-batch that
    Spark repeats after a failure sees the ranges it saw the first time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def ranges(self, epoch: int) -> DataFrame:
        """Ranges delivered up to and including micro-batch ``epoch``."""
        try:
            saved = self.spark.read.schema(f"epoch bigint, {RANGE_SCHEMA}").parquet(f"{self.path}/{epoch % 2}")
        except AnalysisException:
            return self.spark.createDataFrame([], RANGE_SCHEMA)
        return saved.where(F.col("epoch") == epoch).select("first", "last")

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """One row per delivery of the micro-batch ``epoch`` that no earlier one had."""
        low, high, count = batch.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
        seen = self.ranges(epoch - 1).where((F.col("last") >= F.lit(low)) & (F.col("first") <= F.lit(high)))
        blocks = F.sequence(_block(F.greatest("first", F.lit(low))), _block(F.least("last", F.lit(high))))
        seen = seen.select("first", "last", F.explode(blocks).alias("block"))
        known = (_block("seq") == F.col("block")) & F.col("seq").between(F.col("first"), F.col("last"))
        return dealt_out(batch, count=count).dropDuplicates(["seq"]).join(seen, known, "left_anti")

    def record(self, fresh: DataFrame, epoch: int) -> None:
        """Adds the deliveries of micro-batch ``epoch`` that were new."""
        block = Window.partitionBy(_block("seq")).orderBy("seq")
        runs = fresh.select("seq", _block("seq").alias("block"), (F.col("seq") - F.row_number().over(block)).alias("run"))
        runs = runs.groupBy("block", "run").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        # Only ranges pass through this window, one for each gap and each block of the batch.
        order = Window.orderBy("first")
        every = self.ranges(epoch - 1).union(runs.select("first", "last"))
        opens = F.coalesce(F.col("first") > F.lag("last").over(order) + 1, F.lit(True)).cast("int")
        joined = every.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
        merged = joined.groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        merged.select(F.lit(epoch).cast("bigint").alias("epoch"), "first", "last").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/{epoch % 2}"
        )
