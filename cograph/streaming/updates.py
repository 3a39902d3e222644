"""Graph updates driven by the record stream.

Every job runs ``foreachBatch``, leaves out deliveries that the stream has had
before, and skips empty micro-batches.  Each micro-batch that writes to the store takes the next free
batch id and notes it beside the stream's checkpoint before writing.  One that
Spark replays after a failure finds its id there and overwrites its own batch,
and any number of streams and jobs can take turns on one store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cograph.operators import graph as g
from cograph.operators.sampling import first_edges
from cograph.plans.batch import load_sample_graph, sample_graph, write_record_batch
from cograph.sources.feed import DeliveryLog
from cograph.sources.store import GraphStore

DEFAULT_TRIGGER = {"availableNow": True}


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Applies ``on_batch(df, epoch)`` to each micro-batch that holds anything new.

    Of a stream with delivery numbers (``seq``) every number is passed on once; which
    ones it has had is kept beside the checkpoint.  Rows of other streams all count.
    """
    log = DeliveryLog(stream.sparkSession, checkpoint.rstrip("/") + "_deliveries")
    numbered = "seq" in stream.columns

    def handle(df: DataFrame, epoch: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if df.isEmpty():
                fresh = df
            elif numbered:
                fresh = log.unseen(df, epoch).persist(StorageLevel.MEMORY_AND_DISK)
            else:
                fresh = df
            if not fresh.isEmpty():
                on_batch(fresh, epoch)
            if numbered:
                log.record(fresh, epoch)
            fresh.unpersist()
        finally:
            df.unpersist()

    trig = trigger or DEFAULT_TRIGGER
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(**trig).start()
    )
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
    return query


def _read_value(spark: SparkSession, path: str, name: str) -> int | None:
    try:
        row = spark.read.parquet(path).agg(F.max(name)).first()
    except AnalysisException:
        return None
    return int(row[0]) if row and row[0] is not None else None


def _save_value(spark: SparkSession, path: str, name: str, value: int) -> None:
    spark.createDataFrame([(value,)], f"{name} bigint").coalesce(1).write.mode("overwrite").parquet(path)


def epoch_batch_id(store: GraphStore, checkpoint: str, epoch: int) -> int | None:
    """The store batch of a stream's micro-batch: a new one, or its own again on a replay.

    None if the store already holds the batch, as it was compacted after the
    micro-batch was written and before the stream noted that.
    """
    path = f"{checkpoint.rstrip('/')}_batches/epoch={epoch}"
    batch_id = _read_value(store.spark, path, "batch_id")
    if batch_id is not None and store.holds(batch_id):
        return None
    if batch_id is None or not store.follows(batch_id):
        batch_id = store.next_batch_id()
        _save_value(store.spark, path, "batch_id", batch_id)
    return batch_id


def stream_batches(
    stream: DataFrame,
    update: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Applies a graph update to every micro-batch with new deliveries.

    Each micro-batch's progress report carries the observed metric
    ``deliveries`` (``records``: rows received, replays included), so batch
    sizes are visible without an extra count.
    """
    return run_stream(stream.observe("deliveries", F.count(F.lit(1)).alias("records")), update, checkpoint, trigger)


def stream_persist(
    stream: DataFrame,
    store: GraphStore,
    checkpoint: str,
    trigger: dict | None = None,
    distance: int = g.DEFAULT_DISTANCE,
) -> StreamingQuery:
    """Persists the stream into the store, one vertex and one edge batch per micro-batch.

    Mentioned names get ``comm2`` = name and ``fullrun`` false (``community``
    is left alone); pairs add to the main edge table; malformed mention items
    go to the quarantine.  Takes deliveries, or text lines as ``(file, value)``:
    every line is a record, named by its file and a number that rises along it.

    A stopped stream goes on in a compacted store if it is started there with the
    same checkpoint.
    """
    numbered = "seq" in stream.columns
    keys = ("seq",) if numbered else ("file", "line")

    def on_batch(df: DataFrame, epoch: int) -> None:
        batch_id = epoch_batch_id(store, checkpoint, epoch)
        if batch_id is not None:
            records = df if numbered else df.withColumn("line", F.monotonically_increasing_id())
            write_record_batch(store, records, keys, batch_id, "comm2", "relations", distance)

    return stream_batches(stream, on_batch, checkpoint, trigger)


class StreamAppend:
    """Grows an in-memory sample graph with each micro-batch, whose updates write no store table.

    On first start the sample edge table is overwritten once with the first ``n``
    stored edges.  The base graph is those whose endpoints are both vertices, with
    only these vertices (labels reset); it is saved under ``state_dir``, so a restart
    has the same base, and cached.  Each micro-batch's own graph is saved there too,
    so the cost per batch grows with the batch, a restart recovers every applied
    batch, and an epoch already applied is skipped.
    """

    def __init__(self, store: GraphStore, n: int, state_dir: str, distance: int = g.DEFAULT_DISTANCE):
        self.spark = store.spark
        self.distance = distance
        self.state_dir = state_dir.rstrip("/")
        if _read_value(self.spark, self._path("sampled"), "start") is None:
            start = store.next_batch_id()
            loaded = load_sample_graph(store, n, start)
            loaded.vertices.select("name", "community", "fullrun").write.mode("overwrite").parquet(self._path("base/vertices"))
            named = loaded.edges.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst"), "weight")
            named.write.mode("overwrite").parquet(self._path("base/edges"))
            _save_value(self.spark, self._path("sampled"), "start", start)
        self.base = g.Graph(*(self.spark.read.parquet(self._path(f"base/{part}")).persist() for part in ("vertices", "edges")))
        self.applied = _read_value(self.spark, self._path("applied"), "epoch")

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def apply(self, df: DataFrame, epoch: int) -> None:
        if self.applied is not None and epoch <= self.applied:
            return
        batch = g.records_to_graph(df, ("seq",), self.distance, on_error="drop")
        for part, frame in (("vertices", batch.vertices.select("name")), ("edges", batch.edges)):
            frame.write.mode("overwrite").parquet(f"{self._path(part)}/_epoch={epoch}")
        _save_value(self.spark, self._path("applied"), "epoch", epoch)
        self.applied = epoch

    def _deltas(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema + ", _epoch bigint").parquet(self._path(part))
        except AnalysisException:
            return self.spark.createDataFrame([], schema + ", _epoch bigint")

    def graph(self) -> g.Graph:
        """The base graph plus every applied micro-batch."""
        names = self._deltas("vertices", "name string")
        edges = self._deltas("edges", "src string, dst string, weight bigint")
        return g.append_graph(self.base, g.Graph(names, edges))

    def run(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return stream_batches(stream, self.apply, checkpoint, trigger)


class StreamRefresh:
    """Per micro-batch: upsert names, add edges to the sample table, reload the sample graph.

    On first start the sample table is overwritten once with the first ``n``
    stored edges.  Names are written with ``community`` = name and ``fullrun``
    false.  The reloaded graph keeps sample edges whose endpoints are both
    vertices.
    """

    def __init__(self, store: GraphStore, n: int, checkpoint: str, distance: int = g.DEFAULT_DISTANCE):
        self.store = store
        self.distance = distance
        self.checkpoint = checkpoint
        marker = checkpoint.rstrip("/") + "_sampled"
        if _read_value(store.spark, marker, "start") is None:
            start = store.next_batch_id()
            store.overwrite_sample(first_edges(store.edges(), n), start)
            _save_value(store.spark, marker, "start", start)
        self.current: g.Graph | None = None

    def apply(self, df: DataFrame, epoch: int, materialize: bool = True) -> None:
        batch_id = epoch_batch_id(self.store, self.checkpoint, epoch)
        if batch_id is not None:
            write_record_batch(self.store, df, ("seq",), batch_id, "community", "sample_relations", self.distance)
        self.reload(materialize)

    def reload(self, materialize: bool = True) -> g.Graph:
        """Reads the sample graph again; with ``materialize`` it is cached and counted."""
        fresh = sample_graph(self.store)
        if materialize:
            fresh = g.Graph(fresh.vertices, fresh.edges.persist(StorageLevel.MEMORY_AND_DISK))
            fresh.edges.count()
        if self.current is not None:
            self.current.edges.unpersist()
        self.current = fresh
        return fresh

    def run(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return stream_batches(stream, self.apply, self.checkpoint, trigger)
