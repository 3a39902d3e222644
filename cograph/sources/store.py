"""The graph store: append-only Parquet write logs resolved on read.

Three logs make up a store, each a Parquet table partitioned by ``batch_id``:

``entities``          vertex writes ``(name, community, comm2, fullrun)``; a NULL
                      column means "not written in this batch".
``relations``         edge counter increments ``(src, dst, weight)``.
``sample_relations``  the same for the sample edge table.

Reading resolves a log: a vertex takes, per column, the value of its latest
batch that wrote the column (``max_by`` over ``batch_id``); an edge weight is
the sum of its increments.  A write is one batch that overwrites its own
partition, so re-running a batch replaces it instead of adding twice, and
counters stay exact under retries.  Batch ids must increase across writers;
a writer reserves its id by creating a file that must not exist yet.

A compacted store notes which batches it contains, so that a stream which moves
there and repeats its last micro-batch doesn't add it again.

A store may sit on top of *seed* logs: read-only log tables (for example an
upstream export) that are read together with the store's own batches but are
never modified.  Overwriting the sample table writes the new sample as one
batch and moves a start marker, which hides older sample batches from reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cograph.operators.graph import checked_name, vertex_id

VERTEX_COLUMNS = ("community", "comm2", "fullrun")

SCHEMAS: dict[str, T.StructType] = {
    "entities": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("community", T.StringType()),
            T.StructField("comm2", T.StringType()),
            T.StructField("fullrun", T.BooleanType()),
            T.StructField("batch_id", T.LongType()),
        ]
    ),
    "relations": T.StructType(
        [
            T.StructField("src", T.StringType()),
            T.StructField("dst", T.StringType()),
            T.StructField("weight", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    ),
}
SCHEMAS["sample_relations"] = SCHEMAS["relations"]
TABLES = ("entities", "relations", "sample_relations")
#: Columns written with Parquet bloom filters, for point lookups on unsorted columns.
BLOOM_FILTERED = {"relations": ("dst",), "sample_relations": ("dst",)}

BATCH_REGISTRY_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("table_name", T.StringType())]
)

#: The batch a compacted store starts from, and the reserved ids below it that were never written.
ORIGIN_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("unwritten", T.ArrayType(T.LongType()))]
)
RESERVED = "reserved"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("field", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


# ---------------------------------------------------------------------------
# Log resolution (pure DataFrame functions)
# ---------------------------------------------------------------------------


def resolve_vertices(log: DataFrame, with_ids: bool = False) -> DataFrame:
    """Current vertex table of a vertex log, column by column.

    Each of ``community``, ``comm2`` and ``fullrun`` comes from the highest
    ``batch_id`` that wrote it (non-NULL); NULL if none did.  Two different
    values written in one batch resolve to the larger, so the result does not
    depend on partitioning.  ``max_by`` is a partial aggregate, so a name
    written in many batches is combined map-side.

    With ``with_ids`` the log is grouped by the name's id instead of the name,
    which adds ``id`` and checks that distinct names have distinct ids in the
    same shuffle.
    """
    latest = [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(F.col("batch_id"), F.col(c)))).alias(c)
        for c in VERTEX_COLUMNS
    ]
    if not with_ids:
        return log.groupBy("name").agg(*latest)
    grouped = log.groupBy(vertex_id(F.col("name")).alias("id")).agg(
        F.min("name").alias("_lo"), F.max("name").alias("_hi"), *latest
    )
    return grouped.select(checked_name(F.col("_lo"), F.col("_hi")).alias("name"), *VERTEX_COLUMNS, "id")


def resolve_edges(log: DataFrame) -> DataFrame:
    """Current edge weights of an edge log: the sum of all increments per ``(src, dst)``."""
    return log.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def upsert_vertices(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Column-wise upsert of vertex tables without a store.

    ``updates`` writes its non-NULL columns; unwritten columns keep the current
    value (NULL for a new name).  One row per name of either side.
    """
    cur = current.select("name", *VERTEX_COLUMNS, F.lit(0).cast("bigint").alias("batch_id"))
    new = updates.select("name", *[_col_or_null(updates, c) for c in VERTEX_COLUMNS], F.lit(1).cast("bigint").alias("batch_id"))
    return resolve_vertices(cur.unionByName(new))


def accumulate_edges(current: DataFrame, increments: DataFrame) -> DataFrame:
    """Counter addition of edge tables without a store."""
    cols = ["src", "dst", "weight"]
    return resolve_edges(current.select(*cols).unionByName(increments.select(*cols)))


def _col_or_null(df: DataFrame, c: str):
    dtype = dict((f.name, f.dataType) for f in SCHEMAS["entities"].fields)[c]
    return F.col(c).cast(dtype).alias(c) if c in df.columns else F.lit(None).cast(dtype).alias(c)


# ---------------------------------------------------------------------------
# The store
# ---------------------------------------------------------------------------


def work_root(spark: SparkSession) -> str:
    """The shared folder for jobs' own tables: the session's checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or, failing that, from the folder set
    with ``SparkContext.setCheckpointDir``, or else a folder in the warehouse.
    Executors on every node must see it, so it is never a machine-local
    temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cograph_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared work folder."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def read_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A log table stored elsewhere, typed as the store types ``table``."""
    schema = SCHEMAS[table]
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


#: What makes one table of another.
Change = Callable[[DataFrame], DataFrame]


class GraphStore:
    """A graph store rooted at ``root`` (any Hadoop-compatible path).

    ``seeds`` optionally maps a table name to a read-only log table read
    together with the store's own batches.  A store without ``root`` only
    reads its seeds.
    """

    def __init__(self, spark: SparkSession, root: str | None, seeds: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.seeds = dict(seeds or {})
        self._seed_max: int | None = None
        unknown = set(self.seeds) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown store tables {sorted(unknown)}")

    # -- paths -------------------------------------------------------------

    @classmethod
    def over(cls, spark: SparkSession, folder: str, root: str | None = None) -> "GraphStore":
        """A store seeded with the ``<table>.parquet`` logs of ``folder``."""
        return cls(spark, root, seeds={t: f"{folder}/{t}.parquet" for t in TABLES})

    def path(self, table: str) -> str:
        if self.root is None:
            raise ValueError("this store is read-only: it has no root folder")
        return f"{self.root}/{table}"

    def _meta(self, name: str) -> str:
        return f"{self.root}/_meta/{name}"

    # -- raw logs ----------------------------------------------------------

    def _read(self, path: str | None, schema: T.StructType) -> DataFrame | None:
        if path is None:
            return None
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def exists(self, table: str) -> bool:
        return self._read(self.path(table), SCHEMAS[table]) is not None

    def log(self, table: str) -> DataFrame:
        """The whole write log of ``table``: seed rows and the store's batches."""
        schema = SCHEMAS[table]
        own = self.path(table) if self.root else None
        parts = [p for p in (self._seed(table), self._read(own, schema)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if table == "sample_relations":
            start = self.sample_start()
            if start is not None:
                out = out.where(F.col("batch_id") >= F.lit(start))
        return out

    def _seed(self, table: str) -> DataFrame | None:
        if table not in self.seeds:
            return None
        try:
            return read_log(self.spark, self.seeds[table], table)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    # -- resolved tables ---------------------------------------------------

    def vertices(self, with_ids: bool = False) -> DataFrame:
        return resolve_vertices(self.log("entities"), with_ids)

    def edges(self) -> DataFrame:
        return resolve_edges(self.log("relations"))

    def sample_edges(self) -> DataFrame:
        return resolve_edges(self.log("sample_relations"))

    # -- tables ------------------------------------------------------------

    def create_tables(self) -> list[str]:
        """Creates each missing table empty; existing tables are left untouched.

        Returns the names of the tables it created.
        """
        created = []
        for table in TABLES:
            if self._seed(table) is not None or self.exists(table):
                continue
            empty = self.spark.createDataFrame([], SCHEMAS[table]).drop("batch_id")
            empty.write.mode("ignore").parquet(f"{self.path(table)}/batch_id=0")
            created.append(table)
        return created

    def describe(self) -> DataFrame:
        """One row per column of the stored tables: ``(table_name, ordinal, column_name, data_type)``.

        Types are those of the stored files; batch ids are ``bigint``, which a
        folder's name doesn't tell.
        """
        rows = []
        for table in TABLES:
            path = self.seeds[table] if self._seed(table) is not None else self.path(table)
            stored = self.spark.read.parquet(path)
            stored = stored.withColumn("batch_id", F.col("batch_id").cast("bigint"))
            for i, f in enumerate(stored.schema.fields, start=1):
                rows.append((table, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, ordinal int, column_name string, data_type string"
        )

    # -- batches -----------------------------------------------------------

    def max_batch_id(self) -> int:
        """Highest batch id written to any log (0 for an empty store).

        The store's own batches are looked up in its small batch registry, so
        this does not scan the logs; seed logs are scanned once per store
        object, since they never change.
        """
        if self._seed_max is None:
            seeds = [log for log in map(self._seed, TABLES) if log is not None]
            found = 0
            if seeds:
                stacked = seeds[0].select("batch_id")
                for other in seeds[1:]:
                    stacked = stacked.unionByName(other.select("batch_id"))
                value = stacked.agg(F.max("batch_id")).first()[0]
                found = int(value) if value is not None else 0
            self._seed_max = found
        registry = self._read(self._meta("batches") if self.root else None, BATCH_REGISTRY_SCHEMA)
        own = registry.agg(F.max("batch_id")).first()[0] if registry is not None else None
        return max(self._seed_max, int(own) if own is not None else 0)

    def next_batch_id(self) -> int:
        """Reserves an id above all stored and reserved ones, before anything is written under it."""
        batch_id = self.max_batch_id() + 1
        while not self._claim(batch_id):
            batch_id += 1
        self.register(batch_id, RESERVED)
        return batch_id

    def _claim(self, batch_id: int) -> bool:
        """Creates the id's file; False if another writer has it."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._meta(f"ids/{batch_id}"))
        files = path.getFileSystem(sc._jsc.hadoopConfiguration())
        try:
            files.create(path, False).close()
        except Py4JJavaError:
            if files.exists(path):
                return False
            raise
        return True

    def _origin(self) -> tuple[int, list[int]]:
        found = self._read(self._meta("origin") if self.root else None, ORIGIN_SCHEMA)
        row = found.first() if found is not None else None
        return (row.batch_id, list(row.unwritten)) if row else (0, [])

    def unwritten_batches(self) -> list[int]:
        """Reserved ids whose batches were not written to the end: one for each writer that failed."""
        registry = self._read(self._meta("batches") if self.root else None, BATCH_REGISTRY_SCHEMA)
        missing = self._origin()[1]
        if registry is not None:
            only_reserved = registry.groupBy("batch_id").agg(F.bool_and(F.col("table_name") == RESERVED).alias("open"))
            missing += [r.batch_id for r in only_reserved.where("open").collect()]
        return sorted(missing)

    def holds(self, batch_id: int) -> bool:
        """Did the batch get here by compaction?"""
        origin, unwritten = self._origin()
        return batch_id < origin and batch_id not in unwritten

    def follows(self, batch_id: int) -> bool:
        """May the batch still be written here, above all that was compacted?"""
        return batch_id > self._origin()[0]

    def _write_batch(
        self, df: DataFrame, table: str, batch_id: int, sort_by: tuple[str, ...], register: bool = True
    ) -> None:
        schema = SCHEMAS[table]
        cols = []
        for f in schema.fields:
            if f.name == "batch_id":
                continue
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        # Sorting each file by the lookup key lets Parquet statistics skip
        # row groups for point lookups on names; a bloom filter does the same
        # for the edge column that is not sorted.
        out = df.select(*cols).sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
        for column in BLOOM_FILTERED.get(table, ()):
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
            # Sized to the values actually written rather than the 1 MB default.
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        # The folder itself is overwritten, so a rerun without rows leaves none.
        writer.parquet(f"{self.path(table)}/batch_id={batch_id}")
        if register:
            self.register(batch_id, table)

    def register(self, batch_id: int, table: str) -> None:
        """Records a written batch in the registry (one tiny file per call)."""
        entry = self.spark.createDataFrame([(batch_id, table)], BATCH_REGISTRY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._meta("batches"))

    def write_vertices(self, updates: DataFrame, batch_id: int, register: bool = True) -> None:
        """One vertex batch: each row writes its non-NULL columns for its name.

        With ``register=False`` the caller records the batch itself (see
        :meth:`register`), e.g. once after writing several tables.
        """
        self._write_batch(updates, "entities", batch_id, ("name",), register)

    def write_edges(
        self, increments: DataFrame, batch_id: int, table: str = "relations", register: bool = True
    ) -> None:
        """One edge batch of counter increments; re-running the batch replaces it."""
        if table not in ("relations", "sample_relations"):
            raise ValueError(f"not an edge table: {table}")
        self._write_batch(increments, table, batch_id, ("src", "dst"), register)

    def write_quarantine(self, bad_items: DataFrame, batch_id: int) -> None:
        """Malformed items skipped by a batch, kept for inspection."""
        cols = [F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields if f.name != "batch_id"]
        bad_items.select(*cols).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")

    def quarantine(self) -> DataFrame:
        df = self._read(f"{self.root}/quarantine" if self.root else None, QUARANTINE_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], QUARANTINE_SCHEMA)

    # -- sample table ------------------------------------------------------

    def sample_start(self) -> int | None:
        if self.root is None:
            return None
        df = self._read(self._meta("sample_start"), T.StructType([T.StructField("start", T.LongType())]))
        if df is None:
            return None
        row = df.agg(F.max("start")).first()
        return int(row[0]) if row and row[0] is not None else None

    def overwrite_sample(self, sample: DataFrame, batch_id: int) -> None:
        """Replaces the whole sample edge table with ``sample``.

        The sample is written as one batch first; only then does the start
        marker move, so a failed overwrite leaves the old sample readable.
        """
        self.write_edges(sample, batch_id, "sample_relations")
        marker = self.spark.createDataFrame([(batch_id,)], "start bigint")
        marker.coalesce(1).write.mode("overwrite").parquet(self._meta("sample_start"))

    # -- compaction --------------------------------------------------------

    def compact_to(self, root: str, vertices: Change = lambda v: v, edges: Change = lambda e: e) -> "GraphStore":
        """Writes each resolved table as one batch of a new store at ``root``, under an id above all others.

        The original logs are not changed.  Reading a compacted table gives the same
        resolved rows as reading the original, without batches that were begun but
        not finished.  Stop the store's streams first; they can then go on at the new
        location with their own checkpoints, where a micro-batch that they repeat is
        skipped if it is contained and written anew if it isn't.  ``vertices`` and
        ``edges`` may change the resolved tables on the way; both edge tables pass
        through ``edges``.
        """
        unwritten = self.unwritten_batches()
        bid = self.max_batch_id() + 1

        def finished(table: str) -> DataFrame:
            return self.log(table).where(~F.col("batch_id").isin(unwritten)) if unwritten else self.log(table)

        target = GraphStore(self.spark, root)
        origin = self.spark.createDataFrame([(bid, unwritten)], ORIGIN_SCHEMA)
        origin.coalesce(1).write.mode("overwrite").parquet(target._meta("origin"))
        target.write_vertices(vertices(resolve_vertices(finished("entities"))), bid)
        target.write_edges(edges(resolve_edges(finished("relations"))), bid)
        target.overwrite_sample(edges(resolve_edges(finished("sample_relations"))), bid)
        target.create_tables()
        return target
