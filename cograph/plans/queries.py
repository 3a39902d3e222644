"""Named jobs over a folder of tables.

Each function takes a session and the folder holding the tables as Parquet
files (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame.  The tables are:

``gkg_feed``          live deliveries ``(seq, ts, host, value)``
``gkg_archives``      zipped record history ``(path, modified, length, content)``
``entities``, ``relations``, ``sample_relations``
                      the graph store's write logs
``community_labels``  labels from a community detector ``(id, community)``
``watchlist``         names to look up ``(name, note)``
``article_texts``     documents to fingerprint ``(doc_id, url, lang, published, text)``

Jobs that write (loads, upserts, streams) work on a store whose seed logs are
the folder's log tables and whose own batches go to a new folder under the
session's ``spark.checkpoint.dir``; the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import copies, coverage, distances, influence, variants
from cograph.operators import fingerprints as h
from cograph.operators import graph as g
from cograph.operators import lookups as q
from cograph.operators import records as r
from cograph.operators.sampling import first_edges
from cograph.plans import batch
from cograph.sources.archives import read_zip_lines
from cograph.sources.feed import FEED_SCHEMA, read_feed
from cograph.sources.store import GraphStore, read_log, resolve_edges, resolve_vertices, scratch_path, work_root
from cograph.streaming import updates as u
from cograph.streaming import windows as w

#: Sample size used by the sampling jobs.
SAMPLE_EDGES = 1000
#: Neighbours kept per name by ``top_neighbors``.
TOP_NEIGHBORS = 10


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def feed_records(spark: SparkSession, folder: str, *fields: int) -> DataFrame:
    """The feed, one record per distinct ``seq``; with ``fields``, only those and the id are filled."""
    feed = read_feed(spark, f"{folder}/gkg_feed.parquet")
    return r.distinct_records(r.keep_fields(feed, fx.RECORD_ID, *fields) if fields else feed)


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read as a stream, be it one file or a folder of part files."""
    # Only a glob lets a stream start from a single file.
    return spark.readStream.schema(FEED_SCHEMA).parquet(f"{folder}/gkg_feed.parque[t]")


def log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A store log table of the folder, typed as the store types it."""
    return read_log(spark, f"{folder}/{name}.parquet", name)


def seeded_store(spark: SparkSession, folder: str, prefix: str) -> GraphStore:
    """A new store over the folder's logs, writing under the checkpoint folder."""
    return GraphStore.over(spark, folder, scratch_path(spark, prefix))


def watch(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "watchlist").select("name")


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "article_texts").select("doc_id", "text")


def worded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with at least one non-whitespace character."""
    return texts(spark, folder).where(h.has_words(F.col("text")))


# ---------------------------------------------------------------------------
# Store reads and lookups
# ---------------------------------------------------------------------------


def read_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Current vertex table of the vertex log, resolved column by column."""
    return resolve_vertices(log(spark, folder, "entities"))


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Current edge weights of the main edge log."""
    return resolve_edges(log(spark, folder, "relations"))


def read_sample_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Current edge weights of the sample edge log."""
    return resolve_edges(log(spark, folder, "sample_relations"))


def vertex_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Watched names that are vertices, by exact name."""
    return q.lookup_vertices(log(spark, folder, "entities"), watch(spark, folder))


def neighbor_lookup_out(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of watched names along the stored orientation only."""
    return q.neighbors(log(spark, folder, "relations"), watch(spark, folder), "out")


def neighbor_lookup_both(spark: SparkSession, folder: str) -> DataFrame:
    """All neighbours of watched names."""
    return q.neighbors(log(spark, folder, "relations"), watch(spark, folder), "both")


def top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten heaviest neighbours of each watched name."""
    return q.top_neighbors(log(spark, folder, "relations"), watch(spark, folder), TOP_NEIGHBORS)


def lookup_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched name: found, out-degree, degree and strength."""
    return q.lookup_session(watch(spark, folder), log(spark, folder, "entities"), log(spark, folder, "relations"))


def watch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched name: vertex, community and all neighbours with theirs."""
    work_root(spark)
    return q.watch_report(watch(spark, folder), log(spark, folder, "entities"), log(spark, folder, "relations"))


def organization_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched organization: mentions, degrees and neighbours in the feed's organization graph."""
    work_root(spark)
    lists = _lists(spark, folder, fx.ORGANIZATION_MENTIONS).checkpoint()
    return q.mention_lookup(table(spark, folder, "org_watchlist"), lists, g.edge_weights(g.proximity_pairs(lists)))


def likely_links(spark: SparkSession, folder: str) -> DataFrame:
    """People whom each watched person probably knows, judged by shared neighbours."""
    work_root(spark)
    return q.likely_links(watch(spark, folder), log(spark, folder, "relations"))


def influence_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of everyone in the stored graph."""
    work_root(spark)
    return influence.influence_ranks(log(spark, folder, "entities").select("name").distinct(), read_edges(spark, folder))


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Links between each watched name and everyone it can reach."""
    work_root(spark)
    return distances.degrees_of_separation(watch(spark, folder), read_edges(spark, folder))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vertices and edges of the stored graph."""
    return q.graph_size(log(spark, folder, "entities"), log(spark, folder, "relations"))


def reset_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vertex back in its own community."""
    return g.reset_communities(read_vertices(spark, folder).drop("comm2")).select("name", "community", "fullrun")


def assign_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable 64-bit id per stored vertex name."""
    return resolve_vertices(log(spark, folder, "entities"), with_ids=True).select("name", "id")


def resolve_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Stored edges with endpoint ids; edges with unknown endpoints dropped."""
    return g.resolve_endpoints(read_edges(spark, folder), read_vertices(spark, folder))


def prune_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored edges of summed weight above 1."""
    return g.prune_edges(read_edges(spark, folder))


def limit_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1000 stored edges in endpoint order."""
    return first_edges(read_edges(spark, folder), SAMPLE_EDGES)


def endpoint_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices touched by the first 1000 stored edges."""
    return g.endpoint_vertices(read_vertices(spark, folder), limit_edges(spark, folder))


def label_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detector labels attached to the stored vertices."""
    return g.label_communities(read_vertices(spark, folder), table(spark, folder, "community_labels"))


def community_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members per community after applying the detector's labels."""
    return label_communities(spark, folder).groupBy("community").agg(F.count(F.lit(1)).alias("members"))


def open_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex side of the unpruned, name-keyed graph."""
    store = GraphStore.over(spark, folder)
    return batch.open_graph(store).vertices


# ---------------------------------------------------------------------------
# Records
# ---------------------------------------------------------------------------


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Record id, date, source and document of every record."""
    mapping = {"record_id": 0, "date": 1, "source_name": 3, "document_id": 4}
    return r.project_fields(feed_records(spark, folder, *mapping.values()), mapping)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return r.articles(feed_records(spark, folder), on_error="drop")


def person_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return r.person_mentions(feed_records(spark, folder, fx.PERSON_MENTIONS), on_error="drop")


def organization_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return r.organization_mentions(feed_records(spark, folder, fx.ORGANIZATION_MENTIONS), on_error="drop")


def article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_counts(feed_records(spark, folder, fx.COUNTS), on_error="drop")


def article_locations(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_locations(feed_records(spark, folder, fx.LOCATIONS), on_error="drop")


def article_tone(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_tone(feed_records(spark, folder, fx.TONE), on_error="drop")


def article_themes(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_themes(feed_records(spark, folder, fx.THEMES))


def article_entities(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_entities(feed_records(spark, folder, fx.PERSONS, fx.ORGANIZATIONS))


def article_names(spark: SparkSession, folder: str) -> DataFrame:
    return r.article_names(feed_records(spark, folder, fx.ALL_NAMES))


def malformed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected items of the feed, written to a quarantine table and read back."""
    store = GraphStore(spark, scratch_path(spark, "quarantine"))
    bad = r.malformed_items(feed_records(spark, folder))
    store.write_quarantine(bad.withColumn("record_key", F.col("seq").cast("string")), 0)
    return store.quarantine().select(
        F.col("record_key").cast("bigint").alias("seq"), "field", "pos", "item", "reason"
    )


def mention_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Records and mentions per person and hour of the record's own date."""
    return r.mention_timeline(feed_records(spark, folder, fx.DATE, fx.PERSON_MENTIONS))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected items and affected records per field of the feed."""
    return r.malformed_summary(feed_records(spark, folder))


def read_zip_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every zipped archive."""
    return read_zip_lines(table(spark, folder, "gkg_archives"))


# ---------------------------------------------------------------------------
# Graph construction
# ---------------------------------------------------------------------------


def _lists(spark: SparkSession, folder: str, index: int = 12) -> DataFrame:
    return g.mention_lists(feed_records(spark, folder, index), index=index, on_error="drop")


def order_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return g.order_mentions(_lists(spark, folder))


def proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return g.proximity_pairs(_lists(spark, folder))


def canonical_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.canonical_edges(g.proximity_pairs(_lists(spark, folder))).select("seq", "pos_a", "pos_b", "src", "dst")


def edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    return g.edge_weights(g.proximity_pairs(_lists(spark, folder)))


def records_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted co-mention edges of the feed."""
    return g.records_to_graph(feed_records(spark, folder, fx.PERSON_MENTIONS), on_error="drop").edges


def organization_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted co-mention edges of organizations in the feed."""
    return g.records_to_graph(feed_records(spark, folder, fx.ORGANIZATION_MENTIONS), index=14, on_error="drop").edges


def extract_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.extract_vertices(_lists(spark, folder))


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return batch.batch_stats(feed_records(spark, folder, fx.PERSON_MENTIONS))


def merge_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.merge_vertices(read_vertices(spark, folder), extract_vertices(spark, folder))


def union_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.union_edges(read_edges(spark, folder), records_to_graph(spark, folder))


def append_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Stored graph plus the feed as one batch; the edge side."""
    stored = g.Graph(read_vertices(spark, folder), read_edges(spark, folder))
    fresh = g.records_to_graph(feed_records(spark, folder, fx.PERSON_MENTIONS), on_error="drop")
    return g.append_graph(stored, fresh).edges


def merge_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and new edges between people, whatever the case, spacing and Unicode form of their names."""
    work_root(spark)
    return variants.merge_name_variants(g.sum_edges(read_edges(spark, folder), records_to_graph(spark, folder)).checkpoint())


def emerging_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links that the feed brings and the stored graph lacks."""
    feed = r.keep_fields(read_feed(spark, f"{folder}/gkg_feed.parquet"), fx.PERSON_MENTIONS, keys=("seq", "ts"))
    return coverage.emerging_links(r.distinct_records(feed), log(spark, folder, "entities"), log(spark, folder, "relations"))


def community_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Themes of each community of people against those of all records."""
    feed = feed_records(spark, folder, fx.THEMES, fx.PERSON_MENTIONS)
    return coverage.community_topics(feed, table(spark, folder, "community_labels"))


def coverage_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tone of the records that mention a person, per day."""
    return coverage.coverage_tone(feed_records(spark, folder, fx.DATE, fx.PERSON_MENTIONS, fx.TONE))


def coverage_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Who is in the news more than the zipped history leads one to expect, per day."""
    history = read_zip_lines(table(spark, folder, "gkg_archives"))
    return coverage.coverage_surges(feed_records(spark, folder, fx.DATE, fx.PERSON_MENTIONS), history)


# ---------------------------------------------------------------------------
# Store writes
# ---------------------------------------------------------------------------


def create_graph_tables(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "tables")
    store.create_tables()
    return store.describe()


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "logs")
    compacted = store.compact_to(scratch_path(spark, "compacted"))
    return compacted.edges()


def erase_people(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex table after erasing the watched people; the report is written beside the new store."""
    root = scratch_path(spark, "erased")
    kept, report = batch.erase_people(seeded_store(spark, folder, "logs"), watch(spark, folder), f"{root}/store")
    report.write.parquet(f"{root}/report")
    return kept.vertices()


def _bulk_loaded(spark: SparkSession, folder: str) -> GraphStore:
    store = seeded_store(spark, folder, "bulk")
    batch.bulk_load(store, table(spark, folder, "gkg_archives"))
    return store


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Main edge table after loading the zipped history."""
    return _bulk_loaded(spark, folder).edges()


def bulk_load_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex table after loading the zipped history."""
    return _bulk_loaded(spark, folder).vertices()


def upsert_vertices(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "upsert")
    batch.upsert_record_vertices(store, feed_records(spark, folder, fx.PERSON_MENTIONS))
    return store.vertices()


def accumulate_edges(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "accumulate")
    batch.accumulate_record_edges(store, feed_records(spark, folder, fx.PERSON_MENTIONS))
    return store.edges()


def write_edge_sample(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "sample")
    return batch.write_edge_sample(store, SAMPLE_EDGES)


def load_graph(spark: SparkSession, folder: str) -> DataFrame:
    store = GraphStore.over(spark, folder)
    return batch.load_graph(store).edges


def load_sample_graph(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "sample")
    return batch.load_sample_graph(store, SAMPLE_EDGES).edges


def persist_communities(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "labels")
    batch.persist_communities(store, table(spark, folder, "community_labels"))
    return store.vertices()


# ---------------------------------------------------------------------------
# Fingerprints
# ---------------------------------------------------------------------------


def shingle_table(spark: SparkSession, folder: str) -> DataFrame:
    return h.shingle_table(texts(spark, folder))


def simhash_table(spark: SparkSession, folder: str) -> DataFrame:
    return h.simhash_table(texts(spark, folder))


def weighted_simhash_table(spark: SparkSession, folder: str) -> DataFrame:
    return h.weighted_simhash_table(texts(spark, folder))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    return h.fingerprint_report(h.simhash_table(texts(spark, folder)))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    return h.fingerprint_groups(h.simhash_table(worded_texts(spark, folder)))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return h.near_duplicate_pairs(h.simhash_table(worded_texts(spark, folder)), 3)


def weighted_near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return h.near_duplicate_pairs(h.weighted_simhash_table(worded_texts(spark, folder)), 3)


def deduplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest article of each group of copies."""
    work_root(spark)
    docs = table(spark, folder, "article_texts").select("doc_id", "url", "lang", "published", "text")
    return copies.deduplicate_articles(docs)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def read_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read as a stream, replays dropped, written to a table and read back."""
    out = scratch_path(spark, "records")

    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={epoch}")

    u.run_stream(feed_stream(spark, folder), write, out + "_checkpoint")
    return spark.read.schema(FEED_SCHEMA).parquet(out).drop("batch")


def _windowed(spark: SparkSession, folder: str, aggregate, value: str) -> DataFrame:
    out = scratch_path(spark, "windows")
    return w.run_to_table(feed_stream(spark, folder), aggregate, value, out, out + "_checkpoint")


def windowed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Co-mention edges per 10-second arrival window sliding by 1 second."""
    panes = _windowed(spark, folder, w.pane_edges, "weight")
    return w.slide_panes(panes, ["src", "dst"], "weight")


def windowed_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per 10-second arrival window sliding by 1 second."""
    panes = _windowed(spark, folder, w.pane_record_counts, "records")
    return w.slide_panes(panes, [], "records")


def event_time_windowed_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed(spark, folder, w.event_time_windowed_edges, "weight")


def stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every non-empty micro-batch of the feed stream."""
    out = scratch_path(spark, "batch-stats")

    def record(df: DataFrame, epoch: int) -> None:
        # One folder per micro-batch: a replayed micro-batch replaces its row.
        batch.batch_stats(df).write.mode("overwrite").parquet(f"{out}/batch={epoch}")

    u.stream_batches(feed_stream(spark, folder), record, out + "_checkpoint")
    return spark.read.schema("records bigint, mentions bigint, pairs bigint, batch bigint").parquet(out).select(
        "batch", "records", "mentions", "pairs"
    )


def _persisted_stream(spark: SparkSession, folder: str) -> GraphStore:
    store = seeded_store(spark, folder, "persist")
    u.stream_persist(feed_stream(spark, folder), store, store.root + "_checkpoint")
    return store


def stream_persist(spark: SparkSession, folder: str) -> DataFrame:
    return _persisted_stream(spark, folder).edges()


def stream_persist_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return _persisted_stream(spark, folder).vertices()


def stream_append(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "append")
    state = store.root + "_graph"
    job = u.StreamAppend(store, SAMPLE_EDGES, state)
    job.run(feed_stream(spark, folder), state + "_checkpoint")
    return job.graph().edges


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "refresh")
    job = u.StreamRefresh(store, SAMPLE_EDGES, store.root + "_checkpoint")
    job.run(feed_stream(spark, folder))
    edges = job.reload(materialize=False).edges
    return edges.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst"), "weight")
