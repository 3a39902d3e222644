"""Batch jobs over the graph store.

Each job reads raw records or the store's logs, builds its result with the
operators, and writes at most one batch per store table.  A batch id names the
write; running a job again with the same id replaces its batch, so a retried
job never counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import graph as g
from cograph.operators import records
from cograph.operators.sampling import first_edges
from cograph.sources.archives import read_zip_lines
from cograph.sources.store import GraphStore, resolve_vertices

ARCHIVE_KEYS = ("path", "entry", "line_no")


def record_key(keys: Sequence[str]):
    """One string naming a record, for the quarantine table."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def parsed_batch(raw: DataFrame, keys: Sequence[str], index: int = fx.PERSON_MENTIONS) -> DataFrame:
    """Records with their well-formed ``mentions`` and their rejected mention items ``bad``.

    One pass over the records gives both, so a batch that writes vertices,
    edges and a quarantine parses (and, for archives, unzips) only once.
    """
    return raw.select(
        *keys,
        records.mention_array(F.col("value"), index, on_error="drop").alias("mentions"),
        records.rejected_items(F.col("value"), [index]).alias("bad"),
    )


def write_record_batch(
    store: GraphStore,
    raw: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    vertex_columns: str = "community",
    edge_table: str = "relations",
    distance: int = g.DEFAULT_DISTANCE,
) -> None:
    """Writes one batch of records into the store.

    Every mentioned name is written with ``vertex_columns`` (``"community"``
    or ``"comm2"``) equal to the name and ``fullrun`` false; the other label
    column is not written.  The batch's co-mention pairs are added to
    ``edge_table``, and malformed mention items go to the quarantine.
    """
    parsed = parsed_batch(raw, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lists = parsed.select(*keys, "mentions")
        bad = parsed.select(*keys, F.inline("bad"))
        vertices = g.extract_vertices(lists, label=vertex_columns)
        # The lists are cached, so records too long to pair in one row can
        # take the band join without parsing the batch again.
        edges = g.edge_weights(g.proximity_pairs(lists, keys, distance, method="auto"))
        store.write_vertices(vertices, batch_id, register=False)
        store.write_edges(edges, batch_id, edge_table, register=False)
        store.write_quarantine(
            bad.select(record_key(keys).alias("record_key"), "field", "pos", "item", "reason"), batch_id
        )
        store.register(batch_id, edge_table)
    finally:
        parsed.unpersist()


def bulk_load(
    store: GraphStore,
    archives: DataFrame,
    batch_id: int | None = None,
    distance: int = g.DEFAULT_DISTANCE,
) -> int:
    """Loads zipped record history into the store as one batch.

    Mentioned names are (re)registered in their own community and archive
    co-mention pairs add to the stored edge weights.  Returns the batch id; pass
    it again to re-run the same load without double counting.
    """
    bid = store.next_batch_id() if batch_id is None else batch_id
    lines = read_zip_lines(archives)
    write_record_batch(store, lines, ARCHIVE_KEYS, bid, "community", "relations", distance)
    return bid


def upsert_record_vertices(store: GraphStore, raw: DataFrame, keys: Sequence[str] = ("seq",), batch_id: int | None = None) -> int:
    """Writes a batch's mentioned names (community = name, fullrun false) as one vertex batch."""
    bid = store.next_batch_id() if batch_id is None else batch_id
    lists = g.mention_lists(raw, keys, on_error="drop")
    store.write_vertices(g.extract_vertices(lists), bid)
    return bid


def accumulate_record_edges(
    store: GraphStore,
    raw: DataFrame,
    keys: Sequence[str] = ("seq",),
    batch_id: int | None = None,
    distance: int = g.DEFAULT_DISTANCE,
) -> int:
    """Adds a batch's co-mention pairs to the main edge table as one edge batch."""
    bid = store.next_batch_id() if batch_id is None else batch_id
    lists = g.mention_lists(raw, keys, on_error="drop")
    store.write_edges(g.edge_weights(g.proximity_pairs(lists, keys, distance)), bid)
    return bid


def open_graph(store: GraphStore) -> g.Graph:
    """Unpruned, name-keyed graph for lookups; stored labels are discarded."""
    vertices = g.reset_communities(store.vertices().drop("comm2"))
    return g.Graph(vertices.select("name", "community", "fullrun"), store.edges())


def load_graph(store: GraphStore, min_weight: int = 2) -> g.Graph:
    """All vertices (labels reset, with ids) and id-keyed edges of summed weight >= ``min_weight``.

    Edges with an endpoint missing from the vertex table are dropped.
    """
    vertices = g.reset_communities(store.vertices(with_ids=True).drop("comm2"))
    edges = g.resolve_endpoints(g.prune_edges(store.edges(), min_weight), vertices)
    return g.Graph(vertices.select("name", "community", "fullrun", "id"), edges)


def endpoint_vertex_table(store: GraphStore, edges: DataFrame) -> DataFrame:
    """Resolved vertices (labels reset, with ids) of the names that ``edges`` touch.

    The vertex log is cut to those names before it is resolved, so the cost
    follows the edges, not the whole vertex table.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    wanted = store.log("entities").join(ends, "name", "left_semi")
    return g.reset_communities(resolve_vertices(wanted, with_ids=True).drop("comm2"))


def sample_graph(store: GraphStore) -> g.Graph:
    """The graph of the stored sample: kept edges and only the vertices they touch."""
    sample = store.sample_edges()
    vertices = endpoint_vertex_table(store, sample)
    edges = g.resolve_endpoints(sample, vertices)
    touched = g.endpoint_vertices(
        vertices, edges.select(F.col("src_name").alias("src"), F.col("dst_name").alias("dst"))
    )
    return g.Graph(touched.select("name", "community", "fullrun", "id"), edges)


def write_edge_sample(store: GraphStore, n: int, batch_id: int | None = None) -> DataFrame:
    """Replaces the sample edge table with the first ``n`` stored edges and reads it back."""
    bid = store.next_batch_id() if batch_id is None else batch_id
    store.overwrite_sample(first_edges(store.edges(), n), bid)
    return store.sample_edges()


def load_sample_graph(store: GraphStore, n: int, batch_id: int | None = None) -> g.Graph:
    """Materialises the first ``n`` edges as the sample table and loads its graph."""
    write_edge_sample(store, n, batch_id)
    return sample_graph(store)


def persist_communities(store: GraphStore, labels: DataFrame, batch_id: int | None = None) -> int:
    """Writes detector labels back as one vertex batch with ``fullrun`` true.

    Every vertex is written: matched ones take their label, the others their
    own name.  ``comm2`` is not written.
    """
    bid = store.next_batch_id() if batch_id is None else batch_id
    labelled = g.label_communities(store.vertices(), labels)
    store.write_vertices(labelled, bid)
    return bid


def batch_stats(raw: DataFrame, keys: Sequence[str] = ("seq",), distance: int = g.DEFAULT_DISTANCE) -> DataFrame:
    """Size of a batch: records, person mentions and mention pairs, in one row.

    Records and mentions come from the mention lists and pairs from the pair
    rows; one single-row sum over both, so nothing is grouped by key.
    """
    lists = g.mention_lists(raw, keys, on_error="drop")
    zero = F.lit(0).cast("bigint")
    sizes = lists.select(F.lit(1).cast("bigint").alias("records"), F.size("mentions").cast("bigint").alias("mentions"), zero.alias("pairs"))
    pairs = g.proximity_pairs(lists, keys, distance).select(zero.alias("records"), zero.alias("mentions"), F.lit(1).cast("bigint").alias("pairs"))
    both = sizes.unionByName(pairs)
    return both.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("records", "mentions", "pairs")])


def erase_people(store: GraphStore, names: DataFrame, root: str) -> tuple[GraphStore, DataFrame]:
    """Writes the store anew at ``root`` without any trace of ``names``; the old location isn't changed.

    Vertices and edges of these people are gone.  A community that was named after one
    of them gets a new, meaningless name, the same for all its vertices.  Also returns
    ``(name, vertices, edges, sample_edges)``: what each name lost.
    """
    erased = names.select("name").where("name IS NOT NULL").distinct().checkpoint()
    renamed = erased.select("name", F.concat(F.lit("community-"), F.uuid()).alias("new_name")).checkpoint()

    def without_vertices(vertices: DataFrame) -> DataFrame:
        kept = vertices.join(erased, "name", "left_anti")
        for column in ("community", "comm2"):
            kept = kept.join(renamed.withColumnRenamed("name", column), column, "left")
            kept = kept.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
        return kept

    def without_edges(edges: DataFrame) -> DataFrame:
        for end in ("src", "dst"):
            edges = edges.join(erased.withColumnRenamed("name", end), end, "left_anti")
        return edges

    def lost(table: DataFrame, *columns: str, count: str) -> DataFrame:
        ends = table.select(F.explode(F.array_distinct(F.array(*columns))).alias("name"))
        return ends.join(erased, "name", "left_semi").groupBy("name").agg(F.count("*").alias(count))

    report = erased.join(lost(store.vertices(), "name", count="vertices"), "name", "left")
    report = report.join(lost(store.edges(), "src", "dst", count="edges"), "name", "left")
    report = report.join(lost(store.sample_edges(), "src", "dst", count="sample_edges"), "name", "left").fillna(0)
    return store.compact_to(root, without_vertices, without_edges), report
