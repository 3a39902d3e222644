"""Co-mention graph construction and graph-level transformations.

A graph is a plain pair of DataFrames (:class:`Graph`): vertices keyed by
``name`` and undirected edges ``(src, dst, weight)`` stored once with
``src < dst`` in UTF-8 byte order.  Names are exact strings: no trimming, case
folding or Unicode normalisation.

Pairing works on *mention lists*: one row per record holding the record's
well-formed mentions as ``array<struct<pos, name, offset>>``.  Records are
paired inside their own row, so building a graph shuffles only the partially
aggregated edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import records

#: Largest gap in characters between two mentions that still links them.
DEFAULT_DISTANCE = 1000

@dataclass(frozen=True)
class Graph:
    """Vertices ``(name, community, fullrun, ...)`` and edges ``(src, dst, weight)``."""

    vertices: DataFrame
    edges: DataFrame


# ---------------------------------------------------------------------------
# Mentions
# ---------------------------------------------------------------------------


def mention_lists(
    raw: DataFrame,
    keys: Sequence[str] = ("seq",),
    index: int = fx.PERSON_MENTIONS,
    on_error: str = "fail",
) -> DataFrame:
    """One row per record: ``keys`` plus its well-formed ``mentions`` array."""
    return raw.select(*keys, records.mention_array(F.col("value"), index, on_error).alias("mentions"))


def order_mentions(lists: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Each record's mentions as ``(name, offset)`` sorted by offset, ties by pos."""
    ordered = F.array_sort(
        F.transform("mentions", lambda m: F.struct(m["offset"].alias("offset"), m["pos"].alias("pos"), m["name"].alias("name")))
    )
    return lists.where(F.size("mentions") > 0).select(
        *keys,
        F.transform(ordered, lambda m: F.struct(m["name"].alias("name"), m["offset"].alias("offset"))).alias("mentions"),
    )


# ---------------------------------------------------------------------------
# Pairing
# ---------------------------------------------------------------------------


def _sorted_mentions(mentions: Column) -> Column:
    return F.array_sort(
        F.transform(
            mentions,
            lambda m: F.struct(m["offset"].alias("offset"), m["pos"].alias("pos"), m["name"].alias("name")),
        )
    )


def _gap(a: Column, b: Column) -> Column:
    return b.cast("bigint") - a.cast("bigint")


def _ordered_pair(x: Column, y: Column) -> Column:
    first = x["pos"] < y["pos"]
    return F.struct(
        F.when(first, x["pos"]).otherwise(y["pos"]).alias("pos_a"),
        F.when(first, y["pos"]).otherwise(x["pos"]).alias("pos_b"),
        F.when(first, x["name"]).otherwise(y["name"]).alias("name_a"),
        F.when(first, y["name"]).otherwise(x["name"]).alias("name_b"),
        F.when(first, x["offset"]).otherwise(y["offset"]).alias("offset_a"),
        F.when(first, y["offset"]).otherwise(x["offset"]).alias("offset_b"),
    )


def _reach(sc: Column, distance: int) -> Column:
    """For each mention of a sorted list, how many mentions lie at or before offset + distance.

    Merging the offsets with the shifted offsets in one sort gives every count
    at once: the shifted copy of mention ``i`` lands after exactly ``reach_i``
    originals and ``i`` shifted copies.  This keeps pairing at
    O(n log n + pairs) per record instead of scanning every tail.
    """

    def tagged(kind: int, shift: int) -> Column:
        return F.transform(
            sc,
            lambda x, i: F.struct(
                (x["offset"].cast("bigint") + F.lit(shift)).alias("key"),
                F.lit(kind).alias("kind"),
                i.alias("idx"),
            ),
        )

    merged = F.array_sort(F.concat(tagged(0, 0), tagged(1, distance)))
    return F.filter(
        F.transform(merged, lambda e, p: F.when(e["kind"] == 1, p - e["idx"])),
        lambda c: c.isNotNull(),
    )


def _candidates(lists: DataFrame, keys: Sequence[str], distance: int) -> DataFrame:
    """Every mention pair of a record within ``distance``, as rows ``(keys, x, y)``.

    Built inside each record's row: the sorted list and the reach counts are
    projected as columns first, and the lambdas only slice and pair, so the
    name test and the orientation run afterwards in generated code.
    """
    s = lists.select(*keys, _sorted_mentions(F.col("mentions")).alias("_s"))
    s = s.select(*keys, "_s", _reach(F.col("_s"), distance).alias("_c"))
    sc, cc = F.col("_s"), F.col("_c")
    pairs = F.flatten(
        F.transform(
            sc,
            lambda x, i: F.transform(
                F.slice(sc, i + 2, F.get(cc, i) - i - 1),
                lambda y: F.struct(x.alias("x"), y.alias("y")),
            ),
        )
    )
    return s.select(*keys, F.inline(pairs))


def _array_pairs(lists: DataFrame, keys: Sequence[str], distance: int) -> DataFrame:
    """Pairs of each record built inside its row, with no shuffle."""
    cands = _candidates(lists, keys, distance).where(F.col("x.name") != F.col("y.name"))
    return cands.select(*keys, _ordered_pair(F.col("x"), F.col("y")).alias("p")).select(*keys, "p.*")


def _banded_pairs(lists: DataFrame, keys: Sequence[str], distance: int) -> DataFrame:
    """Pairs via an equi-join on ``(record, offset bin)`` and the next bin.

    With bins as wide as the distance, two mentions within range lie in the
    same or in adjacent bins, so each pair meets exactly once.
    """
    width = max(distance, 1)
    rows = lists.select(*keys, F.inline("mentions")).withColumn(
        "bin", F.floor(F.col("offset").cast("bigint") / F.lit(width))
    )
    left = rows.select(*keys, "bin", *[F.col(c).alias(c + "_x") for c in ("pos", "name", "offset")])
    right = rows.select(
        *keys,
        F.explode(F.array(F.col("bin"), F.col("bin") - 1)).alias("bin"),
        *[F.col(c).alias(c + "_y") for c in ("pos", "name", "offset")],
    )
    joined = left.join(right, [*keys, "bin"])
    x_first = (F.col("offset_x") < F.col("offset_y")) | (
        (F.col("offset_x") == F.col("offset_y")) & (F.col("pos_x") < F.col("pos_y"))
    )
    kept = joined.where(
        x_first
        & (_gap(F.col("offset_x"), F.col("offset_y")) <= distance)
        & (F.col("name_x") != F.col("name_y"))
    )
    x = F.struct(F.col("pos_x").alias("pos"), F.col("name_x").alias("name"), F.col("offset_x").alias("offset"))
    y = F.struct(F.col("pos_y").alias("pos"), F.col("name_y").alias("name"), F.col("offset_y").alias("offset"))
    return kept.select(*keys, _ordered_pair(x, y).alias("p")).select(*keys, "p.*")


#: In ``method="auto"``, records with more mentions than this use the band join.
ROW_PAIRING_LIMIT = 4096


def proximity_pairs(
    lists: DataFrame,
    keys: Sequence[str] = ("seq",),
    distance: int = DEFAULT_DISTANCE,
    method: str = "array",
    array_limit: int = ROW_PAIRING_LIMIT,
) -> DataFrame:
    """Unordered pairs of differently named mentions of one record within ``distance``.

    One row per pair ``(keys, pos_a, pos_b, name_a, name_b, offset_a, offset_b)``
    with ``pos_a < pos_b``; the gap is inclusive.  Repeated mentions give
    repeated pairs.  ``method="array"`` pairs inside each record's row without
    a shuffle; ``method="join"`` uses a band join on offset bins, which spreads
    one record over many tasks and streams its pairs instead of holding them
    in one row.  ``method="auto"`` pairs records of up to ``array_limit``
    mentions in their rows and joins the rest; it reads ``lists`` twice, so
    give it cached input.  All give the same rows.
    """
    if distance < 0:
        raise ValueError("distance must not be negative")
    if method == "array":
        return _array_pairs(lists, keys, distance)
    if method == "join":
        return _banded_pairs(lists, keys, distance)
    if method == "auto":
        small = lists.where(F.size("mentions") <= array_limit)
        large = lists.where(F.size("mentions") > array_limit)
        return _array_pairs(small, keys, distance).unionByName(_banded_pairs(large, keys, distance))
    raise ValueError(f"unknown pairing method {method!r}")


def canonical_edges(pairs: DataFrame) -> DataFrame:
    """Orient each pair as ``src < dst`` (UTF-8 byte order) and drop self-pairs."""
    return pairs.where(F.col("name_a") != F.col("name_b")).withColumns(
        {
            "src": F.least("name_a", "name_b"),
            "dst": F.greatest("name_a", "name_b"),
        }
    )


def edge_weights(pairs: DataFrame) -> DataFrame:
    """Weighted edges: each oriented pair adds 1 to ``(src, dst)``.

    The count runs as a partial aggregation before the shuffle, so a hot pair
    of names costs one row per input partition, not one per mention pair.
    """
    return (
        canonical_edges(pairs)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def extract_vertices(lists: DataFrame, label: str = "community") -> DataFrame:
    """Every mentioned name, linked or not, in its own community, ``fullrun`` false."""
    names = lists.select(F.explode("mentions.name").alias("name")).distinct()
    return names.select("name", F.col("name").alias(label), F.lit(False).alias("fullrun"))


def records_to_graph(
    raw: DataFrame,
    keys: Sequence[str] = ("seq",),
    distance: int = DEFAULT_DISTANCE,
    index: int = fx.PERSON_MENTIONS,
    on_error: str = "fail",
) -> Graph:
    """Raw records to the weighted co-mention graph of one batch."""
    lists = mention_lists(raw, keys, index, on_error)
    edges = edge_weights(proximity_pairs(lists, keys, distance))
    return Graph(extract_vertices(lists), edges)


# ---------------------------------------------------------------------------
# Vertex ids, labels and pruning
# ---------------------------------------------------------------------------


def vertex_id(name: Column) -> Column:
    """Stable 64-bit id of a vertex name (a fixed-seed xxHash64 of its UTF-8 bytes)."""
    return F.xxhash64(name)


def assign_vertex_ids(vertices: DataFrame) -> DataFrame:
    """Adds ``id``; the same name gets the same id in every run and at every scale.

    Distinct names must get distinct ids, so the table is grouped by id and a
    group holding two names stops the job.  With one row per name each group
    has one row and the other columns pass through unchanged.  The store's
    ``resolve_vertices(..., with_ids=True)`` folds this check into the log
    resolution, which groups anyway.
    """
    others = [c for c in vertices.columns if c not in ("name", "id")]
    grouped = vertices.groupBy(vertex_id(F.col("name")).alias("id")).agg(
        F.min("name").alias("_lo"),
        F.max("name").alias("_hi"),
        *[F.first(c).alias(c) for c in others],
    )
    return grouped.select(
        checked_name(F.col("_lo"), F.col("_hi")).alias("name"), *others, "id"
    )


def checked_name(lo: Column, hi: Column) -> Column:
    """The single name of an id group; two different names raise an error."""
    return F.when(lo == hi, lo).otherwise(
        F.raise_error(F.concat(F.lit("vertex id collision between "), lo, F.lit(" and "), hi))
    )


def reset_communities(vertices: DataFrame) -> DataFrame:
    """Discard stored labels: every vertex becomes its own community."""
    kept = [c for c in vertices.columns if c not in ("community", "comm2", "name")]
    return vertices.select("name", F.col("name").alias("community"), *kept)


def prune_edges(edges: DataFrame, min_weight: int = 2) -> DataFrame:
    """Edges whose summed weight is at least ``min_weight``."""
    return edges.where(F.col("weight") >= min_weight)


def resolve_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Swap endpoint names for vertex ids; an edge with an unknown endpoint disappears.

    Output ``(src_name, dst_name, src, dst, weight)``.  Ids are a pure function
    of the name, so the joins only test membership: two semi joins, which
    Spark may broadcast when the vertex side is small enough.
    """
    names = vertices.select("name")
    kept = edges.join(names.withColumnRenamed("name", "src"), "src", "left_semi").join(
        names.withColumnRenamed("name", "dst"), "dst", "left_semi"
    )
    return kept.select(
        F.col("src").alias("src_name"),
        F.col("dst").alias("dst_name"),
        vertex_id(F.col("src")).alias("src"),
        vertex_id(F.col("dst")).alias("dst"),
        "weight",
    )


def endpoint_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices, with their attributes, that at least one edge touches."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name"))
    return vertices.join(ends, "name", "left_semi")


def merge_vertices(vertices: DataFrame, new_names: DataFrame) -> DataFrame:
    """Stored vertices plus a batch's names, each name once.

    A stored name keeps ``community`` and ``fullrun`` (even a NULL community);
    a new name starts in its own community with ``fullrun`` false.
    """
    stored = vertices.select("name", "community", "fullrun", F.lit(True).alias("_stored"))
    batch = new_names.select("name").distinct()
    merged = stored.join(batch, "name", "full")
    known = F.col("_stored").isNotNull()
    return merged.select(
        "name",
        F.when(known, F.col("community")).otherwise(F.col("name")).alias("community"),
        F.when(known, F.col("fullrun")).otherwise(F.lit(False)).alias("fullrun"),
    )


def union_edges(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Stored and batch edges stacked with a ``side`` tag; weights are not merged."""
    cols = ["src", "dst", "weight"]
    return edges.select(*cols, F.lit("store").alias("side")).unionByName(
        new_edges.select(*cols, F.lit("batch").alias("side"))
    )


def sum_edges(*edge_frames: DataFrame) -> DataFrame:
    """Adds the weights of any number of edge tables per ``(src, dst)``."""
    stacked = edge_frames[0].select("src", "dst", "weight")
    for e in edge_frames[1:]:
        stacked = stacked.unionByName(e.select("src", "dst", "weight"))
    return stacked.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def append_graph(graph: Graph, batch: Graph) -> Graph:
    """The graph plus one batch: vertices merged by name, weights summed by edge."""
    return Graph(merge_vertices(graph.vertices, batch.vertices), sum_edges(graph.edges, batch.edges))


def label_communities(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Detector labels on vertices: ``(name, community, fullrun = true)``.

    A vertex takes the label of the label row whose ``id`` equals its name;
    the others keep their own name.  Unmatched label rows are ignored.
    """
    lab = labels.select(F.col("id").alias("name"), F.col("community").alias("_label"))
    joined = vertices.select("name").join(lab, "name", "left")
    return joined.select(
        "name",
        F.coalesce(F.col("_label"), F.col("name")).alias("community"),
        F.lit(True).alias("fullrun"),
    )
