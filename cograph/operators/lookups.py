"""Vertex and neighbour lookups on a stored graph.

Lookups filter the write logs *before* resolving them: a name's resolved
vertex or edge weight depends only on its own log rows, so restricting the log
to the wanted names first is exact and resolves a few keys instead of the
whole graph.  A literal name becomes a Parquet-pushed filter; a list of names
becomes a semi join that Spark broadcasts when the list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cograph.sources.store import resolve_edges, resolve_vertices

DIRECTIONS = ("out", "both")


def _names(names: DataFrame) -> DataFrame:
    return names.select("name").distinct()


def vertex_lookup(vertex_log: DataFrame, name: str) -> DataFrame:
    """The vertex with exactly this name (no trimming or case folding)."""
    return resolve_vertices(vertex_log.where(F.col("name") == F.lit(name)))


def lookup_vertices(vertex_log: DataFrame, names: DataFrame) -> DataFrame:
    """Resolved vertices whose name is exactly one of ``names.name``."""
    return resolve_vertices(vertex_log.join(_names(names), "name", "left_semi"))


def _side(edge_log: DataFrame, names: DataFrame, key: str, other: str) -> DataFrame:
    hits = edge_log.join(_names(names).withColumnRenamed("name", key), key, "left_semi")
    return resolve_edges(hits).select(
        F.col(key).alias("name"), F.col(other).alias("neighbor"), "weight", F.lit(key).alias("_side")
    )


def _both_sides(edge_log: DataFrame, names: DataFrame) -> DataFrame:
    """Neighbour rows of both orientations, tagged with the side the name is on."""
    out = _side(edge_log, names, "src", "dst")
    inbound = _side(edge_log, names, "dst", "src").where(F.col("name") != F.col("neighbor"))
    return out.unionByName(inbound)


def neighbors(edge_log: DataFrame, names: DataFrame, direction: str = "out") -> DataFrame:
    """Neighbours of ``names`` in the stored graph: ``(name, neighbor, weight)``.

    ``"out"`` follows the stored orientation only (edges whose ``src`` is the
    name), so neighbours whose names sort earlier are missed; ``"both"`` also
    follows edges whose ``dst`` is the name.  Weights are summed, unfiltered.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    if direction == "out":
        return _side(edge_log, names, "src", "dst").drop("_side")
    return _both_sides(edge_log, names).drop("_side")


def neighbor_lookup(edge_log: DataFrame, name: str, direction: str = "out") -> DataFrame:
    """Neighbours of one literal name; the filter reaches the Parquet scan."""
    src = edge_log.where(F.col("src") == F.lit(name))
    out = resolve_edges(src).select(F.col("src").alias("name"), F.col("dst").alias("neighbor"), "weight")
    if direction == "out":
        return out
    if direction != "both":
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    dst = edge_log.where((F.col("dst") == F.lit(name)) & (F.col("src") != F.lit(name)))
    inbound = resolve_edges(dst).select(F.col("dst").alias("name"), F.col("src").alias("neighbor"), "weight")
    return out.unionByName(inbound)


def top_k(df: DataFrame, group: str, order: list[Column], k: int, salt_of: str, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order``, with a ``rank`` from 1.

    Ranking in two rounds keeps a hot group out of a single task: rows are
    first ranked inside ``salts`` sub-groups (keyed by a hash of ``salt_of``),
    where only each sub-group's first ``k`` survive, and the final ranking sees
    at most ``salts * k`` rows per group.  ``order`` must be a total order.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_neighbors(edge_log: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Each name's ``k`` heaviest neighbours in either direction, ties by neighbour name."""
    both = neighbors(edge_log, names, "both")
    ranked = top_k(both, "name", [F.col("weight").desc(), F.col("neighbor").asc()], k, "neighbor")
    return ranked.select("name", F.col("rank").cast("int").alias("rank"), "neighbor", "weight")


def lookup_session(names: DataFrame, vertex_log: DataFrame, edge_log: DataFrame) -> DataFrame:
    """Per name: is it a vertex, and its out-degree, degree and strength.

    Degrees count resolved edges; an edge endpoint without a vertex row still
    counts.  A name with no vertex and no edge gets ``found`` false and zeros.
    """
    wanted = _names(names)
    found = vertex_log.select("name").join(wanted, "name", "left_semi").distinct().withColumn("found", F.lit(True))
    stats = _both_sides(edge_log, wanted).groupBy("name").agg(
        F.count(F.lit(1)).alias("degree"),
        F.sum("weight").alias("strength"),
        F.count_if(F.col("_side") == "src").alias("out_degree"),
    )
    return (
        wanted.join(found, "name", "left")
        .join(stats, "name", "left")
        .select(
            "name",
            F.coalesce("found", F.lit(False)).alias("found"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            F.coalesce("strength", F.lit(0)).cast("bigint").alias("strength"),
        )
    )


def _listed_neighbors(*more: str) -> Column:
    """Aggregate: neighbours of a name by falling weight, ties by neighbour name."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("less"), "neighbor", "weight", *more)))
    return F.transform(ordered, lambda n: F.struct(*(n[c].alias(c) for c in ("neighbor", "weight", *more)))).alias("neighbors")


def watch_report(names: DataFrame, vertex_log: DataFrame, edge_log: DataFrame) -> DataFrame:
    """Per name: is it a vertex, its community, and all neighbours with weight and community.

    A pair stored in both orientations is one neighbour.  A name without edges has
    an empty list.
    """
    wanted = _names(names)
    links = _both_sides(edge_log, wanted).where("name != neighbor").groupBy("name", "neighbor").agg(F.sum("weight").cast("bigint").alias("weight"))
    links = links.checkpoint()
    concerned = wanted.union(links.select("neighbor")).distinct()
    vertices = lookup_vertices(vertex_log, concerned).select("name", "community").checkpoint()
    neighbors = links.join(vertices.withColumnRenamed("name", "neighbor"), "neighbor", "left")
    listed = neighbors.groupBy("name").agg(_listed_neighbors("community"))
    found = wanted.join(vertices.withColumn("found", F.lit(True)), "name", "left").join(listed, "name", "left")
    return found.select("name", F.coalesce("found", F.lit(False)).alias("found"), "community", F.coalesce("neighbors", F.array()).alias("neighbors"))


def mention_lookup(names: DataFrame, lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Per name: do records mention it, its degrees and strength in their graph, and its neighbours.

    ``lists`` are the records' mentions and ``edges`` the graph made of them, so this
    serves organizations as well as people.
    """
    wanted = _names(names)
    mentioned = lists.select(F.explode("mentions.name").alias("name")).join(wanted, "name", "left_semi").distinct()
    links = _both_sides(edges, wanted)
    listed = links.groupBy("name").agg(
        F.count_if(F.col("_side") == "src").alias("out_degree"),
        F.count(F.lit(1)).alias("degree"),
        F.sum("weight").alias("strength"),
        _listed_neighbors(),
    )
    joined = wanted.join(mentioned.withColumn("found", F.lit(True)), "name", "left").join(listed, "name", "left")
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("out_degree", "degree", "strength"))
    return joined.select("name", F.coalesce("found", F.lit(False)).alias("found"), *counts, F.coalesce("neighbors", F.array()).alias("neighbors"))


def graph_size(vertex_log: DataFrame, edge_log: DataFrame) -> DataFrame:
    """One row: distinct vertex names and distinct stored ``(src, dst)`` pairs."""
    v = vertex_log.agg(F.count_distinct("name").alias("n")).select(F.lit("v").alias("k"), "n")
    e = edge_log.agg(F.count_distinct("src", "dst").alias("n")).select(F.lit("e").alias("k"), "n")
    both = v.unionByName(e)
    return both.agg(
        F.coalesce(F.max(F.when(F.col("k") == "v", F.col("n"))), F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce(F.max(F.when(F.col("k") == "e", F.col("n"))), F.lit(0)).cast("bigint").alias("edges"),
    )


def likely_links(names: DataFrame, edges: DataFrame) -> DataFrame:
    """``(watched, name, shared, score)``: people without a link to a watched one, but with neighbours in common.

    Links have neither direction nor weight.  Each shared neighbour adds
    ``1 / ln(its links)`` to the score, so one who knows few people says more than one
    who knows everybody.
    """
    pairs = edges.where("src != dst").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("p"))
    links = pairs.select(F.col("p.src").alias("a"), F.col("p.dst").alias("b")).distinct().checkpoint()
    known = links.join(_names(names).withColumnRenamed("name", "a"), "a", "left_semi").select(F.col("a").alias("watched"), F.col("b").alias("between"))
    # Only the neighbours of watched people need their links counted.
    near = links.withColumnRenamed("a", "between").join(known.select("between").distinct(), "between", "left_semi")
    weighed = known.join(near.groupBy("between").agg(F.count("*").alias("links")), "between")
    reached = weighed.join(near, "between").where("b != watched").groupBy("watched", F.col("b").alias("name"))
    found = reached.agg(F.count("*").alias("shared"), F.sum(1 / F.ln("links")).alias("score"))
    return found.join(known.withColumnRenamed("between", "name"), ["watched", "name"], "left_anti")
