"""Influence: who is linked strongly to others who count.

The ranks are those of a walk along the weighted links that starts anew at a random
vertex with probability ``1 - DAMPING``, and always from a vertex without links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: Greatest relative error of any rank.
TOLERANCE = 5e-4


def linked_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)`` in both directions for every pair of different names with a positive total weight."""
    pairs = edges.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = pairs.agg(F.sum("weight").alias("weight")).where("weight > 0")
    return pairs.select(F.explode(F.array(F.struct("a", "b", "weight"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))).select("col.*")


def influence_ranks(vertices: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(name, rank)`` of all vertices and edge endpoints; ranks sum to 1.

    Vertices without links all have the same rank, which has a closed form.  The
    others' ranks, in units of it, solve ``x = 1 + damping * (what neighbours pass on)``.
    That is solved by power iteration with Chebyshev steps, which take the square
    root of the rounds as links work both ways.  If no equation is off by more than
    ``tolerance``, no solution is by more than that part of itself, so the rounds
    end by a proven bound and not by their number.
    """
    names = vertices.select("name").union(edges.select(F.explode(F.array("src", "dst")))).distinct().checkpoint()
    pairs = linked_pairs(edges).checkpoint()
    strength = pairs.groupBy("a").agg(F.sum("weight").alias("strength"))
    shares = pairs.join(strength, "a").select("a", "b", (damping * F.col("weight") / F.col("strength")).alias("share")).checkpoint()
    total = names.count()
    linked = strength.select(F.col("a").alias("name"))
    # A walk that never started anew would visit vertices by their strength; a step then is zero.
    state = linked.select("name", F.lit(1 / (1 - damping)).alias("x"), F.lit(0.0).alias("step")).checkpoint()
    count = state.count()
    # Every round joins these tables again; as broadcasts, each time they would pass through Spark's driver.
    shares = shares.hint("merge")
    last, factor = None, 0.0
    while count:
        passed = state.join(shares, state["name"] == shares["a"]).groupBy("b").agg(F.sum(F.col("x") * F.col("share")).alias("passed"))
        off = 1 + F.col("passed") - F.col("x")
        last, factor = factor, damping if last is None else 1 / (2 / damping - factor)
        # The first step is the plain one.
        step = off if last == 0.0 else factor * last * F.col("step") + 2 * factor / damping * off
        moved = state.join(passed.hint("merge"), state["name"] == passed["b"]).select("name", "x", step.alias("step"), F.abs(off).alias("off")).checkpoint()
        if moved.agg(F.max("off")).first()[0] <= tolerance:
            break
        state = moved.select("name", (F.col("x") + F.col("step")).alias("x"), "step")
    unit = (1 - damping) / (total - damping * (total - count)) if total else 0.0
    return names.join(state.select("name", "x"), "name", "left").select("name", (F.coalesce("x", F.lit(1.0)) * unit).alias("rank"))
