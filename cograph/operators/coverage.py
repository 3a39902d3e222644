"""What the records say about people: new links, topics and tone.

Records are tables with one row per record: a key ``seq`` and the line ``value``.
Items that don't parse are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import graph as g
from cograph.operators import records as r


def emerging_links(feed: DataFrame, vertices: DataFrame, edges: DataFrame, distance: int = g.DEFAULT_DISTANCE) -> DataFrame:
    """Edges of the feed between people whom the stored graph doesn't link in either orientation.

    Returns ``(src, dst, weight, first_seen, src_known, dst_known)``: since when (``ts``)
    the feed has the link, and which of the two are stored vertices.
    """
    pairs = g.proximity_pairs(g.mention_lists(feed, ("seq", "ts"), on_error="drop"), ("seq", "ts"), distance)
    fresh = g.canonical_edges(pairs).groupBy("src", "dst").agg(F.count("*").alias("weight"), F.min("ts").alias("first_seen"))
    stored = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    new = fresh.join(stored, ["src", "dst"], "left_anti")
    for side in ("src", "dst"):
        known = vertices.select(F.col("name").alias(side), F.lit(True).alias(f"{side}_known")).distinct()
        new = new.join(known, side, "left").fillna(False, [f"{side}_known"])
    return new.select("src", "dst", "weight", "first_seen", "src_known", "dst_known")


def community_topics(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """``(community, theme, records, lift)``: themes of the records that mention a community's members.

    ``labels`` is ``(id, community)``.  ``lift`` compares the theme's share of the
    community's records with its share of all records.  People, communities and themes
    that a record repeats count once.
    """
    people = r.person_mentions(feed, on_error="drop").select("seq", F.col("name").alias("id")).distinct()
    communities = people.join(labels.select("id", "community"), "id").select("seq", "community").distinct()
    themes = r.article_themes(feed).select("seq", "theme").distinct()
    both = communities.join(themes, "seq").groupBy("community", "theme").agg(F.count("*").alias("records"))
    of_community = communities.groupBy("community").agg(F.count("*").alias("of_community"))
    of_theme = themes.groupBy("theme").agg(F.count("*").alias("of_theme"))
    counted = both.join(of_community, "community").join(of_theme, "theme").crossJoin(feed.agg(F.count("*").alias("every")))
    lift = (F.col("records") / F.col("of_community")) / (F.col("of_theme") / F.col("every"))
    return counted.select("community", "theme", "records", lift.alias("lift"))


def coverage_tone(feed: DataFrame) -> DataFrame:
    """``(name, day, records, mean_tone)``: records that mention a person per day of their own date, and their mean tone.

    A record's tone is the score of its first tone item; records without one count,
    but not in the mean.  Records whose date doesn't parse are left out.
    """
    date = fx.parse_epoch_time(fx.field(fx.split_fields(F.col("value")), fx.DATE))
    days = feed.select("seq", F.to_date(date).alias("day")).where("day IS NOT NULL")
    tones = r.article_tone(feed, on_error="drop").groupBy("seq").agg(F.min_by("score", "pos").alias("tone"))
    people = r.person_mentions(feed, on_error="drop").select("seq", "name").distinct()
    joined = people.join(days, "seq").join(tones, "seq", "left")
    return joined.groupBy("name", "day").agg(F.count("*").alias("records"), F.avg(F.col("tone").cast("double")).alias("mean_tone"))


def coverage_surges(feed: DataFrame, history: DataFrame) -> DataFrame:
    """``(name, day, records, expected, lift)``: each person's coverage per day of the feed against the history's.

    Both tables have a record's line in ``value``; records whose own date doesn't parse
    are left out.  ``expected`` is the day's records times the share of the history
    that mentions the person, and ``lift`` is null where that is 0.
    """

    def dated(lines: DataFrame) -> DataFrame:
        date = fx.parse_epoch_time(fx.field(fx.split_fields(F.col("value")), fx.DATE))
        return lines.select(F.to_date(date).alias("day"), "value").where("day IS NOT NULL")

    def mentioned(lines: DataFrame) -> DataFrame:
        lists = g.mention_lists(lines, ("day",), on_error="drop")
        return lists.select("day", F.explode(F.array_distinct("mentions.name")).alias("name"))

    feed, history = dated(feed), dated(history)
    daily = feed.groupBy("day").agg(F.count("*").alias("of_day"))
    usual = mentioned(history).groupBy("name").agg(F.count("*").alias("usual")).crossJoin(history.agg(F.count("*").alias("every")))
    counted = mentioned(feed).groupBy("name", "day").agg(F.count("*").alias("records")).join(daily, "day").join(usual, "name", "left")
    expected = F.coalesce(F.col("of_day") * F.col("usual") / F.col("every"), F.lit(0.0))
    return counted.withColumn("expected", expected).select("name", "day", "records", "expected", F.try_divide("records", "expected").alias("lift"))
