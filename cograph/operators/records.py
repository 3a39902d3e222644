"""Raw records to typed analysis tables.

Every job takes a DataFrame of raw records: one or more key columns that
identify the record (``seq`` for the live feed; ``path, entry, line_no`` for
archive lines) plus the ``value`` line.  Exploded outputs carry the keys and
the item's position ``pos`` among the field's non-empty items.

Malformed items follow ``on_error``: ``"fail"`` (the default) stops the job with
an error naming the bad item, ``"drop"`` skips it.  ``malformed_items`` lists
the skipped items so they stay visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.sources.feed import dealt_out

ON_ERROR = ("fail", "drop")


def distinct_records(feed: DataFrame, key: str = "seq", exact_copies: bool = True, count: int = 0) -> DataFrame:
    """One row per delivery.

    A replayed delivery repeats its ``key`` with an identical row, so a
    distinct over whole rows keeps one row per key and runs as a hash
    aggregate.  Pass ``exact_copies=False`` for feeds whose repeats may differ
    in other columns: then one arbitrary row per key is kept, at the price of
    a sort-based aggregate.  With the feed's ``count``, tasks stay as small for a
    large feed.
    """
    dealt = dealt_out(feed, key, count)
    return dealt.distinct() if exact_copies else dealt.dropDuplicates([key])


def keep_fields(feed: DataFrame, *fields: int, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Records with every field but ``fields`` emptied; field numbers stay as they are.

    Do this before records are shuffled, so that only what a job reads crosses
    the network.
    """
    kept = F.transform(fx.split_fields(F.col("value")), lambda text, i: F.when(i.isin(*fields), text).otherwise(""))
    return feed.select(*keys, F.array_join(kept, "\t").alias("value"))


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def _keep_or_fail(parsed: Column, what: str, on_error: str) -> Column:
    """Predicate keeping well-formed items; in strict mode a bad item raises."""
    if on_error == "drop":
        return parsed["_ok"]
    return F.when(parsed["_ok"], F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what} item: "), F.coalesce(parsed["_reason"], F.lit(""))))
    )


def _with_fields(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    return raw.select(*keys, fx.split_fields(F.col("value")).alias("_f"))


def _exploded_items(raw: DataFrame, keys: Sequence[str], index: int, sep: str = ";") -> DataFrame:
    f = _with_fields(raw, keys)
    return f.select(*keys, F.posexplode(fx.items(fx.field(F.col("_f"), index), sep)).alias("pos", "item"))


def project_fields(raw: DataFrame, mapping: dict[str, int], keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Positional projection: each alias takes its field; a missing field is ``''``."""
    f = _with_fields(raw, keys)
    return f.select(*keys, *[fx.field(F.col("_f"), i).alias(alias) for alias, i in mapping.items()])


def _mentions(raw: DataFrame, keys: Sequence[str], index: int, on_error: str) -> DataFrame:
    _check_on_error(on_error)
    f = _with_fields(raw, keys).select(
        *keys,
        fx.field(F.col("_f"), fx.RECORD_ID).alias("record_id"),
        fx.items(fx.field(F.col("_f"), index)).alias("_items"),
    )
    # Everything but the items is projected before the explode, so exploded
    # rows carry the record id, not the whole split record.
    exploded = f.select(*keys, "record_id", F.posexplode("_items").alias("pos", "item"))
    parsed = exploded.select(*keys, "record_id", "pos", fx.parse_mention(F.col("item")).alias("m"))
    return parsed.where(_keep_or_fail(F.col("m"), "mention", on_error)).select(
        *keys, "record_id", "pos", F.col("m.name").alias("name"), F.col("m.offset").alias("offset")
    )


def person_mentions(raw: DataFrame, keys: Sequence[str] = ("seq",), on_error: str = "fail") -> DataFrame:
    """Positioned person mentions of field 12: ``(keys, record_id, pos, name, offset)``."""
    return _mentions(raw, keys, fx.PERSON_MENTIONS, on_error)


def organization_mentions(raw: DataFrame, keys: Sequence[str] = ("seq",), on_error: str = "fail") -> DataFrame:
    """Positioned organization mentions of field 14, parsed as person mentions."""
    return _mentions(raw, keys, fx.ORGANIZATION_MENTIONS, on_error)


def mention_array(value: Column, index: int = fx.PERSON_MENTIONS, on_error: str = "fail") -> Column:
    """Well-formed mentions of one record as ``array<struct<pos, name, offset>>``.

    ``pos`` numbers the field's non-empty items, so a skipped item leaves a gap.
    This keeps a record's mentions in one row, which lets pairing run without a
    shuffle.
    """
    _check_on_error(on_error)
    its = fx.items(fx.field(fx.split_fields(value), index))
    parsed = F.transform(
        its, lambda x, i: F.struct(i.alias("pos"), fx.parse_mention(x).alias("m"))
    )
    kept = F.filter(parsed, lambda e: _keep_or_fail(e["m"], "mention", on_error))
    return F.transform(
        kept,
        lambda e: F.struct(e["pos"].alias("pos"), e["m"]["name"].alias("name"), e["m"]["offset"].alias("offset")),
    )


def _parsed_items(
    raw: DataFrame, keys: Sequence[str], index: int, parser, what: str, on_error: str
) -> DataFrame:
    _check_on_error(on_error)
    ex = _exploded_items(raw, keys, index)
    parsed = ex.select(*keys, "pos", parser(F.col("item")).alias("p"))
    return parsed.where(_keep_or_fail(F.col("p"), what, on_error))


def article_counts(raw: DataFrame, keys: Sequence[str] = ("seq",), on_error: str = "fail") -> DataFrame:
    """Counts field (5): what was counted, how many, of what, and where."""
    p = _parsed_items(raw, keys, fx.COUNTS, fx.parse_count, "count", on_error)
    return p.select(*keys, "pos", "p.count_type", "p.num", "p.object_type", "p.location")


def article_locations(raw: DataFrame, keys: Sequence[str] = ("seq",), on_error: str = "fail") -> DataFrame:
    """Locations field (9) as typed places; empty coordinates are 0.0."""
    p = _parsed_items(raw, keys, fx.LOCATIONS, fx.parse_location, "location", on_error)
    return p.select(
        *keys,
        "pos",
        "p.location_type",
        "p.name",
        "p.country_code",
        "p.adm1_code",
        "p.latitude",
        "p.longitude",
        "p.feature_id",
    )


def article_tone(
    raw: DataFrame,
    keys: Sequence[str] = ("seq",),
    index: int = fx.TONE,
    sep: str = "#",
    on_error: str = "fail",
) -> DataFrame:
    """Tone field: five required and two optional float scores per item.

    The field number and the piece separator are parameters because record
    layouts differ in where they keep the tone tuple.
    """
    p = _parsed_items(raw, keys, index, lambda c: fx.parse_tone(c, sep), "tone", on_error)
    return p.select(*keys, "pos", *[F.col("p." + n).alias(n) for n in fx.TONE_NAMES])


def article_themes(raw: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Themes field (7), one row per non-empty item, repeats kept."""
    return _exploded_items(raw, keys, fx.THEMES).withColumnRenamed("item", "theme")


def article_entities(raw: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Person (field 11) and organization (field 13) names without offsets."""
    f = _with_fields(raw, keys)

    def tagged(kind: str, index: int) -> Column:
        return F.transform(
            fx.items(fx.field(F.col("_f"), index)),
            lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("pos"), x.alias("name")),
        )

    return f.select(*keys, F.inline(F.concat(tagged("person", fx.PERSONS), tagged("organization", fx.ORGANIZATIONS))))


def article_names(raw: DataFrame, keys: Sequence[str] = ("seq",), index: int = fx.ALL_NAMES) -> DataFrame:
    """Last ``|``-separated segment of each item of the all-names field."""
    ex = _exploded_items(raw, keys, index)
    return ex.select(*keys, "pos", fx.last_segment(F.col("item")).alias("name")).where(F.col("name").isNotNull())


# Fields whose items can be malformed, with their parsers.
_CHECKED_FIELDS = (
    (fx.COUNTS, fx.parse_count),
    (fx.LOCATIONS, fx.parse_location),
    (fx.PERSON_MENTIONS, fx.parse_mention),
    (fx.ORGANIZATION_MENTIONS, fx.parse_mention),
    (fx.TONE, fx.parse_tone),
)


def rejected_items(value: Column, fields: Sequence[int] | None = None) -> Column:
    """Malformed items of one record as ``array<struct<field, pos, item, reason>>``."""
    chosen = [(i, p) for i, p in _CHECKED_FIELDS if fields is None or i in fields]
    f = fx.split_fields(value)

    def bad(index: int, parser) -> Column:
        parsed = F.transform(
            fx.items(fx.field(f, index)),
            lambda x, i: F.struct(
                F.lit(index).alias("field"), i.alias("pos"), x.alias("item"), parser(x).alias("p")
            ),
        )
        return F.transform(
            F.filter(parsed, lambda e: ~e["p"]["_ok"]),
            lambda e: F.struct(e["field"], e["pos"], e["item"], e["p"]["_reason"].alias("reason")),
        )

    return F.concat(*[bad(i, p) for i, p in chosen])


def malformed_items(raw: DataFrame, keys: Sequence[str] = ("seq",), fields: Sequence[int] | None = None) -> DataFrame:
    """Items the parsers reject: ``(keys, field, pos, item, reason)``.

    Every checked field is examined in the same pass, so the quarantine costs
    one scan of the records.
    """
    return raw.select(*keys, F.inline(rejected_items(F.col("value"), fields)))


def mention_timeline(raw: DataFrame, keys: Sequence[str] = ("seq",), unit: str = "hour") -> DataFrame:
    """Attention over time: per person and ``unit`` of the record's own date,
    the records mentioning them and their mentions.

    ``(name, period, records, mentions)``; records whose date (field 1) does not
    parse are left out.  Mentions are first counted per record and name, then
    per period, both as partial aggregates, so a person named in a large share
    of all records is combined map-side instead of in one task.
    """
    f = _with_fields(raw, keys).select(
        *keys,
        F.date_trunc(unit, fx.parse_epoch_time(fx.field(F.col("_f"), fx.DATE))).alias("period"),
        fx.items(fx.field(F.col("_f"), fx.PERSON_MENTIONS)).alias("_items"),
    )
    dated = f.where(F.col("period").isNotNull()).select(*keys, "period", F.posexplode("_items").alias("pos", "item"))
    parsed = dated.select(*keys, "period", fx.parse_mention(F.col("item")).alias("m")).where(F.col("m._ok"))
    per_record = parsed.groupBy(*keys, "period", F.col("m.name").alias("name")).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("name", "period").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_n").cast("bigint").alias("mentions")
    )


def malformed_summary(raw: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Rejected items per field: ``(field, items, records)``.

    ``records`` counts the records holding at least one rejected item in that
    field.  A data-quality view of the quarantine that needs no free-text
    reason.
    """
    bad = malformed_items(raw, keys)
    per_record = bad.groupBy("field", *keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("field").agg(
        F.sum("_n").cast("bigint").alias("items"), F.count(F.lit(1)).alias("records")
    )


def articles(raw: DataFrame, keys: Sequence[str] = ("seq",), on_error: str = "fail") -> DataFrame:
    """Full records (at least 23 fields) as one typed, nested row each."""
    _check_on_error(on_error)
    f = _with_fields(raw, keys).where(F.size("_f") >= fx.FULL_RECORD_FIELDS)

    def its(index: int) -> Column:
        return fx.items(fx.field(F.col("_f"), index))

    def parsed_list(index: int, parser, what: str, value) -> Column:
        kept = F.filter(F.transform(its(index), lambda x: parser(x)), lambda p: _keep_or_fail(p, what, on_error))
        return F.transform(kept, value)

    def mention(p: Column) -> Column:
        return F.struct(p["name"].alias("name"), p["offset"].alias("offset"))

    def count(p: Column) -> Column:
        return F.struct(
            p["count_type"].alias("count_type"),
            p["num"].alias("num"),
            p["object_type"].alias("object_type"),
            p["location"].alias("location"),
        )

    return f.select(
        *keys,
        fx.field(F.col("_f"), fx.RECORD_ID).alias("record_id"),
        fx.field(F.col("_f"), fx.DATE).alias("date"),
        fx.field(F.col("_f"), fx.SOURCE_COLLECTION_ID).try_cast("int").alias("source_collection_id"),
        fx.field(F.col("_f"), fx.SOURCE_NAME).alias("source_name"),
        fx.field(F.col("_f"), fx.DOCUMENT_ID).alias("document_id"),
        parsed_list(fx.COUNTS, fx.parse_count, "count", count).alias("counts"),
        its(fx.THEMES).alias("themes"),
        parsed_list(fx.LOCATIONS, fx.parse_location, "location", fx.location_value).alias("locations"),
        its(fx.PERSONS).alias("persons"),
        parsed_list(fx.PERSON_MENTIONS, fx.parse_mention, "mention", mention).alias("person_mentions"),
        its(fx.ORGANIZATIONS).alias("organizations"),
        parsed_list(fx.ORGANIZATION_MENTIONS, fx.parse_mention, "mention", mention).alias("organization_mentions"),
        parsed_list(fx.TONE, fx.parse_tone, "tone", fx.tone_value).alias("tone"),
        F.filter(F.transform(its(fx.ALL_NAMES), fx.last_segment), lambda x: x.isNotNull()).alias("all_names"),
    )
