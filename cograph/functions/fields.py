"""Column expressions for tab-separated knowledge-graph records.

A record is one line of tab-separated fields addressed by position (from 0).
List fields hold ``;``-separated items; tuple items hold ``#``- or
``,``-separated pieces.  Every function here returns a native Spark
``Column`` so the parse stays inside the JVM and whole-stage codegen; the same
item parsers work on exploded rows and inside ``transform`` lambdas.

Each item parser returns a struct with the typed fields plus two bookkeeping
fields: ``_ok`` (the item is well formed) and ``_reason`` (why not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field numbers of the record layout used by the parsers.
RECORD_ID = 0
DATE = 1
SOURCE_COLLECTION_ID = 2
SOURCE_NAME = 3
DOCUMENT_ID = 4
COUNTS = 5
THEMES = 7
LOCATIONS = 9
PERSONS = 11
PERSON_MENTIONS = 12
ORGANIZATIONS = 13
ORGANIZATION_MENTIONS = 14
TONE = 16
ALL_NAMES = 22
# A record needs at least this many fields for the full article parse.
FULL_RECORD_FIELDS = 23

LOCATION_TYPE = (
    "struct<location_type:int,name:string,country_code:string,adm1_code:string,"
    "latitude:float,longitude:float,feature_id:string>"
)
TONE_NAMES = (
    "score",
    "positive_score",
    "negative_score",
    "polarity",
    "activity_density",
    "self_density",
    "word_count",
)


def split_fields(value: Column) -> Column:
    """All tab-separated fields of a record, trailing empty fields kept."""
    return F.split(value, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split record; the empty string past the end."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def items(text: Column, sep: str = ";") -> Column:
    """Non-empty ``sep``-separated items of a list field, in order."""
    return F.filter(F.split(text, sep, -1), lambda x: x != "")


def pieces(item: Column, sep: str) -> Column:
    """Pieces of a tuple item with trailing empty pieces dropped.

    Behaves like the usual ``String.split``: ``'KILL#2#'`` has two pieces.
    An item made only of separators has no pieces.
    """
    stripped = F.regexp_replace(item, "(" + _quote(sep) + ")+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _quote(sep), -1)
    )


def _quote(sep: str) -> str:
    return "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep


def _piece(p: Column, i: int) -> Column:
    return F.get(p, i)


# Spaces around a number are accepted, other white space isn't.
_INTEGER = "\\A *[+-]?[0-9]+ *\\z"
_DECIMAL = "\\A *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\\z"


def number(text: Column, dtype: str) -> Column:
    """``text`` as a number, NULL unless it is written in plain decimal digits and fits ``dtype``."""
    pattern = _DECIMAL if dtype in ("float", "double") else _INTEGER
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_mention(item: Column) -> Column:
    """``name,offset`` item: the name as written and a 32-bit offset.

    Further comma pieces are ignored; one piece or a non-integer offset is
    malformed.  Surrounding spaces around the offset are accepted.
    """
    p = F.split(item, ",", -1)
    offset = number(_piece(p, 1), "int")
    ok = (F.size(p) >= 2) & offset.isNotNull()
    reason = F.when(F.size(p) < 2, F.lit("no offset")).when(
        offset.isNull(), F.lit("offset is not a 32-bit integer")
    )
    return F.struct(
        _piece(p, 0).alias("name"),
        offset.alias("offset"),
        ok.alias("_ok"),
        reason.alias("_reason"),
    )


def _coordinate(piece: Column) -> Column:
    return F.when(piece == "", F.lit(0.0).cast("float")).otherwise(number(piece, "float"))


def parse_location(item: Column) -> Column:
    """``type#name#cc#adm1#lat#lon#featureid`` item.

    Fewer than seven pieces is malformed; an empty latitude or longitude is 0.0;
    pieces after the seventh are ignored.
    """
    p = pieces(item, "#")
    n = F.size(p)
    loc_type = number(_piece(p, 0), "int")
    lat = _coordinate(_piece(p, 4))
    lon = _coordinate(_piece(p, 5))
    ok = (n >= 7) & loc_type.isNotNull() & lat.isNotNull() & lon.isNotNull()
    reason = (
        F.when(n < 7, F.lit("fewer than seven pieces"))
        .when(loc_type.isNull(), F.lit("location type is not an integer"))
        .when(lat.isNull() | lon.isNull(), F.lit("coordinate is not a number"))
    )
    return F.struct(
        loc_type.alias("location_type"),
        _piece(p, 1).alias("name"),
        _piece(p, 2).alias("country_code"),
        _piece(p, 3).alias("adm1_code"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        _piece(p, 6).alias("feature_id"),
        ok.alias("_ok"),
        reason.alias("_reason"),
    )


def location_value(parsed: Column) -> Column:
    """The public location struct of a parsed location (bookkeeping dropped)."""
    return F.struct(
        *[
            parsed[f].alias(f)
            for f in (
                "location_type",
                "name",
                "country_code",
                "adm1_code",
                "latitude",
                "longitude",
                "feature_id",
            )
        ]
    )


def parse_count(item: Column) -> Column:
    """``type#num#object[#location...]`` item of the counts field.

    More than four pieces carry a location (pieces 3 onward, parsed as a
    location item); otherwise the location is NULL.
    """
    p = pieces(item, "#")
    n = F.size(p)
    num = number(_piece(p, 1), "bigint")
    loc = parse_location(F.array_join(F.slice(p, 4, F.greatest(n - 3, F.lit(0))), "#"))
    has_loc = n > 4
    ok = (n >= 3) & num.isNotNull() & (~has_loc | loc["_ok"])
    reason = (
        F.when(n < 3, F.lit("fewer than three pieces"))
        .when(num.isNull(), F.lit("count is not an integer"))
        .when(has_loc & ~loc["_ok"], F.concat(F.lit("location: "), loc["_reason"]))
    )
    location = F.when(has_loc, location_value(loc)).otherwise(F.lit(None).cast(LOCATION_TYPE))
    return F.struct(
        _piece(p, 0).alias("count_type"),
        num.alias("num"),
        _piece(p, 2).alias("object_type"),
        location.alias("location"),
        ok.alias("_ok"),
        reason.alias("_reason"),
    )


def parse_tone(item: Column, sep: str = "#") -> Column:
    """Tone tuple: five required scores and two optional ones, as floats."""
    p = pieces(item, sep)
    n = F.size(p)
    values = [number(_piece(p, i), "float") for i in range(7)]
    bad = F.lit(False)
    for i, v in enumerate(values):
        bad = bad | ((n > i) & v.isNull())
    ok = (n >= 5) & ~bad
    reason = F.when(n < 5, F.lit("fewer than five pieces")).when(
        bad, F.lit("score is not a number")
    )
    return F.struct(
        *[v.alias(name) for v, name in zip(values, TONE_NAMES)],
        ok.alias("_ok"),
        reason.alias("_reason"),
    )


def tone_value(parsed: Column) -> Column:
    return F.struct(*[parsed[name].alias(name) for name in TONE_NAMES])


def last_segment(item: Column) -> Column:
    """Last ``|``-separated segment, trailing empty segments dropped.

    NULL for an item made only of ``|``.
    """
    stripped = F.regexp_replace(item, "\\|+\\z", "")
    return F.when(stripped != "", F.substring_index(stripped, "|", -1))


def parse_epoch_time(text: Column) -> Column:
    """A ``YYYYMMDDHHMMSS`` UTC timestamp, NULL when it does not parse."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike("\\A[0-9]{14}\\z"),
        F.try_make_timestamp(
            part(1, 4),
            part(5, 2),
            part(7, 2),
            part(9, 2),
            part(11, 2),
            part(13, 2).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )
