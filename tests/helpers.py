"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "gkg_feed",
    "gkg_archives",
    "entities",
    "relations",
    "sample_relations",
    "community_labels",
    "watchlist",
    "article_texts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(seq) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in seq)


def sql_rows(folder: str, sql: str) -> Counter:
    return rows(duck(folder).execute(sql).fetchall())


def assert_same(spark_df, expected: Counter, label: str = "") -> None:
    got = rows(spark_df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{label}: {len(missing)} missing, e.g. {list(missing)[:3]}; {len(extra)} extra, e.g. {list(extra)[:3]}"
    )
