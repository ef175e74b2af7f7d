"""Shared helpers: DuckDB over the feed tables and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("feed_layouts", "feed_deliveries", "feed_lines", "load_history")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def duck_rows(folder: str, sql: str, cols=None):
    names, rows = duck(folder, sql)
    idx = [names.index(c) for c in (cols or names)]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(left: Counter, right: Counter):
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(f"rows differ; only left: {only_l}; only right: {only_r}")
