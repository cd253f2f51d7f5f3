"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED = ("quote_docs", "split_events", "fetch_log", "listings", "exchanges")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[list, list]:
    a, b = Counter(spark_rows), Counter(duck_rows)
    return sorted((a - b).elements(), key=repr), sorted((b - a).elements(), key=repr)
