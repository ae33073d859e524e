"""Comparison helpers for tests: DuckDB views over a data folder, multiset equality."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("report_rows", "landed_files", "name_rules", "proof_registry", "stored_items",
          "stored_summary", "table_specs")


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(got: Counter, want: Counter, limit: int = 5):
    if got == want:
        return
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    raise AssertionError(f"{sum((got - want).values())} unexpected rows, e.g. {extra}; "
                         f"{sum((want - got).values())} missing rows, e.g. {missing}")
