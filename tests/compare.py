"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

DATA_TABLES = ("provider_service_raw", "provider_service_legacy", "landing_files",
               "prior_providers", "prior_benchmarks", "load_metadata", "warehouse_catalog",
               "audit_narratives")


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DATA_TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.12g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    """Rows only in one side, as (spark_only, duck_only), each capped for display."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
