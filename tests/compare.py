"""Helpers that compare Spark results with DuckDB reference SQL as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "stock_levels", "po_lines", "po_deliveries", "stock_lots", "export_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str], digits: int = 9) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"
