"""Helpers that run a reference SQL file in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["order_events", "event_lines", "stored_delivery_stats"]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return normalised_rows(tuple(r) for r in df.collect())
