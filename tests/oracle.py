"""Comparing a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "shop_orders", "order_items", "shoppers", "products", "order_reviews", "event_store",
    "topic_messages", "served_events", "served_items", "order_payments", "earlier_orders",
)


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def normalise(value):
    """A hashable, comparable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    normal = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(normal, key=lambda r: repr(r))


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame and SQL, ignoring row order."""
    s_rows = spark_df.collect()
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_result(folder, sql)
    if list(s_cols) != list(d_cols):
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows vs sql {len(b)}; spark-only {only_a}; sql-only {only_b}"
