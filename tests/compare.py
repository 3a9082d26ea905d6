"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("th_messages", "co2_messages", "soil_messages", "sensor_zones")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def mismatches(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, as readable lines (empty if equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a!r} != sql {b!r}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
