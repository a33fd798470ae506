"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = (
    "wide_samples", "metric_messages", "cpu_landed", "mem_landed", "net_landed", "disk_landed", "incidents",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else x) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=lambda r: tuple(map(str, r)))


def assert_same(spark_rows, sql_rows, tol=1e-6):
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    bad = []
    for a, b in zip(spark_rows, sql_rows):
        if len(a) != len(b):
            bad.append((a, b))
            continue
        for x, y in zip(a, b):
            if x == "NaN" and y == "NaN":
                continue
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    bad.append((a, b))
                    break
            elif x != y:
                bad.append((a, b))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
