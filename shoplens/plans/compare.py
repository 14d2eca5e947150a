"""Multiset comparison of a Spark result with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def duckdb_rows(sql: str, data_dir: str, tables=("ga_events", "ga_users", "item_catalog")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def differences(spark_df, sql: str, data_dir: str, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Empty when the Spark rows equal the SQL rows as multisets (floats within `tol`)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols = spark_df.columns
    problems = []
    if list(got_cols) != cols:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
