"""Multiset comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["country", "series", "indicators", "posted_observations", "lookup_requests",
          "correlation_result", "regression_result"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            key.append((2, float(v)))
        else:
            key.append((3, str(v)))
    return key


def _same(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got_cols, got_rows, exp_cols, exp_rows, rel=1e-7, abs_=1e-9, ordered=False):
    assert list(got_cols) == list(exp_cols), (got_cols, exp_cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    g = [tuple(_norm(v) for v in r) for r in got_rows]
    e = [tuple(_norm(v) for v in r) for r in exp_rows]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_same(x, y, rel, abs_) for x, y in zip(a, b)), (i, a, b)
