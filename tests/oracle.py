"""Row-for-row comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("page_views", "page_lookup", "fact_csv_lines", "rf_requests", "events", "part", "documents", "benchmark",
          "orders", "lineitem")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, normalized(cur.fetchall())


def assert_same(df, data_dir: str, sql: str, check_names: bool = True):
    """Assert that a Spark DataFrame equals a DuckDB statement as a multiset."""
    names, expected = sql_rows(data_dir, sql)
    got = normalized([tuple(r) for r in df.collect()])
    if check_names:
        assert df.columns == names, (df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diffs = [(g, e) for g, e in zip(got, expected) if g != e][:5]
        raise AssertionError(f"rows differ, first: {diffs}")
