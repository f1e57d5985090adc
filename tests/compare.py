"""Comparison helpers: DuckDB views over the tables and order-free row comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from casaml.sources.tables import HOUSE_TABLES, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in HOUSE_TABLES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same_rows(df, con, sql, digits=6, rel=1e-9):
    """Compare a Spark result with a DuckDB query row for row (order-free, doubles rounded)."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
