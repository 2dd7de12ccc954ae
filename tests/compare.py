"""Helpers: compare a Spark result with reference SQL run by DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import io
import math
from collections import Counter
from contextlib import redirect_stdout

import duckdb

from peerlytics.schema import SCHEMAS


def duckdb_over(folder: str, names=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names or SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    con = duckdb_over(folder)
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, folder: str, sql: str) -> int:
    got = rows_of(df)
    want = sql_rows(folder, sql)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"results differ: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(got.values())


def shuffles(df) -> int:
    """How often the plan of ``df`` deals rows out by a key."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        df.explain()
    return plan.getvalue().count("Exchange hashpartitioning")
