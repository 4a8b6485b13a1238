"""Comparison of Spark results with DuckDB results and small builders of event rows."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import Row

TABLES = ("match_events", "matches", "competitions", "scouting_targets")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    """One Python form per value: structs as tuples, timestamps as naive UTC."""
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (x is None, "nan" if math.isnan(x) else f"{x:.6f}")
        return (x is None, repr(x))

    return tuple(k(x) for x in row)


def assert_same_rows(got, want, tol: float = 1e-6) -> None:
    """Equal multisets of rows; floats within a relative tolerance."""
    a = sorted((tuple(canon(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(canon(x) for x in r) for r in want), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)


def assert_matches_sql(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), res.fetchall())
