"""Comparing DataFrames with DuckDB statements over the same input tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["sensor_raw", "power_raw", "facility_raw", "dim_datacenter", "dim_facility", "dim_rack", "dim_sensor", "landing_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v + 1e-9, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds the same rows (as a multiset, or in order) as the DuckDB statement."""
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in duck(data_dir).execute(sql).description]
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
