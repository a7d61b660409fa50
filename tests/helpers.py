"""Comparison helpers for tests: DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_data", "trip_data_new", "station_info", "user_documents", "trip_members", "members")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (4, str(bool(v)))
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return (0, "") if math.isnan(f) else (1, round(f, 6))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime.combine(v, dt.time())
    if hasattr(v, "isoformat"):
        return (3, v.isoformat()[:19])
    return (4, str(v))


def bag(df: pd.DataFrame) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted(tuple(_norm(x) for x in rec) for rec in df.itertuples(index=False))


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    assert list(got.columns) == list(exp.columns)
    a, b = bag(got), bag(exp)
    assert len(a) == len(b)
    assert a == b
