"""Comparison of Spark results with DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("pv_quarters", "weather_hourly", "sun_hourly", "sites", "condition_codes", "spot_prices", "events")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _as_rows(df: pd.DataFrame, columns):
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same row multiset, floats compared with a relative tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a = sorted(_as_rows(got, cols), key=_key)
    b = sorted(_as_rows(expected, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
