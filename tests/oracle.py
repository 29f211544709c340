"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in os.listdir(data_dir):
        if fname.endswith(".parquet"):
            name = fname[:-8]
            path = os.path.join(data_dir, fname)
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "num", round(v, 6)) for v in row)


def assert_same(spark_rows: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                abs_tol: float = 1e-6) -> None:
    cols = list(spark_rows.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    left = sorted(_rows(spark_rows, cols), key=_sort_key)
    right = sorted(_rows(expected, cols), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for col, x, y in zip(cols, a, b):
            if x is None or y is None:
                assert x is None and y is None, (col, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, a, b)
            else:
                if hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                assert x == y, (col, a, b)
