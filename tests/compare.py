"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0) if mag >= 6 else digits)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_rel, digits: int = 6, columns: list[str] | None = None) -> None:
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    cols = columns or list(left.columns)
    assert list(right.columns)[: len(cols)] == cols or set(cols) <= set(right.columns), (
        f"columns differ: {list(left.columns)} vs {list(right.columns)}")
    left, right = left[cols], right[cols]
    lr, rr = rows_of(left, digits), rows_of(right, digits)
    assert len(lr) == len(rr), f"row counts differ: spark {len(lr)} vs duckdb {len(rr)}"
    for a, b in zip(lr, rr):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
