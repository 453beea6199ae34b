"""Comparing query results as multisets, with a tolerance for floats."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        # pandas shows a NULL of an integer column as NaN, so NaN and NULL compare equal.
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, (list, np.ndarray)):
        return str(list(v))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (2, str(v)) for v in row)


def difference(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows in any order, else what differs."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)), key=_sort_key)
    for a, b in zip(g, w):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=1e-12):
                    if not (x is None and y is None):
                        return f"{col}: {x!r} != {y!r} in {a} vs {b}"
            elif x != y:
                return f"{col}: {x!r} != {y!r} in {a} vs {b}"
    return None


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a data folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con
