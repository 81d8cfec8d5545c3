"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["operators", "wells", "production_history", "native_uploads", "export_files",
          "export_records", "questions", "analysis_runs"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def assert_same_rows(spark_df, other: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same rows in any order; floats compared with a tolerance."""
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in row) for row in other[cols].itertuples(index=False)]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x!r} != {y!r} in {a} / {b}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                        f"{c}: {x!r} != {y!r} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} / {b}"
