"""Compare a Spark job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train_sessions", "test_sessions", "item_catalog", "word_vectors", "session_risk"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), places) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dict):  # a struct, which Spark gives as a row
        v = tuple(v.values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, places: int = 6) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, list | tuple | np.ndarray) and pd.isna(x)) else x, places) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, folder: str, places: int = 6) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, places), rows(want, places)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
