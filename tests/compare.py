"""Compare a Spark DataFrame with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_auction", "raw_bid", "auction", "bid", "later_raw_auction", "later_raw_bid"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits) + 0.0
        return r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6,
                     rel: float = 1e-9) -> None:
    """Both results hold the same rows, counting repeats; doubles match to
    ``digits`` places or relative ``rel``."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = sorted(rows_of(got, cols, digits), key=_key)
    w = sorted(rows_of(want, cols, digits), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (c, a, b)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert _close_seq(x, y, rel, digits), (c, a, b)
            else:
                assert x == y or (x is not None and y is not None and float(x) == float(y)), (c, a, b)


def _close_seq(x, y, rel, digits) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, tuple) and isinstance(v, tuple):
            if not _close_seq(u, v, rel, digits):
                return False
        elif isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -digits):
                return False
        elif u != v:
            return False
    return True
