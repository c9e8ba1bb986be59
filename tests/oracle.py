"""Compare a Spark job with its equivalent SQL run by DuckDB over the same tables."""

import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        s = str(v)
        return s[:10] if s[10:].strip() in ("", "00:00:00") else s
    return v


def _sort_key(t):
    def k(x):
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        return (x is None, str(x))
    return tuple(k(x) for x in t)


def rows_of(df: pd.DataFrame, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, columns=None):
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    columns = columns or list(got.columns)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, columns), rows_of(want, columns)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, diffs[:5]
