"""Compare a Spark result with cross-check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck_connection(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, ordered: bool = False,
                     ignore: tuple[str, ...] = ()) -> None:
    """Same column names and the same multiset of rows (or sequence, if ordered)."""
    got = spark_df.toPandas()
    want = run_sql(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    keep = [c for c in got.columns if c not in ignore]
    g, w = _rows(got[keep]), _rows(want[keep])
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n sql   {b}"
