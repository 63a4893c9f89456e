"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pitch_feed", "teams", "games", "pitchers", "feed_files")


def duckdb_frame(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    # pandas cannot tell a missing double from NaN, so both read as missing here.
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if v != 0 else "0"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _prepare(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in cols:
        v = df[c].reset_index(drop=True)
        if isinstance(v.dtype, pd.DatetimeTZDtype):
            v = v.dt.tz_convert("UTC").dt.tz_localize(None)
        if v.dtype == object:
            v = v.map(_norm)
            if v.map(lambda e: e is None or isinstance(e, (int, float, bool))).all():
                v = v.map(lambda e: np.nan if e is None else float(e)).astype("float64")
            else:
                v = v.map(lambda e: None if e is None else (str(e) if not isinstance(e, str) else e))
        elif v.dtype == bool or str(v.dtype) == "boolean":
            v = v.astype("float64")
        elif str(v.dtype).startswith(("int", "Int", "uint", "float", "Float")):
            v = v.astype("float64")
        elif str(v.dtype).startswith("datetime64"):
            t = v.astype("datetime64[us]")
            if (t.dropna().dt.normalize() == t.dropna()).all() and t.notna().any():
                v = t.dt.strftime("%Y-%m-%d").where(t.notna(), None).astype(object)
            else:
                v = t.astype("int64").astype("float64").where(t.notna())
        out[c] = v
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Rows of ``spark_df`` equal ``expected`` as multisets, floats within tolerance."""
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs expected {len(expected)}"
    a, b = _prepare(got, cols), _prepare(expected, cols)
    for c in cols:
        if a[c].dtype != b[c].dtype:
            a[c] = a[c].map(lambda e: None if e is None or (isinstance(e, float) and math.isnan(e)) else str(e))
            b[c] = b[c].map(lambda e: None if e is None or (isinstance(e, float) and math.isnan(e)) else str(e))
    text = [c for c in cols if a[c].dtype == object]
    nums = [c for c in cols if c not in text]
    order = text + nums
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = np.zeros(len(a), dtype=bool)
    for c in text:
        x, y = a[c], b[c]
        bad |= ~((x == y) | (x.isna() & y.isna())).to_numpy()
    for c in nums:
        x, y = a[c].to_numpy(dtype="float64"), b[c].to_numpy(dtype="float64")
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rel, atol=abs_tol)
        bad |= ~(both_nan | close)
    if bad.any():
        k = int(np.argmax(bad))
        raise AssertionError(f"{int(bad.sum())} rows differ; first: {a.iloc[k].to_dict()} != {b.iloc[k].to_dict()}")
