"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tick_trades", "tick_quotes", "archive_members")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tick tables as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]") if "date" not in c else pd.to_datetime(s).dt.date
    return out


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-9,
            abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys`` (empty list when equal)."""
    a, b = _norm(spark_pdf), _norm(ref_pdf)
    problems = []
    if sorted(a.columns) != sorted(b.columns):
        return [f"columns differ: {sorted(a.columns)} vs {sorted(b.columns)}"]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for k in keys:
        if "date" in k:
            a[k] = pd.to_datetime(a[k]).dt.date
            b[k] = pd.to_datetime(b[k]).dt.date
    a = a.astype({k: object for k in keys})
    b = b.astype({k: object for k in keys})
    if a.duplicated(keys).any():
        problems.append("duplicate keys in result")
    m = a.merge(b, on=keys, how="outer", suffixes=("_s", "_r"), indicator=True)
    only = m[m["_merge"] != "both"]
    if len(only):
        problems.append(f"{len(only)} unmatched keys, e.g. {only[keys + ['_merge']].head(3).to_dict('records')}")
    both = m[m["_merge"] == "both"]
    for c in a.columns:
        if c in keys:
            continue
        x, y = both[f"{c}_s"], both[f"{c}_r"]
        xn, yn = x.isna(), y.isna()
        bad = xn != yn
        num = pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y)
        if num:
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | (np.isnan(xv) & np.isnan(yv))
            bad = bad | (~xn & ~yn & ~close)
        else:
            bad = bad | (~xn & ~yn & (x.astype(str) != y.astype(str)))
        if bad.any():
            ex = both.loc[bad, keys + [f"{c}_s", f"{c}_r"]].head(3).to_dict("records")
            problems.append(f"{int(bad.sum())} values of {c} differ, e.g. {ex}")
    return problems


def finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))
