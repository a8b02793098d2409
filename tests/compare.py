"""Row-set comparison of a Spark result with a DuckDB result, and DuckDB over a table folder."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
    return out


def sort_all(df: pd.DataFrame) -> pd.DataFrame:
    df = _normalise(df)
    keys = [c for c in df.columns]
    rounded = df.copy()
    for c in keys:
        if pd.api.types.is_float_dtype(rounded[c]):
            rounded[c] = rounded[c].round(6)
    order = rounded.sort_values(keys, na_position="last", kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-7,
                     columns: list[str] | None = None) -> None:
    """Equal as multisets of rows; floats to within a tolerance, NULL equal to NULL and NaN."""
    cols = columns or list(want.columns)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sort_all(got[cols])
    w = sort_all(want[cols])
    for c in cols:
        gc, wc = g[c], w[c]
        if pd.api.types.is_numeric_dtype(wc) and not pd.api.types.is_bool_dtype(wc):
            ga = pd.to_numeric(gc, errors="coerce").to_numpy(dtype=float)
            wa = pd.to_numeric(wc, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(ga, wa, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: first differences {list(zip(ga[~ok][:5], wa[~ok][:5]))}"
        else:
            gl = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in gc]
            wl = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in wc]
            bad = [(a, b) for a, b in zip(gl, wl) if a != b]
            assert not bad, f"{c}: first differences {bad[:5]}"


TABLES = ["archive_sources", "legacy_sources", "topic_messages", "lookup_requests"]


def duck_for(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
