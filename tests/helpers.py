"""Comparison helpers shared by the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["line_feed", "legs", "route_rules", "route_patterns", "socket_reads", "documents", "events"]


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object and len(df[c].dropna()) and type(df[c].dropna().iloc[0]).__name__ == "date":
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).df()


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows (column order taken from ``got``)."""
    got = normalize(got)
    expected = normalize(expected)[list(got.columns)]
    cols = list(got.columns)

    def sort(df):
        keys = pd.DataFrame({c: df[c].map(repr) for c in cols})
        order = keys.sort_values(cols, kind="stable").index
        return df.loc[order].reset_index(drop=True)

    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    pd.testing.assert_frame_equal(sort(got)[cols], sort(expected)[cols], check_dtype=False)
