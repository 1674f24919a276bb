"""Shared fixtures: a local Spark session, table folders and a DuckDB reference over the same tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_DIR, name)


SMALL = [tables("sf0.001"), tables("odd")]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rillet-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    if folder not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: isinstance(v, datetime.date)).any():
            df[c] = pd.to_datetime(df[c], utc=True)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(4)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: v.decode() if isinstance(v, (bytes, bytearray)) else v)
    df = df.astype(object).where(df.notna(), None)
    df = df.map(lambda v: None if isinstance(v, float) and np.isnan(v) else v)
    def order_key(column: pd.Series) -> pd.Series:
        return column.map(lambda v: (v is None, str(v)))

    return df.sort_values(list(df.columns), key=order_key).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Equal as multisets of rows, column names and order included."""
    assert list(got.columns) == list(want.columns)
    a, b = normalise(got), normalise(want)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    assert_same_rows(df.toPandas(), duck(folder).execute(sql).df())
