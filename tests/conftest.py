"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("txn_history", "upload_rows", "upload_files", "bin_breaks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="creditlens-test-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]")
               .appName("creditlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows; doubles compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", key=lambda s: s.map(repr) if s.dtype == object else s)
    e = e.sort_values(keys, na_position="first", key=lambda s: s.map(repr) if s.dtype == object else s)
    for (_, ra), (_, re_) in zip(a.iterrows(), e.iterrows()):
        for c in keys:
            va, ve = ra[c], re_[c]
            if isinstance(va, float) or isinstance(ve, float):
                if pd.isna(va) and pd.isna(ve):
                    continue
                assert not (pd.isna(va) or pd.isna(ve)), (c, va, ve, dict(ra))
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (c, va, ve, dict(ra))
            else:
                if pd.isna(va) if not isinstance(va, tuple) else False:
                    assert pd.isna(ve), (c, va, ve, dict(ra))
                else:
                    assert va == ve, (c, va, ve, dict(ra))


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    actual = df.toPandas()
    expected = duck_for(data_dir).sql(sql).df()
    assert_frames_match(actual, expected[list(actual.columns)], rel)
