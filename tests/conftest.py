"""Shared fixtures: one local Spark session, the stored tables and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from microsurvey.session import OUTPUT_CONF, ensure_checkpoint_dir

TABLES = ("acs_persons", "var_dictionary", "area_boundaries", "deliveries", "housing_replicates", "person_replicates")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("microsurvey-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    session.conf.set(OUTPUT_CONF, tempfile.mkdtemp(prefix="microsurvey-test-out-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the stored tables of ``data_dir``, registered under their names."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    """Rows as plain Python tuples, nulls as None, sorted."""
    rows = [tuple(_plain(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 0.0) -> None:
    """Same columns in order, same multiset of rows; doubles within ``rel`` (0 = exact)."""
    assert list(got.columns) == list(expected.columns)
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and rel:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=rel), (a, b)
            else:
                assert x == y, (a, b)
