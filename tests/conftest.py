"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

Test tables come from the folder named by the TEST_DATA_DIR environment variable, which
holds the scale folders ``sf0.001``, ``sf0.01``, ``sf0.1`` and the small ``odd`` copy with
nulls and repeated rows.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "incidents_2010s",
    "incidents_2020s",
    "incident_csv_lines",
    "zip_income",
    "reverse_geocodes",
    "police_stations",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df: DataFrame, expected: list[tuple], places: int = 6) -> None:
    """Order-insensitive equality of a Spark frame and expected tuples, floats rounded."""
    got = sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
