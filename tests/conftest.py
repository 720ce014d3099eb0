"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from pitchyard.session import checkpoint_root

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["match_envelopes", "team_envelopes", "area_payloads", "api_responses", "feed_config"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pitchyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    try:
        checkpoint_root(session)
    except RuntimeError:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchyard-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return table_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in duck(folder).execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
