"""Shared fixtures: one local Spark session and an embedded SQL engine.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import collections
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from noteledger.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("noteledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="noteledger-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sql_engines():
    """DuckDB connections with the source tables registered as views, per folder."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            for name in SCHEMAS:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
            cache[folder] = con
        return cache[folder]

    return get


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def row_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(actual_rows, expected_rows):
    a, b = row_bag(actual_rows), row_bag(expected_rows)
    assert a == b, (
        f"{sum(a.values())} rows vs {sum(b.values())} expected; "
        f"only in result: {list((a - b).items())[:3]}; only expected: {list((b - a).items())[:3]}"
    )
