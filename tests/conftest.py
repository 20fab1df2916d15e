"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A folder of test tables under the data root; the test is skipped when the data
    root does not hold it (the odd-row tables may be kept elsewhere)."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root()}")
    return path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="abodeflow-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("abodeflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return table_folder("odd")


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')"
            )
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
