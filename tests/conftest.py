"""Shared fixtures: a local Spark session, the test data folders and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["traffic_log", "web_requests", "scan_targets", "predict_requests", "request_signals"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("trafficscope-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="trafficscope-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value):
    """Comparable form of a cell: floats rounded to 9 places, aware times made naive UTC."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if getattr(value, "tzinfo", None) is not None and value.utcoffset() is not None:
        return (value - value.utcoffset()).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def same_rows(spark_rows, other_rows) -> bool:
    a = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(normalise(v) for v in r) for r in other_rows), key=repr)
    return a == b
