"""Shared fixtures: one local Spark session and DuckDB connections over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from retail_marts.schemas import RAW_TABLES
from retail_marts.session import RECOMMENDED_CONF

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="retail-marts-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    builder = (SparkSession.builder.master("local[4]").appName("retail_marts_tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``location`` registered as views under their names."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, float_tol: float = 1e-9) -> None:
    """Compare a Spark result with DuckDB rows as bags (floats with a relative tolerance)."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
