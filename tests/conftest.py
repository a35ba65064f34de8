"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hospark.session import build_session
from hospark.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hospark-test-")
    s = build_session("local[8]", app="hospark-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    s.conf.set("hospark.output.dir", f"{scratch}/output")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)
