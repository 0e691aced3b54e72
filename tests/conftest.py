"""Shared fixtures: one local Spark session, DuckDB views over the same feeds."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from plateflow.session import build_session
from plateflow.sources.tables import SCHEMAS, table_path

FEEDS = list(SCHEMAS)


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plateflow-tests-")
    session = build_session(
        "local[8]", "plateflow-tests", shuffle_partitions=8,
        extra={"plateflow.staging.dir": os.path.join(scratch, "staging"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]
    return get
