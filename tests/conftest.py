"""Shared fixtures: one local Spark session, DuckDB views over the same
Parquet tables, and the test-data folder from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from clientele.session import build_session

RAW = ("purchase_orders", "customer_accounts", "geolocation", "order_items", "products",
       "category_translation", "order_reviews", "order_payments", "sellers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clientele-test-")
    session = build_session(
        "local[8]", "clientele-tests", shuffle_partitions=8,
        **{"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
           "spark.clientele.warehouse": os.path.join(scratch, "warehouse"),
           "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)
