"""Shared fixtures: one local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from skylag.session import build_session

TABLES = ["raw_flights", "snapshots", "outcomes", "predict_requests", "airports",
          "carrier_profiles", "vocabulary"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.sql.adaptive.enabled": "true"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skylag-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest scale of the stored test tables."""
    return os.path.join(data_root, "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_small(small):
    return duck_for(small)


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> bool:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if ordered:
        return a == b
    return sorted(a, key=_sort_key) == sorted(b, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)
