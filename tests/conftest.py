"""Shared fixtures: one local session and the folders of stored test tables."""

from __future__ import annotations

import glob
import math
import os
import datetime
from collections import Counter

import duckdb
import pytest

from filmrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="filmrank-tests",
                            **{"spark.ui.showConsoleProgress": "false"})
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalize(value):
    """Comparable form of a result value: doubles to 6 places, UTC-naive times."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(repr(tuple(normalize(v) for v in r)) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(repr(tuple(normalize(v) for v in r)) for r in con.sql(sql).fetchall())
