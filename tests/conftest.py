"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the samples (``sf0.001``, ``sf0.01``, ``sf0.1`` and the
``odd`` copy with NULLs, repeats and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from tillroll import build_session, load_star
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Star

TABLES = tuple(SCHEMAS)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, app_name="tillroll-tests",
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(spark) -> Star:
    return load_star(spark, sample("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> Star:
    return load_star(spark, sample("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark) -> Star:
    return load_star(spark, sample("odd"))


def duck(root: str):
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-6):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert y == pytest.approx(x, rel=rel, abs=abs_), (a, e)
            else:
                assert x == y, (a, e)
