"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB check."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from marquee.session import build_session

FILM_TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "name_basics",
    "tsv_lines",
    "rating_feed",
    "page_store",
    "page_lookups",
)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="marquee-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "marquee.store.root": f"{scratch}/store",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def normalize(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, float):
        # Nudge exact halves so two sums that differ only in the last bits round alike.
        return round(value + abs(value) * 1e-11 + 1e-13, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def rows_of_duckdb(sql: str, folder: str, tables=FILM_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, folder: str):
    got = rows_of_spark(df)
    want = rows_of_duckdb(sql, folder)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
