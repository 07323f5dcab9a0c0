"""Shared fixtures: one local Spark session, the test data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import math
import os
import tempfile
from collections import Counter

import pytest

from tierflow.session import build_session


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("tierflow-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tierflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def canonical(value):
    """A comparable form of one result value (floats to 9 significant digits, bytes hashed)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return hashlib.sha1(bytes(value)).hexdigest()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((canonical(k), canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in r) for r in rows)


def duck_rows(sql: str, folder: str, tables=None):
    """Run DuckDB SQL over the parquet tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, folder: str):
    """The Spark DataFrame and the DuckDB statement give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols
    got = rows_of(df.collect())
    want = rows_of(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} unexpected, {sum((want - got).values())} missing\n"
                             f"unexpected: {extra}\nmissing: {missing}")
