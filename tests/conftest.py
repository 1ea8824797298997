"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from streamfold.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; it has no default.
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="streamfold-test-")
    session = build_session("local[4]", "streamfold-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def canon(value):
    """A comparable, hashable form of one cell from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(value.timestamp() * 1_000_000)))
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return ("nan",)
        return ("f", round(f, 9))
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(sql: str, tables_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(canon(v) for v in row) for row in result.fetchall()]


def assert_same_rows(df, sql, tables_dir, tables, ordered=False):
    cols, expected = duck_rows(sql, tables_dir, tables)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if not ordered:
        key = lambda r: repr(r)
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def plan_sources(df):
    """What a frame is computed from: the kind and the columns of every leaf of its plan."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [(leaf.nodeName(), {leaf.output().apply(i).name() for i in range(leaf.output().size())})
            for leaf in map(leaves.apply, range(leaves.size()))]
