"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from merchrank.session import build_session
from merchrank.sources.schemas import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="merchrank-tests-")
    session = build_session(
        "local[4]", "merchrank-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="merchrank-run-")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``base`` as a view."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    """Spark result equals the SQL result as a bag of rows (floats close)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel_sql = con.execute(sql)
    sql_cols = [d[0] for d in rel_sql.description]
    want = rel_sql.fetchall()
    assert sql_cols == cols, (sql_cols, cols)
    assert len(got) == len(want), (len(got), len(want))
    def order(r):
        return _key(tuple(_norm(x) for x in r))

    got_s = sorted(got, key=order)
    want_s = sorted(want, key=order)
    for g, w in zip(got_s, want_s):
        for a, b in zip(g, w):
            if hasattr(b, "tolist"):
                b = b.tolist()
            if isinstance(a, float) and isinstance(b, float):
                if math.isnan(a) and math.isnan(b):
                    continue
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            elif isinstance(a, list) or isinstance(b, (list, tuple)):
                assert list(a) == list(b), (g, w)
            else:
                assert a == b, (g, w)
