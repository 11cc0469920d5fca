"""Shared fixtures: one Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from levelcast.session import build_session, work_dir

TABLES = ["score_requests", "request_edits", "market_trades", "indicator_ticks",
          "upload_lines", "bundle_models", "bundle_features", "bundle_vocab",
          "bundle_scaler", "bundle_trees"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="levelcast-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "6g",
                             "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    s.sparkContext.setLogLevel("ERROR")
    work_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def assert_rows_match(df, con, sql: str, key: list[str], tol: float = 1e-9) -> int:
    """The DataFrame equals the SQL result: same columns, same rows by key."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    idx = [df.columns.index(k) for k in key]
    sort_key = lambda r: tuple((v is None, str(v)) for v in (r[i] for i in idx))
    expected.sort(key=sort_key)
    got.sort(key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    keys = [tuple(r[i] for i in idx) for r in got]
    assert len(set(keys)) == len(keys), "key is not unique"
    for g, e in zip(got, expected):
        assert all(_close(x, y, tol) for x, y in zip(g, e)), (g, e)
    return len(got)
