"""Shared fixtures: one local Spark session, DuckDB views over the test
tables, and a tolerant comparison of two result sets."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from areastats.session import build_session

TABLE_NAMES = ("acs_estimates", "acs_dictionary", "geo_areas", "tract_life_raw",
               "county_health_raw", "national_health_raw", "alice_households", "price_index")


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "areastats-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="areastats-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_tiny() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return data_root("odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, duck_rows, columns, key, tol=1e-9):
    """Compare a Spark result with DuckDB rows on ``key``, values within ``tol``."""
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    idx = [columns.index(k) for k in key]
    gk = {tuple(r[i] for i in idx): r for r in got}
    wk = {tuple(r[i] for i in idx): r for r in want}
    assert len(gk) == len(got), "duplicate keys in Spark result"
    assert len(wk) == len(want), "duplicate keys in SQL result"
    missing = set(wk) - set(gk)
    extra = set(gk) - set(wk)
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {sorted(missing, key=str)[:3]}; "
        f"extra {len(extra)} e.g. {sorted(extra, key=str)[:3]}")
    bad = []
    for k, w in wk.items():
        g = gk[k]
        for c, (x, y) in enumerate(zip(g, w)):
            if not _close(x, y, tol):
                bad.append((k, columns[c], x, y))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
