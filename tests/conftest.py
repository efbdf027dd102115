"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference runner."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["image_files", "photo_files", "manifest_lines", "keypoints", "keypoint_lines", "vector_lines", "centroids", "search_requests", "embeddings"]


def data_dir(scale: str) -> str:
    """The folder of tables at one scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pixelwords-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pixelwords-test-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def assert_same_rows(spark_df, sql: str, folder: str, key: list[str], digits: int = 6):
    """The Spark result equals the reference SQL result, row for row by key, up to rounding."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i], digits) for i in idx) for r in want_rows]
    kidx = [cols.index(k) for k in key]
    g = {tuple(r[i] for i in kidx): r for r in got}
    w = {tuple(r[i] for i in kidx): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), f"keys differ: only spark {sorted(set(g) - set(w))[:5]}, only sql {sorted(set(w) - set(g))[:5]}"
    bad = [(g[k], w[k]) for k in g if g[k] != w[k]]
    assert not bad, f"{len(bad)} rows differ, e.g. {str(bad[:2])[:1500]}"
