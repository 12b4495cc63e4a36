"""Shared fixtures: one local Spark session, the test-data folders and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ["bookings", "listings", "reviews", "destinations"]


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lodgepole-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6f}" if isinstance(x, float) else str(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_plain(v) for v in r) for r in df.select(*cols).collect()]


def assert_rows_equal(got_cols, got, want_cols, want, ordered: bool = False) -> None:
    assert got_cols == want_cols
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str, ordered: bool = False, drop=()) -> None:
    """The Spark result equals the DuckDB reference SQL over the same source tables."""
    cols, got = rows_of(df, drop)
    res = duck(source_dir).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_plain(v) for v in r) for r in res.fetchall()]
    assert_rows_equal(cols, got, want_cols, want, ordered)


def assert_frames_equal(a: DataFrame, b: DataFrame, drop=(), ordered: bool = False) -> None:
    ca, ra = rows_of(a, drop)
    cb, rb = rows_of(b, drop)
    assert_rows_equal(ca, ra, cb, rb, ordered)
