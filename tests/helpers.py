"""Shared fixtures: one local Spark session, DuckDB over the same tables, and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["grade_records", "grade_requests", "course_catalog", "student_factors", "course_factors"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("gradewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gradewise-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_folder():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("t", int(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "toArray"):
        return ("l", tuple(_norm(float(x)) for x in v.toArray()))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def spark_rows(df) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    """The Spark result equals the SQL statement's result as a multiset (floats to 1e-9)."""
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
