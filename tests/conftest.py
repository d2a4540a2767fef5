"""Shared fixtures: one local Spark session and DuckDB cross-checks over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from panelrisk.session import RECOMMENDED_CONF

TABLES = ["statements", "default_labels", "submissions", "column_roles", "category_codes"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("panelrisk-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    ckpt = tempfile.mkdtemp(prefix="panelrisk-tests-")
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rounded(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_rounded(v) for v in x)
    return x


def _sort_key(row: tuple) -> str:
    return repr(_rounded(row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)


def same_rows(got: list[tuple], expected: list[tuple]) -> list:
    assert len(got) == len(expected), (len(got), len(expected))
    return [(g, e) for g, e in zip(got, expected) if len(g) != len(e) or not all(map(_close, g, e))]


def assert_matches_sql(df, base_dir: str, sql: str):
    names, expected = rows_of_sql(base_dir, sql)
    assert df.columns == names, (df.columns, names)
    mismatches = same_rows(rows_of_spark(df), expected)
    assert not mismatches, mismatches[:5]
