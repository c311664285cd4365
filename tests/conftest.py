"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # the folder that holds sf0.001, sf0.01 and sf0.1 comes from the environment only
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="chartframe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("chartframe-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", work)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def norm(v):
    """Comparable form of a value: floats by repr, NaN as text, rows and arrays as tuples."""
    if isinstance(v, float):
        return "nan" if v != v else repr(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return repr(v)


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    """Compare a DataFrame with a DuckDB query as multisets of rows, columns by name."""
    got = df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    a = sorted(norm(tuple(r)) for r in got)
    b = sorted(norm(tuple(r)) for r in want)
    if names != df.columns:
        return False, f"columns {df.columns} != {names}"
    if a != b:
        sa, sb = set(a), set(b)
        return False, f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:3]}; only sql {list(sb - sa)[:3]}"
    return True, ""
