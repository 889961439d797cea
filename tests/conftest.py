"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cadenza-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def assert_frames_match(spark_rows, duck_rows, columns, tol=1e-6):
    """Compare two row sets ignoring order, floats within a relative tolerance."""
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in range(len(columns))) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x == y, (c, ra, rb)
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (c, ra, rb)
            elif isinstance(x, tuple):
                assert len(x) == len(y), (c, ra, rb)
                for xi, yi in zip(x, y):
                    if isinstance(xi, float) or isinstance(yi, float):
                        assert abs(xi - yi) <= tol * max(1.0, abs(yi)), (c, ra, rb)
                    else:
                        assert xi == yi, (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)


def duck_query(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall()
