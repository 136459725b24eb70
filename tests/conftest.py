"""Shared fixtures: one local Spark session, dataset folders and a DuckDB runner."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tessera-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pd.notna(pdf[list(columns)]), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got, got.columns)
    b = rows_of(expected, expected.columns)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
