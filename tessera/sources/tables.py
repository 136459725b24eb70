"""Parquet table access by name.

A dataset is a folder holding one ``<name>.parquet`` per table.  Reading goes
through ``spark.read.parquet`` so projections and filters of the callers reach
the scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Every row and column of table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism if it has fewer partitions.

    For CPU-heavy per-row work (parsing lines, scanning HTML) on inputs stored
    in few files or row groups.  Large inputs already scan in many partitions
    and are returned unchanged, so no shuffle is added there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
