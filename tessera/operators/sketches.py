"""Heavy hitters from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Values whose count may reach ``support * N``, with estimates ``n_est``; nulls don't count.

    Output: every value with exact count >= ``support * N``; possibly values
    with count >= ``(support - error) * N``; no others.  ``n_est`` is within
    ``error * N`` of the exact count and never below it.  Requires ``error <=
    support / 2``.
    """
    if not 0 < error <= support / 2:
        raise ValueError("error must be positive and at most half the support")
    most = math.ceil(1 / (support - error))
    tracked = max(most, math.ceil(8 / error))
    values = df.where(F.col(col).isNotNull())
    top = values.agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count("*").alias("total"))
    found = top.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= support * F.col("total"))
    return found.select(F.col("t.item").alias(col), F.col("t.count").alias("n_est"))
