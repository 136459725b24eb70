"""Ranking and top-k per group, written to stay balanced when one group is huge.

Top-1 with a tie-break is a ``min_by`` aggregate, which Spark combines on the
map side, so a group with a third of the rows costs no more than any other.
Ties-kept maxima join a per-group maximum back on ``(group, value)``.
Ranks of dates within a customer are computed on the distinct dates first,
whose number per customer is bounded by the calendar, and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import null_safe_join


def top_one_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row per group: the first row by ``order`` (ascending struct order).

    ``order`` should end with a unique column so the choice is stable.  Use
    negated measures for "largest first".  Returns ``group_cols + keep``.
    """
    row = F.struct(*[F.col(c) for c in keep])
    key = F.struct(*order)
    picked = df.groupBy(*group_cols).agg(F.min_by(row, key).alias("__top"))
    return picked.select(*group_cols, *[F.col(f"__top.{c}").alias(c) for c in keep])


def ties_at_max(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest of their group; all ties kept.

    Null measures never qualify.  Null group values form their own group.
    """
    tops = df.where(F.col(measure).isNotNull()).groupBy(*group_cols).agg(F.max(measure).alias(measure))
    return null_safe_join(df, tops, [*group_cols, measure], "inner")


def dense_rank_of_dates(df: DataFrame, key: str, date_col: str, out_col: str = "rank_num") -> DataFrame:
    """Dense rank of ``date_col`` within ``key``, ascending, nulls last sharing the next number."""
    dates = df.select(key, date_col).distinct()
    w = Window.partitionBy(key).orderBy(F.col(date_col).asc_nulls_last())
    ranked = dates.withColumn(out_col, F.dense_rank().over(w))
    return null_safe_join(df, ranked, [key, date_col], "inner")


def rank_of_dates(df: DataFrame, key: str, date_col: str, out_col: str = "rank") -> DataFrame:
    """Rank with gaps of ``date_col`` within ``key`` (equal dates share; next skips).

    Rows are counted per (key, date); a running sum over those counts gives
    the number of earlier rows, and the rank is that plus one.
    """
    counts = df.groupBy(key, date_col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(key).orderBy(F.col(date_col).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn(out_col, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int")).drop("__n")
    return null_safe_join(df, ranked, [key, date_col], "inner")


def totals_with_labels(rows: DataFrame, keys: Sequence[str], labels: dict[str, str], totals: dict[str, Column]) -> DataFrame:
    """Sums or counts ``totals`` per ``keys``, with the smallest text of each column in ``labels`` (new name: column).

    A text in an aggregate makes Spark sort all rows.  A label hardly differs
    within a key, so rows are first added up per key and label, by hash, and
    the labels are chosen among what is left.
    """
    named = rows.select("*", *[F.col(c).alias(f"__label_{name}") for name, c in labels.items()])
    parts = named.groupBy(*keys, *[f"__label_{name}" for name in labels]).agg(*[total.alias(name) for name, total in totals.items()])
    chosen = [F.min(f"__label_{name}").alias(name) for name in labels]
    return parts.groupBy(*keys).agg(*chosen, *[F.sum(name).cast(parts.schema[name].dataType).alias(name) for name in totals])
