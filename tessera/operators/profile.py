"""Profiling: frequencies, shares of a top k, histograms, null counts, match rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import checked_broadcast
from tessera.session import checkpoint_root

GROUPS_BROADCAST_BOUND = 100_000


def value_counts(df: DataFrame, col: str, n_col: str = "n") -> DataFrame:
    """Count of each non-null value of ``col``, most frequent first, then by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(n_col))
        .orderBy(F.col(n_col).desc(), F.col(col).asc())
    )


def column_value_counts(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    """``(column, value, n)`` for several columns in one scan and one shuffle.

    ``columns`` pairs an output label with an expression; values are cast to
    text and nulls are not counted.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), expr.cast("string").alias("value")) for name, expr in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_share(counts: DataFrame, group_cols: Sequence[str], value: str, n_col: str = "n", k: int = 5) -> DataFrame:
    """Keep the ``k`` largest counts per group (ties to the smaller value) and add
    ``share``: each kept count as a percentage of the kept counts' sum.

    ``counts`` is already aggregated, so each window partition holds the
    distinct values of one group only.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(n_col).desc(), F.col(value).asc())
    kept = counts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")
    total = F.sum(n_col).over(Window.partitionBy(*group_cols))
    return kept.withColumn("share", F.col(n_col) / total * F.lit(100.0))


def histogram(df: DataFrame, value: str, group_cols: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Equal-width histogram per group: ``group_cols, bin, lo, hi, n``.

    Bins split ``[min, max]`` into ``bins`` parts; bin ``b`` is ``[lo, hi)``
    and the last bin also holds the maximum.  When min equals max the range is
    widened by 0.5 on both sides.  All bins appear, empty ones with 0.
    Bin membership is decided against the same ``lo``/``hi`` that are
    reported, so counts and edges always agree.

    The per-group range table is checkpointed (one row per group) and
    broadcast when it holds at most ``GROUPS_BROADCAST_BOUND`` rows, so a
    histogram over few groups -- or none -- never sends a whole group's values
    to one join task; beyond the bound it is an ordinary shuffle join.
    """
    keys = list(group_cols) or ["__all"]
    source = df if group_cols else df.withColumn("__all", F.lit(0))
    vals = source.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__x"))
    stats = vals.groupBy(*keys).agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    same = F.col("__mn") == F.col("__mx")
    stats = (
        stats.withColumn("__lo0", F.when(same, F.col("__mn") - 0.5).otherwise(F.col("__mn")))
        .withColumn("__hi0", F.when(same, F.col("__mx") + 0.5).otherwise(F.col("__mx")))
        .withColumn("__w", (F.col("__hi0") - F.col("__lo0")) / F.lit(float(bins)))
        .select(*keys, "__lo0", "__w")
    )
    checkpoint_root(df.sparkSession)
    stats = checked_broadcast(stats.checkpoint(eager=True), GROUPS_BROADCAST_BOUND)

    def edge(b: Column) -> Column:
        return F.col("__lo0") + b.cast("double") * F.col("__w")

    located = vals.join(stats, keys, "inner")
    guess = F.least(F.greatest(F.floor((F.col("__x") - F.col("__lo0")) / F.col("__w")) + 1, F.lit(1)), F.lit(bins))
    located = located.withColumn("__g", guess.cast("int"))
    adjusted = (
        F.when((F.col("__g") > 1) & (F.col("__x") < edge(F.col("__g") - 1)), F.col("__g") - 1)
        .when((F.col("__g") < bins) & (F.col("__x") >= edge(F.col("__g"))), F.col("__g") + 1)
        .otherwise(F.col("__g"))
    )
    counts = located.withColumn("bin", adjusted.cast("int")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = (
        stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .withColumn("lo", edge(F.col("bin") - 1))
        .withColumn("hi", edge(F.col("bin")))
    )
    return spine.join(counts, [*keys, "bin"], "left").select(
        *group_cols, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column, nulls)`` for each column, from one aggregate pass."""
    cols = list(cols) if cols is not None else list(df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls")) for c in cols]))
    )


def match_rate(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: ``n`` rows where ``a`` equals ``b``, and ``percent`` of ``b``'s non-null rows."""
    return df.agg(
        F.count_if(F.col(a) == F.col(b)).alias("n"),
        (F.try_divide(F.count_if(F.col(a) == F.col(b)).cast("double"), F.count(b).cast("double")) * 100.0).alias("percent"),
    )
