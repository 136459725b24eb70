"""Table cleaning: recoding, null filling, backfill from siblings, de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.positions import number_within
from tessera.operators.relational import null_safe_join


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their mapping; everything else is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the named columns with constants."""
    return df.fillna(dict(defaults))


def backfill(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill a null ``col`` with the smallest non-null ``col`` of rows sharing ``key``.

    Rows with a null ``key`` are left as they are.  The donors are found by a
    partially aggregated ``min`` per key and joined only to the rows that lack
    a value; all others stay where they are.
    """
    donors = (
        df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.min(col).alias("__donor"))
    )
    lacks = F.col(col).isNull() & F.col(key).isNotNull()
    filled = df.where(lacks).join(donors, key, "left").withColumn(col, F.col("__donor")).select(*df.columns)
    return df.where(~lacks).union(filled)


def drop_duplicates_keep_first(df: DataFrame, keys: Sequence[str], first_by: str) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row with the smallest ``first_by``.

    Only the key columns and ``first_by`` are aggregated to find the keys that
    repeat.  Rows of other keys pass through; of the copies, those with the
    smallest ``first_by`` remain, and one is kept if several share it.
    """
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(first_by).alias("__first"))
        .where(F.col("__n") > 1)
    )
    marked = null_safe_join(df, repeated, keys, "left")
    once = marked.where(F.col("__n").isNull()).select(*df.columns)
    firsts = marked.where(F.col("__n").isNotNull() & F.col(first_by).eqNullSafe(F.col("__first")))
    row = F.min(F.struct(*[F.col(c) for c in df.columns])).alias("__row")
    return once.union(firsts.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(row).select("__row.*"))


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: str, rn: str = "rn") -> DataFrame:
    """Every row but the first of each group of ``keys`` (nulls equal), with its 1-based place ``rn``.

    Only groups that repeat need numbering: group sizes are counted first
    (combined on the map side, key columns only) and the rows of repeated
    groups are picked with a null-safe semi-join.  Those rows are numbered
    with :func:`number_within`, so even one very large group of copies is
    spread over many tasks, and the rest of the table is never sorted.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(*keys)
    members = null_safe_join(df, repeated, list(keys), "left_semi")
    numbered = number_within(members, list(keys), [F.col(order_by).asc()], rn)
    return numbered.where(F.col(rn) > 1).withColumn(rn, F.col(rn).cast("int"))
