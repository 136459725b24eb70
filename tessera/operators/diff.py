"""Duplicate-safe comparison of two snapshots.

Rows are keyed by a composite key compared column by column (so shop ``1``
never meets shop ``10``).  Within a key each side is numbered in a stable
order and the i-th old row pairs with the i-th new row; a row without a
partner pairs with an all-empty side.

Most keys occur at most once per side.  Counting the rows of each key, numbers
alone, tells which do; their two sides meet in a hash join, so full rows are
never sorted.  Only rows of keys that repeat are numbered, with
:func:`number_within` (balanced under hot keys), and joined on
``(key, occurrence)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.positions import number_within
from tessera.operators.relational import checked_broadcast, null_safe_join
from tessera.session import stored

MATCH = "match"
MISMATCH = "mismatch"


def align(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    side_col: str = "snapshot",
    old: str = "old",
    new: str = "new",
) -> DataFrame:
    """Pairs ``keys..., occurrence, old, new``; ``old``/``new`` are structs of ``payload`` or null.

    The columns needed are stored first, so that ``rows`` is computed once.
    """
    needed = rows.where(F.col(side_col).isin(old, new)).select(side_col, *dict.fromkeys([*keys, *order, *payload]))
    return align_stored(stored(needed, "snapshot-rows"), keys, order, payload, side_col, old, new)


def align_stored(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    side_col: str = "snapshot",
    old: str = "old",
    new: str = "new",
) -> DataFrame:
    """As :func:`align`, for rows of the two sides that are cheap to read several times."""
    is_old, is_new = F.col(side_col) == old, F.col(side_col) == new

    def pair(some: DataFrame, on: Sequence[str]) -> DataFrame:
        """Both sides of rows that ``on`` tells apart within a side; no key has many, so a hash table per task is small."""
        record = F.struct(*[F.col(c) for c in payload])
        left = some.where(is_old).select(*[F.col(c).alias(f"__old_{c}") for c in on], record.alias("old"))
        right = some.where(is_new).select(*[F.col(c).alias(f"__new_{c}") for c in on], record.alias("new"))
        same = reduce(and_, [F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}")) for c in on])
        key = lambda c: F.when(F.col("old").isNotNull(), F.col(f"__old_{c}")).otherwise(F.col(f"__new_{c}"))
        return left.join(right.hint("shuffle_hash"), same, "full_outer").select(*[key(c).alias(c) for c in on], "old", "new")

    counts = rows.groupBy(*keys).agg(F.greatest(F.count_if(is_old), F.count_if(is_new)).alias("__most"))
    repeated = checked_broadcast(stored(counts.where(F.col("__most") > 1).select(*keys), "repeated-keys"))
    once = pair(null_safe_join(rows, repeated, keys, "left_anti"), keys).withColumn("occurrence", F.lit(1))

    again = null_safe_join(rows, repeated, keys, "left_semi")
    numbered = number_within(again, [side_col, *keys], [F.col(c).asc() for c in order], "occurrence")
    pairs = pair(numbered.withColumn("occurrence", F.col("occurrence").cast("int")), [*keys, "occurrence"])
    return once.select(*keys, "occurrence", "old", "new").unionByName(pairs)


def compared_columns(mandatory: Sequence[str], extras: Sequence[str] = ()) -> list[str]:
    """Mandatory columns, then the extras in order, without repeats."""
    return list(dict.fromkeys([*mandatory, *extras]))


def compare(pairs: DataFrame, keys: Sequence[str], columns: Sequence[str], key_sep: str = "_") -> DataFrame:
    """``Key``, then ``Old_c, New_c, c_check`` per column, then ``Complete_match``.

    Values compare as exact text; a missing side is empty text.
    """
    out: list[Column] = [F.concat_ws(key_sep, *[F.col(k) for k in keys]).alias("Key")]
    checks: list[Column] = []
    for c in columns:
        o = F.coalesce(F.col(f"old.{c}"), F.lit(""))
        n = F.coalesce(F.col(f"new.{c}"), F.lit(""))
        check = F.when(o == n, F.lit(MATCH)).otherwise(F.lit(MISMATCH))
        out += [o.alias(f"Old_{c}"), n.alias(f"New_{c}"), check.alias(f"{c}_check")]
        checks.append(o == n)
    complete = checks[0]
    for c in checks[1:]:
        complete = complete & c
    out.append(complete.alias("Complete_match"))
    return pairs.select(*out, F.col("old").isNull().alias("__old_missing"), F.col("new").isNull().alias("__new_missing"))
