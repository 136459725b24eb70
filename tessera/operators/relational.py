"""Joins that need a little care: size-checked broadcast and nearest-date matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned unchanged and Spark/AQE choose the join from runtime sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def nearest_dates(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_date: str,
    anchor_date: str,
    direction: str = "after",
) -> DataFrame:
    """Rows of ``events`` on the nearest date strictly after (or before) their anchor.

    All rows on that date are kept, repeats included, with the columns of
    ``events``.  Only the distinct dates of each key meet the anchors; the
    nearest one is joined back on ``(key, date)``, so the events of a busy key
    are never gathered in one task.
    """
    if direction not in ("after", "before"):
        raise ValueError("direction must be 'after' or 'before'")
    dates = events.where(F.col(event_date).isNotNull()).select(key, event_date).distinct()
    joined = dates.join(anchors.select(key, anchor_date), key, "inner")
    if direction == "after":
        candidates = joined.where(F.col(event_date) > F.col(anchor_date))
        pick = F.min(event_date)
    else:
        candidates = joined.where(F.col(event_date) < F.col(anchor_date))
        pick = F.max(event_date)
    nearest = candidates.groupBy(key).agg(pick.alias(event_date))
    return events.join(nearest, [key, event_date], "inner")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the keys appear once."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
