"""Mixing sources to target sizes over a training run whose mix changes with time.

Every source has a weight, which sets how much of it the run takes, and a
schedule, which says when.  The integral of the schedule up to a time is the
source's cumulative demand; a document stands at the time when that demand
reaches it.  Documents are ordered within a source by a hash, so where one
stands among them follows from its own hash, without sorting the source.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored, without

#: A word: any run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_ADDED = ["size", "source_size", "target", "copies", "positions"]
_OWN = ["_place", "_bucket", "_cut", "_passes", "_extra", "_schedule", "_key"]


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (source, source_size; a row per source) with each source's target.

    Sources in code point order, null last, take ``weights`` in turn.  The
    targets share ``share`` times all sizes by weight.  None exceeds
    ``max_repeats`` times its source; what that leaves is shared again by weight.
    Adds ``turn``, the source's place in the list of weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources reach their limits in the order of size by weight. ``level`` is what a unit of weight gets
    # if all sources before this one are at their limits.
    return (
        sizes.withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
        .withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).cast("double"))
        .select("source", "source_size", "target", "turn")
    )


def _time_of_demand(demand: Column, schedule: Column) -> Column:
    """When a source has met ``demand`` (0 to 1) of its total, for weights at equally spaced times joined by lines."""
    steps = F.size(schedule) - 1
    areas = F.transform(
        F.sequence(F.lit(1), steps), lambda i: (F.element_at(schedule, i) + F.element_at(schedule, i + 1)) / 2
    )
    add = lambda total, area: total + area
    total = F.aggregate(areas, F.lit(0.0), add)
    ends = F.transform(F.sequence(F.lit(1), steps), lambda i: F.aggregate(F.slice(areas, 1, i), F.lit(0.0), add))
    met = demand * total
    done = F.least(F.size(F.filter(ends, lambda end: end <= met)), steps - 1)
    rest = met - F.when(done > 0, F.element_at(ends, F.greatest(done, F.lit(1)))).otherwise(0.0)
    first = F.element_at(schedule, done + 1)
    slope = F.element_at(schedule, done + 2) - first
    root = F.sqrt(F.greatest(first * first + 2 * slope * rest, F.lit(0.0)))
    return F.least((done + F.when(rest > 0, 2 * rest / (first + root)).otherwise(0.0)) / steps, F.lit(1.0))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one source's documents around its cut: those that fill the room left, in hash order."""
    room, taken, skipped = rows["_room"].iloc[0], [], []
    for place, size in sorted(zip(rows["_place"], rows["size"])):
        if size <= room:
            taken.append(place)
            room -= size
        else:
            skipped.append((size, place))
    if skipped and min(skipped)[0] < 2 * room:
        taken.append(min(skipped)[1])
    return pd.DataFrame({"_key": [rows["_key"].iloc[0]], "_extra": [taken]})


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    schedules: Sequence[Sequence[float]],
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``docs`` (doc_id, source, size) with how often and when the mix takes each document.

    Adds source_size, target (see :func:`source_targets`), copies and
    positions: for each copy its time in the run, from 0 to 1.  Every document
    is taken as often as the target holds its whole source; the rest of the
    target is filled with whole documents, chosen by hash, to within a small
    document.  ``schedules`` go with ``weights``: relative weights at equally
    spaced times, 0 or more, not all 0.  Repeated rows are taken alike; a null
    size counts as 0; sources that hold nothing have target 0.  Other columns
    are kept, but for those named like a column added here.
    """
    docs = without(docs, [*_ADDED[1:], *_OWN]).withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    buckets = max(1, round(docs.count() ** 0.5 / 8))
    hashed = docs.withColumn("_place", F.xxhash64("doc_id", "source", "size", F.lit(seed)))
    share_of_line = F.col("_place") / F.lit(2.0**64) + 0.5
    hashed = hashed.withColumn("_bucket", F.least(F.floor(share_of_line * buckets), F.lit(buckets - 1)))

    totals = stored(hashed.groupBy("source", "_bucket").agg(F.sum("size").alias("size")), "mix-totals")
    sources = source_targets(totals.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    sources = sources.withColumn(
        "_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = totals.withColumn("_start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    cuts = (
        running.withColumnRenamed("source", "_name")
        .join(sources, F.col("_name").eqNullSafe(F.col("source")))
        .where(F.col("_start") <= rest)
        .groupBy("source", "source_size", "target", "turn", "_passes")
        .agg(F.max("_bucket").alias("_cut"), F.max("_start").alias("_start"))
        .withColumn("_room", rest - F.col("_start"))
        .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    )
    cuts = stored(cuts, "mix-cuts")
    at_cut = (
        hashed.select(F.col("source").alias("_name"), "_bucket", "_place", "size")
        .join(F.broadcast(cuts.select("source", "_cut", "_room", "_key")), F.col("_name").eqNullSafe(F.col("source")) & (F.col("_bucket") == F.col("_cut")))
        .groupBy("_key", "_place")
        .agg(F.sum("size").alias("size"), F.first("_room").alias("_room"))
    )
    extra = at_cut.groupBy("_key").applyInPandas(_fill, "_key string, _extra array<long>")
    known = stored(cuts.join(extra, "_key", "left"), "mix-sources")
    choices = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    known = known.withColumn("_schedule", F.element_at(choices, F.col("turn") + 1)).withColumnRenamed("source", "_name")

    within = (F.col("_bucket") < F.col("_cut")) | (
        (F.col("_bucket") == F.col("_cut")) & F.coalesce(F.array_contains("_extra", F.col("_place")), F.lit(False))
    )
    copies = (F.col("_passes") + F.when(within, 1).otherwise(0)).cast("int")
    demand = lambda i: F.least(F.try_divide((i + share_of_line) * F.col("source_size"), F.col("target")), F.lit(1.0))
    positions = F.when(
        F.col("copies") > 0,
        F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: _time_of_demand(demand(i), F.col("_schedule"))),
    ).otherwise(F.array().cast("array<double>"))
    return (
        hashed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("copies", copies)
        .withColumn("positions", positions)
        .select(*docs.columns, "source_size", "target", "copies", "positions")
    )


def mix(docs: DataFrame, weights: Sequence[float], schedules: Sequence[Sequence[float]], **settings) -> DataFrame:
    """``docs`` (with doc_id, text and source) as the run takes them: a row per copy, in the order of the run.

    Sizes are counted in words; see :func:`plan_mix` for the settings.  Columns
    named like one that the plan adds are left out.
    """
    docs = without(docs, [*_ADDED, *_OWN, "_position"])
    planned = plan_mix(docs.withColumn("size", word_count("text")), weights, schedules, **settings)
    return planned.withColumn("_position", F.explode("positions")).orderBy("_position").select(*docs.columns)
