"""Connected components of links between documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges in place the groups of items ``a[i]`` and ``b[i]``; a group's label is its smallest item."""
    while len(a):
        low, high = labels[a], labels[b]
        low, high = np.minimum(low, high), np.maximum(low, high)
        open_ = low != high
        if not open_.any():
            return
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(labels, high, low)
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest of them; larger neighbours only, or smaller ones and itself."""
    if both_ways:
        around = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = links
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    met = around.join(lowest, "u")
    if both_ways:
        tied = met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = met.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
    return tied.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Alternates ties to the smallest larger and smaller neighbours until
    nothing changes, in a number of steps that grows with the logarithm of the
    longest chain.  A node with very many links is spread by partial
    aggregation and by the splitting of skewed joins.  Each step is stored, so
    a lost executor costs one step at most.  Links with a null end count as none.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current = stored(ends.distinct(), "links")
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        current = stored(_to_smallest(_to_smallest(current, True), False), "links")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
