"""Items that are most often found in the same baskets.

Counting pairs basket by basket costs the square of a basket's size.  That is
fine for the many small baskets, whose pairs are counted by an aggregate, but
not for a basket that holds much of the catalog.  So the items are dealt to
tiles, and every pair of tiles gets a task with a table of counts for its items.
It adds up the pairs of small baskets and, by matrix products over a few
baskets at a time, those of the large ones.  The task then knows the exact
counts of its pairs and returns only the best of each item.  A large basket is
spread over all tasks, and none of its pairs is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

#: Baskets with more items than this are large.
LARGE_BASKET = 200
#: Items of a tile, on average: its table of counts has the square of that.
TILE_ITEMS = 1024


class _Side:
    """The items of one tile, numbered as they come."""

    def __init__(self) -> None:
        self.places: dict[int, int] = {}

    def numbered(self, items: np.ndarray) -> np.ndarray:
        distinct, where = np.unique(items, return_inverse=True)
        return np.array([self.places.setdefault(i, len(self.places)) for i in distinct.tolist()], dtype=np.int64)[where]


class PairCounts:
    """In how many baskets each item of one tile meets each of another, or of the same."""

    def __init__(self, same: bool):
        self.left = _Side()
        self.right = self.left if same else _Side()
        self.counts = np.zeros((256, 256), dtype=np.int64)

    def _make_room(self) -> None:
        need = [len(side.places) for side in (self.left, self.right)]
        more = [max(0, 2 * n - have) if n > have else 0 for n, have in zip(need, self.counts.shape)]
        if any(more):
            self.counts = np.pad(self.counts, [(0, m) for m in more])

    def add_pairs(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> None:
        a, b = self.left.numbered(left), self.right.numbered(right)
        self._make_room()
        np.add.at(self.counts, (a, b), n)
        if self.left is self.right:
            np.add.at(self.counts, (b, a), n)

    def add_baskets(self, basket: np.ndarray, item: np.ndarray, on_right: np.ndarray) -> None:
        """Adds whole baskets, given as rows of a basket and an item of the left or right tile."""
        distinct, row = np.unique(basket, return_inverse=True)
        held = []
        for side, mine in ((self.left, ~on_right), (self.right, on_right)):
            place = side.numbered(item[mine])
            matrix = np.zeros((len(distinct), len(side.places)), dtype=np.float32)
            matrix[row[mine], place] = 1
            held.append(matrix)
        if self.left is self.right:
            held[1] = held[0]
        self._make_room()
        met = held[0].T @ held[1]
        self.counts[: met.shape[0], : met.shape[1]] += np.rint(met).astype(np.int64)

    def best(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, other, baskets) for the k most frequent others of every item of both tiles, ties to the smaller other."""
        names = [np.fromiter(side.places, np.int64, len(side.places)) for side in (self.left, self.right)]
        table = self.counts[: len(names[0]), : len(names[1])]
        if self.left is self.right:
            np.fill_diagonal(table, 0)
            yield _largest(table, *names, k)
        else:
            yield _largest(table, *names, k)
            yield _largest(table.T, *names[::-1], k)


def _largest(table: np.ndarray, rows: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(columns)
    table, columns = table[:, order], columns[order]
    if not table.size:
        return rows[:0], columns[:0], rows[:0]
    # Count and place in one number, so equal counts go by id.
    keys = np.arange(len(columns)) - table * len(columns)
    best = np.argpartition(keys, min(k, len(columns)) - 1, axis=1)[:, :k]
    n = np.take_along_axis(table, best, 1)
    return np.broadcast_to(rows[:, None], n.shape)[n > 0], columns[best][n > 0], n[n > 0]


class _Task:
    """Counts of one pair of tiles from its rows: those of large baskets in order, then counted pairs (n > 0)."""

    def __init__(self, task: int):
        high = (math.isqrt(8 * task + 1) - 1) // 2
        self.counts = PairCounts(same=task == high * (high + 3) // 2)
        self.rest = [np.zeros(0, np.int64)] * 3

    def add(self, basket: np.ndarray, item: np.ndarray, other: np.ndarray, n: np.ndarray) -> None:
        whole = n == 0
        rows = [np.concatenate([a, b[whole]]) for a, b in zip(self.rest, (basket, item, other))]
        # The last basket may go on in the next batch.
        end = int(np.searchsorted(rows[0], rows[0][-1])) if whole.all() else len(rows[0])
        self._take(*(r[:end] for r in rows))
        self.rest = [r[end:] for r in rows]
        self.counts.add_pairs(item[~whole], other[~whole], n[~whole])

    def _take(self, basket: np.ndarray, item: np.ndarray, side: np.ndarray) -> None:
        if len(basket):
            self.counts.add_baskets(basket, item, side == 1)

    def best(self, k: int) -> Iterator[pa.RecordBatch]:
        self._take(*self.rest)
        for item, other, n in self.counts.best(k):
            yield pa.RecordBatch.from_pydict({"item": item, "other": other, "baskets": n})


def _count_tiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            task, *columns = (batch.column(c).fill_null(0).to_numpy() for c in ("task", "basket", "item", "other", "n"))
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(task)) + 1), len(task)] if len(task) else []):
                if task[start] != current:
                    if counts:
                        yield from counts.best(k)
                    current, counts = task[start], _Task(int(task[start]))
                counts.add(*(c[start:end] for c in columns))
        if counts:
            yield from counts.best(k)

    return run


def most_often_together(held: DataFrame, k: int, large_basket: int = LARGE_BASKET, tile_items: int = TILE_ITEMS) -> DataFrame:
    """(item, place, other, baskets): for each item the ``k`` others that share most baskets with it.

    ``held`` has basket and item (long): an item counts once in a basket,
    however often it is listed; rows with a null are left out.  ``place`` is 1
    to ``k`` without gaps, ties go to the smaller other; items that share no
    basket are not listed.
    """
    held = held.where("basket is not null and item is not null").select(F.col("basket").cast("long"), F.col("item").cast("long")).distinct()
    held = stored(held, "basket-items")
    tiles = max(1, -(-held.select("item").distinct().count() // tile_items))
    tile = lambda item: F.pmod(F.xxhash64(item), F.lit(tiles)).cast("int")
    sizes = held.groupBy("basket").agg((F.count("*") > large_basket).alias("large"))
    held = held.join(sizes, "basket")

    small = held.where("not large").select("basket", "item")
    # The pair is written with the smaller tile first, as its task is named.
    first = F.struct(tile(F.col("item")).alias("tile"), F.col("item"))
    ranked = small.select("basket", first.alias("x"))
    pairs = ranked.join(ranked.withColumnRenamed("x", "y"), "basket").where("x < y").groupBy("x", "y").agg(F.count("*").alias("n"))
    number = lambda low, high: (high * (high + 1) / 2 + low).cast("int")
    counted = pairs.select(
        number(F.col("x.tile"), F.col("y.tile")).alias("task"), F.lit(None).cast("long").alias("basket"),
        F.col("x.item").alias("item"), F.col("y.item").alias("other"), "n",
    )
    mine = tile(F.col("item"))
    place = lambda other: F.struct(number(F.least(mine, other), F.greatest(mine, other)).alias("task"), (mine > other).cast("long").alias("side"))
    large = held.where("large").select("basket", "item", F.explode(F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), place)).alias("at"))
    whole = large.select("at.task", "basket", "item", F.col("at.side").alias("other"), F.lit(0).cast("long").alias("n"))

    partitions = min(tiles * (tiles + 1) // 2, 4 * int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = whole.unionByName(counted).repartitionById(partitions, F.col("task") % partitions)
    dealt = dealt.sortWithinPartitions("task", F.col("basket").asc_nulls_last())
    best = dealt.mapInArrow(_count_tiles(k), "item long, other long, baskets long")
    order = Window.partitionBy("item").orderBy(F.desc("baskets"), "other")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("item", "place", "other", "baskets")
