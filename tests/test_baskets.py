"""Items found together, against a plain count of all pairs, with large baskets and several tiles."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tessera.operators.baskets import most_often_together


def plain(rows, k):
    baskets: dict[int, set] = {}
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets.setdefault(basket, set()).add(item)
    counts = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    best: dict[int, list] = {}
    for (item, other), n in sorted(counts.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        best.setdefault(item, []).append((other, n))
    return {(item, place + 1): pair for item, some in best.items() for place, pair in enumerate(some[:k])}


@pytest.mark.parametrize("large_basket,tile_items", [(5, 20), (1000, 20), (0, 1000), (12, 7)])
def test_equals_count_of_all_pairs(spark, large_basket, tile_items):
    rng = np.random.default_rng(1)
    rows = [(int(b), int(i) * 10**12) for b, i in zip(rng.integers(0, 60, 500), rng.zipf(1.3, 500) % 90)]
    rows += [(1000, i * 10**12) for i in range(90)] + [(1001, i * 10**12) for i in range(0, 90, 2)]
    rows += [(2000, 10**15), (None, 1), (3, None), (None, None), *rows[:50]]
    held = spark.createDataFrame(rows, "basket long, item long").repartition(3)
    got = most_often_together(held, 4, large_basket, tile_items).collect()
    assert {(r.item, r.place): (r.other, r.baskets) for r in got} == plain(rows, 4)
    assert len(got) == len(plain(rows, 4))


def test_nothing_together(spark):
    assert most_often_together(spark.createDataFrame([], "basket long, item long"), 3).count() == 0
    assert most_often_together(spark.createDataFrame([(1, 1), (2, 2)], "basket long, item long"), 3).count() == 0
