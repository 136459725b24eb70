"""Vector searches against comparisons of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.neighbours import near_duplicate_vectors
from tessera.llm.simhash import join_labels
from tessera.llm.top_products import top_products


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(600, 12)) * 6)
    x[100:160] = x[99] + rng.normal(size=(60, 12)) * 0.3
    x[200:205] = x[199]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [0.0] * 12), (904, [])]
    return x, spark.createDataFrame([*rows, *odd], "id long, vector array<double>").repartition(3)


def test_top_products_with_ties(spark, table):
    x, vectors = table
    x = np.floor(x)
    whole = vectors.selectExpr("id", "transform(vector, v -> floor(v)) vector").where("id < 900")
    got: dict[int, list] = {}
    for r in top_products(whole, "id % 7 = 0", 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, int(r.score)))
    want = {}
    for q in range(0, len(x), 7):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort([np.arange(len(x)), -score])[:5]
        want[q] = [(k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    assert got == want
    assert top_products(vectors.limit(0), "true", 5).count() == 0


def test_linked_vectors_match_all_pairs(table):
    x, vectors = table
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    labels = np.arange(len(x))
    join_labels(labels, *np.nonzero(near))
    rows = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors, 0.9).collect()}
    many_shards = near_duplicate_vectors(vectors, 0.9, shard_rows=40)
    assert {r.id: (r.n_links, r.component_id) for r in many_shards.collect()} == rows
    assert len(rows) == 605 and all(rows[i] == (0, i) for i in range(900, 905))
    links = near.sum(axis=1) - 1
    assert all(rows[i][0] <= links[i] for i in range(len(x)))
    assert sum(rows[i][0] for i in range(len(x))) >= 0.95 * links.sum()
    assert np.mean([rows[i][1] == labels[i] for i in range(len(x))]) >= 0.98
    assert near_duplicate_vectors(vectors.limit(0), 0.9).count() == 0
