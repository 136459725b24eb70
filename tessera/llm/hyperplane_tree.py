"""A multiway hyperplane tree that finds the best inner products within given bounds.

Every vector gets one more coordinate that makes all of them equally long.
Then a larger inner product with a query is a smaller distance to it, and
bounds on the product are a ring around the query.  A node has a few split
points; each vector belongs to the nearest one, and for every pair of a split
point and a subtree the node knows the range of distances between them.  A
subtree is left out once a range and a query's ring can't meet.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_POINTS = 8
_LEAF = 512
#: Vectors of a leaf compared at once; only equal ones make larger leaves than _LEAF.
_AT_ONCE = 4096
_NONE = np.iinfo(np.int64).min


class Node(NamedTuple):
    """Split points, the distances from point i to the vectors of subtree j, and the subtrees (leaves: row numbers)."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    below: list


class Found(NamedTuple):
    """The best products of each query and ring so far, best first, ties by id; _NONE where there are fewer."""

    scores: np.ndarray
    ids: np.ndarray


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """The tree over vectors of whole numbers, with an id and a group for each."""

    def __init__(self, ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.groups, self.vectors = ids[order], groups[order], vectors[order]
        squares = (self.vectors**2).sum(axis=1)
        self.longest = squares.max(initial=0)
        lifted = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = self._grow(lifted, np.arange(len(ids)))

    def _grow(self, x: np.ndarray, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        # Split points lie far apart: each is the row farthest from those before it, among evenly spread rows.
        some = x[rows[:: max(1, len(rows) // (64 * _POINTS))]]
        points = some[:1]
        for _ in range(_POINTS - 1):
            gap = _distances(some, points).min(axis=1)
            if gap.max() <= 1e-6:
                break
            points = np.vstack([points, some[gap.argmax()]])
        apart = _distances(x[rows], points)
        own = apart.argmin(axis=1)
        parts = [np.flatnonzero(own == j) for j in range(len(points))]
        if max(map(len, parts)) == len(rows):
            return rows
        used = [j for j, part in enumerate(parts) if len(part)]
        nearest = np.stack([apart[parts[j]].min(axis=0) for j in used], axis=1)
        farthest = np.stack([apart[parts[j]].max(axis=0) for j in used], axis=1)
        return Node(points, nearest, farthest, [self._grow(x, rows[parts[j]]) for j in used])

    def search(self, ids: np.ndarray, groups: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> Found:
        """The k best products of each query and ring: ``low`` <= 100 * product <= ``high``, both (queries, rings).

        Only vectors of the query's group count if ``same``, else only those
        of other groups; a query doesn't find itself.
        """
        shape = (*low.shape, k)
        found = Found(np.full(shape, _NONE), np.full(shape, np.iinfo(np.int64).max))
        reach = (queries**2).sum(axis=1) + self.longest
        slack = 1e-6 * (1 + np.sqrt(reach))
        inner = np.sqrt(np.maximum(reach - 2 * high.max(axis=1) / 100, 0)) - slack
        lifted = np.column_stack([queries, np.zeros(len(queries))])

        def outer(some: np.ndarray) -> np.ndarray:
            """How far from each query a vector may be and still enter one of its rings' results."""
            floor = np.maximum(low[some] / 100, found.scores[some, :, -1]).min(axis=1)
            return np.sqrt(np.maximum(reach[some] - 2 * floor, 0)) + slack[some]

        def visit(node, some: np.ndarray) -> None:
            if not isinstance(node, Node):
                for i in range(0, len(node), _AT_ONCE):
                    self._scan(node[i : i + _AT_ONCE], some, ids, groups, queries, low, high, same, found)
                return
            apart = _distances(lifted[some], node.points)[:, :, None]
            least = np.maximum(node.nearest - apart, apart - node.farthest).max(axis=1)
            most = (apart + node.farthest).min(axis=1)
            for j in np.argsort(least.mean(axis=0)):
                alive = (least[:, j] <= outer(some)) & (most[:, j] >= inner[some])
                if alive.any():
                    visit(node.below[j], some[alive])

        if len(self.ids) and len(queries):
            visit(self.root, np.arange(len(queries)))
        return found

    def _scan(self, rows, some, ids, groups, queries, low, high, same, found: Found) -> None:
        """Merges the products with ``rows``, which are in the order of their ids, into what was found."""
        products = np.rint(queries[some] @ self.vectors[rows].T).astype(np.int64)
        fits = (groups[some][:, None] == self.groups[rows]) == same
        fits &= ids[some][:, None] != self.ids[rows]
        k = found.scores.shape[-1]
        # Products and places in one number: equal products go by place, so by id.
        keys = products * len(rows) - np.arange(len(rows))
        for ring in range(low.shape[1]):
            within = fits & (100 * products >= low[some, ring, None]) & (100 * products <= high[some, ring, None])
            ranked = np.where(within, keys, _NONE)
            best = np.argpartition(-(ranked + 1), min(k, len(rows)) - 1, axis=1)[:, :k]
            real = np.take_along_axis(within, best, 1)
            scores = np.where(real, np.take_along_axis(products, best, 1), _NONE)
            names = np.where(real, self.ids[rows][best], np.iinfo(np.int64).max)
            scores = np.concatenate([found.scores[some, ring], scores], axis=1)
            names = np.concatenate([found.ids[some, ring], names], axis=1)
            order = np.lexsort((names, -(scores + 1)), axis=-1)[:, :k]
            found.scores[some, ring] = np.take_along_axis(scores, order, 1)
            found.ids[some, ring] = np.take_along_axis(names, order, 1)
