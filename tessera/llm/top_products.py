"""Exact search for the largest inner products.

Candidates are processed by descending length.  Once the product of the
lengths of a query and a candidate is below the query's k-th best score,
neither that candidate nor any after it can enter the result.  Before that, all
vectors are rotated so that their first coordinates carry most of their length
(by the singular vectors of all candidates); the product over these alone plus
the lengths of the rests bounds the score, by the Cauchy-Schwarz inequality.
The bound is taken over an eighth, a quarter and half of the coordinates, and
only candidates that reach the k-th best each time are multiplied out.  Where
most of them pass the first bound, one matrix product is cheaper than the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.meetings import BLOCKS, meet, packed
from tessera.llm.vectors import as_visitors, pack_blocks, padded, unpack, usable

_BLOCK_ROWS = 4096
#: Candidates that a task holds at once.
_HELD_ROWS = 32_768
_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 4096
#: Shares of the coordinates in the partial sums.
_HEADS = (1 / 8, 1 / 4, 1 / 2)
#: Share of pairs past the first bound from which all are multiplied out at once.
_MANY = 0.05


def _best(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k best (score, then smaller id) of every row, and each one's rank from 1."""
    order = np.lexsort([ids, -score, row])
    row, ids, score = row[order], ids[order], score[order]
    begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, np.int64)
    rank = np.arange(len(row)) - np.repeat(begins, np.diff(np.append(begins, len(row)))) + 1
    kept = rank <= k
    return row[kept], ids[kept], score[kept], rank[kept]


class Vectors:
    """Ids and vectors by descending length, turned, with the lengths of what follows each partial sum."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, rotation: np.ndarray):
        norm = np.linalg.norm(values, axis=1)
        order = np.argsort(-norm, kind="stable")
        self.ids, self.values, self.norm = ids[order], values[order], norm[order]
        self.turned = self.values @ rotation
        self.heads = [max(1, int(values.shape[1] * share)) for share in _HEADS]
        self.rests = [np.linalg.norm(self.turned[:, head:], axis=1) for head in self.heads]


def _scores(q: Vectors, rows: np.ndarray, c: Vectors, part: slice, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, candidate, score) of the pairs of ``rows`` and ``part`` whose score reaches the row's ``floor``."""
    slack = 1e-9 * (1 + q.norm[rows] * c.norm[part.start])
    head = q.heads[0]
    bound = q.turned[rows, :head] @ c.turned[part, :head].T + np.outer(q.rests[0][rows], c.rests[0][part])
    near = bound >= (floor - slack)[:, None]
    if near.mean() > _MANY:
        score = q.values[rows] @ c.values[part].T
        if score.shape[1] > k:
            # One more than k, since a query may find itself.
            floor = np.maximum(floor, np.partition(score, -k - 1, axis=1)[:, -k - 1])
        a, b = np.nonzero(score >= floor[:, None])
        return a, b + part.start, score[a, b]
    a, b = np.nonzero(near)
    b = b + part.start
    for head, q_rest, c_rest in zip(q.heads[1:], q.rests[1:], c.rests[1:]):
        bound = np.einsum("ij,ij->i", q.turned[rows[a], :head], c.turned[b, :head]) + q_rest[rows[a]] * c_rest[b]
        passed = bound >= (floor - slack)[a]
        a, b = a[passed], b[passed]
    score = np.einsum("ij,ij->i", q.values[rows[a]], c.values[b])
    good = score >= floor[a]
    return a[good], b[good], score[good]


def search_block(q: Vectors, least: np.ndarray, c: Vectors, k: int):
    """(query row, id, score) of candidates that may be among the k best of a query, whose k-th best is ``least`` so far."""
    for i in range(0, len(q.ids), _QUERIES_AT_ONCE):
        own = np.arange(i, min(i + _QUERIES_AT_ONCE, len(q.ids)))
        floor = least[own].copy()
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for j in range(0, len(c.ids), _CANDIDATES_AT_ONCE):
            alive = np.flatnonzero(q.norm[own] * c.norm[j] * (1 + 1e-9) >= floor)
            if not len(alive):
                break
            a, b, score = _scores(q, own[alive], c, slice(j, j + _CANDIDATES_AT_ONCE), floor[alive], k)
            a = alive[a]
            other = q.ids[own[a]] != c.ids[b]
            new = a[other], c.ids[b[other]], score[other]
            row, ids, score, rank = _best(*(np.concatenate(x) for x in zip(found, new)), k)
            found = row, ids, score
            full = rank == k
            floor[row[full]] = np.maximum(floor[row[full]], score[full])
        yield own[found[0]], found[1], found[2]


def _rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, the largest first, from the sum of their outer products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for values in batch.column("values"):
                part = np.frombuffer(values.as_py(), dtype=np.float64).reshape(-1, width)
                total += part.T @ part
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    cells = blocks.select("values").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for r in cells.collect():
        gram[r["cell"]] = r["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def top_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k largest inner products of each query with all other vectors.

    ``vectors`` has id (long) and vector (array of numbers); ``is_query`` is
    the SQL condition that queries meet.  Equal scores go to the smaller id;
    ranks start at 1; with fewer than k others a query gets them all.  Vectors
    that are null or hold a null or non-finite component take no part; shorter
    ones count as filled with zeros.  Scores are exact where doubles are, as
    for whole numbers.
    """
    good, width = padded(vectors.where(usable("vector")).where("id is not null"), "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = good.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    candidates = stored(pack_blocks(by_length, _BLOCK_ROWS), "candidates")
    queries = stored(pack_blocks(good.where(is_query), _BLOCK_ROWS), "queries")
    rotation = vectors.sparkSession.sparkContext.broadcast(_rotation(candidates, width))

    # Blocks follow each other by descending length, whatever partition they come from.
    before = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    holders = candidates.select("block", "size", "norm").withColumn("holder", F.floor(before / _HELD_ROWS).cast("int"))
    longest = [r["norm"] for r in holders.groupBy("holder").agg(F.max("norm").alias("norm")).orderBy("holder").collect()]
    if not longest:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All candidates of a partition as one object."""
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            ids, values = zip(*(unpack(r["ids"], r["values"]) for r in rows))
            yield packed(Vectors(np.concatenate(ids), np.concatenate(values), rotation.value), rows[0]["holder"])

    dealt = candidates.join(holders.select("block", "holder"), "block").select("holder", "ids", "values")
    held = stored(dealt.repartitionById(len(longest), "holder").mapInArrow(hold, BLOCKS), "held-candidates")

    def first_scores(c: Vectors, query: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        """The queries with the k-th best score of each among the longest vectors, and how many objects may beat these."""
        q = Vectors(*query, rotation.value)
        least = np.full(len(q.ids), -np.inf)
        for row, ids, score in search_block(q, least.copy(), c, k):
            row, _, score, rank = _best(row, ids, score, k)
            least[row[rank == k]] = score[rank == k]
        visits = sum(bool((q.norm * norm * (1 + 1e-9) >= least).any()) for norm in longest)
        return packed((q, least), int(q.ids[0])).append_column("visits", pa.array([visits], pa.int32()))

    def rest(c: Vectors, query: tuple[Vectors, np.ndarray]) -> pa.RecordBatch:
        q, least = query
        rows, ids, scores = zip(*search_block(q, least, c, k))
        return pa.RecordBatch.from_pydict({"query_id": q.ids[np.concatenate(rows)], "id": np.concatenate(ids), "score": np.concatenate(scores)})

    started = meet(held.where("number = 0"), as_visitors(queries), 1, first_scores, f"{BLOCKS}, visits int")
    found = meet(held, stored(started, "first-scores"), len(longest), rest, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
