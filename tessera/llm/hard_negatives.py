"""Mining hard negatives: vectors of another label that are nearly as near as a positive.

All vectors are dealt to shards, and each shard gets a hyperplane tree.  Anchors
visit every tree twice: first for their nearest vectors of the same label, the
positives, then for the nearest ones of other labels whose scores lie in a
window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import stored
from tessera.llm.hyperplane_tree import Found, Tree
from tessera.llm.meetings import BLOCKS, meet, packed
from tessera.llm.vectors import padded, usable

_ANCHORS_AT_ONCE = 512
_ANY = np.iinfo(np.int64).max // 4


def _columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy() for n in names]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of each shard, which is a partition."""
    received = [b for b in batches if b.num_rows]
    if received:
        rows = pa.Table.from_batches(received).combine_chunks()
        ids, groups, shard = _columns(rows, "id", "label", "shard")
        yield packed(Tree(ids, groups, _matrix(rows["vector"].combine_chunks())), int(shard[0]))


def _pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of anchors: ids, labels, vectors and their positives' scores (none: 0 columns)."""
    for batch in batches:
        for i in range(0, len(batch), _ANCHORS_AT_ONCE):
            part = batch.slice(i, _ANCHORS_AT_ONCE)
            ids, labels = _columns(part, "id", "label")
            scores = part.column("scores").to_pylist()
            filled = np.full((len(part), max(map(len, scores))), -1, dtype=np.int64)
            for row, some in zip(filled, scores):
                row[: len(some)] = some
            yield packed((ids, labels, _matrix(part.column("vector")), filled), int(ids[0]))


def _rows(ids: np.ndarray, found: Found, number: np.ndarray) -> pa.RecordBatch:
    """What was found as rows; ``number`` goes with each ring of each query."""
    real = found.ids < np.iinfo(np.int64).max
    spread = lambda x: np.broadcast_to(x, found.ids.shape)[real]
    return pa.RecordBatch.from_pydict(
        {"anchor_id": spread(ids[:, None, None]), "number": spread(number[:, :, None]), "id": found.ids[real], "score": found.scores[real]}
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256, shard_rows: int = 20_000
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors of ``vectors``.

    ``vectors`` has id (long), label (whole number) and vector (array of
    numbers); ``is_anchor`` is the SQL condition that anchors meet.  A
    component x counts as floor(scale * x), and a score is the inner product
    of such whole numbers, so it is exact.  An anchor's positives are its
    ``positives`` best others of the same label; for each, the ``negatives``
    best rows of other labels with a score between the two percentages
    ``window`` of the positive's are returned, rank from 1.  Ties go to the
    smaller id; where there are fewer, all are returned.  Rows with a null id,
    label or vector, or with a null or non-finite component, take no part;
    shorter vectors count as filled with zeros.  Ids must differ.
    """
    whole = F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    good = vectors.where(usable("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
    good, _ = padded(good.select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector")), "vector")
    good = stored(good, "labelled-vectors")
    shards = max(1, -(-good.count() // shard_rows))
    dealt = good.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).repartitionById(shards, "shard")
    trees = stored(dealt.mapInArrow(_grow, BLOCKS), "hyperplane-trees")
    anchors = good.where(is_anchor)

    def find_positives(tree: Tree, block) -> pa.RecordBatch:
        ids, labels, queries, _ = block
        any_ = np.full((len(ids), 1), _ANY)
        return _rows(ids, tree.search(ids, labels, queries, -any_, any_, positives, same=True), np.zeros((len(ids), 1), np.int64))

    def find_negatives(tree: Tree, block) -> pa.RecordBatch:
        ids, labels, queries, scores = block
        low, high = window[0] * scores, window[1] * scores
        empty = high < low
        low[empty], high[empty] = _ANY, -_ANY
        return _rows(ids, tree.search(ids, labels, queries, low, high, negatives, same=False), scores)

    columns = "anchor_id long, number long, id long, score long"
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    first = anchors.withColumn("scores", F.array().cast("array<bigint>")).mapInArrow(_pack_anchors, BLOCKS)
    near = meet(trees, stored(first, "anchors"), shards, find_positives, columns).withColumn("rank", best("anchor_id"))
    near = stored(near.where(F.col("rank") <= positives).select("anchor_id", F.col("id").alias("positive_id"), "score"), "positives")

    # Positives with equal scores have equal windows, so a window is searched for once.
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("scores"))
    second = anchors.join(scores, "id").select("id", "label", "vector", "scores").mapInArrow(_pack_anchors, BLOCKS)
    far = meet(trees, stored(second, "anchors"), shards, find_negatives, columns).withColumn("rank", best("anchor_id", "number"))
    far = far.where(F.col("rank") <= negatives).select(
        "anchor_id", F.col("number").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return near.withColumnRenamed("score", "positive_score").join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
