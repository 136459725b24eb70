"""Near-duplicate vectors by navigable small-world graphs.

The vectors are dealt to shards, and each shard gets a hierarchy of graphs:
every vector is in the lowest, a share of them in each one above.  Neighbours
are near and point in different directions, so that a search that always moves
to the nearest vectors seen (a beam) comes close to a query's surroundings from
afar.  All vectors are searched for in every shard, many at a time.  A beam
that is full of links is widened until it isn't; and for a sample of queries
the links found are held against all of the shard's, with the beam doubled
for all until enough are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, join_labels
from tessera.llm.frames import stored
from tessera.llm.meetings import BLOCKS, meet, packed
from tessera.llm.vectors import as_visitors, pack_blocks, padded, usable

_DEGREE = 24
_BEAM = 24
_AT_ONCE = 256
_SEED = 7
_QUERY_ROWS = 2048
#: Queries of each task whose links are also counted one by one, and the share that the search must find.
_AUDITED = 64
_RECALL = 0.98


class Graph:
    """Navigable graphs over unit vectors ``x``, single precision; ``levels`` lists (members, their neighbours)."""

    def __init__(self, x: np.ndarray):
        self.x = x
        n = len(x)
        height = np.floor(-np.log(1 - np.random.default_rng(_SEED).random(n)) / np.log(_DEGREE / 2)).astype(int)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(height.max(initial=0), -1, -1):
            members = np.flatnonzero(height >= level)
            self.levels.append((members, self._connect(members)))

    def _connect(self, members: np.ndarray) -> np.ndarray:
        """Neighbours of the members: inserted in growing batches, each searching the graph so far and its own batch."""
        links = np.full((len(self.x), _DEGREE), -1, dtype=np.int32)
        done = min(len(members), 2 * _AT_ONCE)
        self._tie(links, members[:done], members[:done][None, :].repeat(done, 0))
        while done < len(members):
            batch = members[done : done + min(done, _AT_ONCE)]
            entry = members[np.random.default_rng(done).integers(0, done, (len(batch), 4))]
            found, _ = self._beam(links, self.x[batch], self._descend(batch, entry), 2 * _DEGREE)
            self._tie(links, batch, np.concatenate([found, batch[None, :].repeat(len(batch), 0)], axis=1))
            done += len(batch)
        return links

    def _descend(self, batch: np.ndarray, entry: np.ndarray) -> np.ndarray:
        for _, links in self.levels:
            entry, _ = self._beam(links, self.x[batch], entry, 4)
        return entry

    def _tie(self, links: np.ndarray, batch: np.ndarray, found: np.ndarray) -> None:
        """Links each of ``batch`` with diverse ones of ``found``, and those back with it."""
        near = np.einsum("id,ijd->ij", self.x[batch], self.x[found])
        near[(found == batch[:, None]) | (found < 0)] = -2
        order = np.argsort(-near, axis=1)[:, : 2 * _DEGREE]
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        x = self.x[found]
        between = np.einsum("ijd,ikd->ijk", x, x)
        kept = np.zeros(found.shape, dtype=bool)
        for j in range(found.shape[1]):
            hidden = (between[:, j] > near[:, j, None]) & kept
            kept[:, j] = ~hidden.any(axis=1) & (near[:, j] > -2)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :_DEGREE]
        chosen = np.where(np.take_along_axis(near, order, 1) > -2, np.take_along_axis(found, order, 1), -1)
        links[batch, : chosen.shape[1]] = chosen
        # Back links replace a neighbour at random when a node has no free place.
        a, b = np.repeat(batch, chosen.shape[1]), chosen.ravel()
        a, b = a[b >= 0], b[b >= 0]
        free = (links[b] < 0).any(axis=1)
        place = np.where(free, np.argmax(links[b] < 0, axis=1), np.random.default_rng(len(a)).integers(_DEGREE // 2, _DEGREE, len(b)))
        new = ~(links[b] == a[:, None]).any(axis=1)
        links[b[new], place[new]] = a[new]

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a search from ``entry`` meets, nearest first, and their cosines; -1 pads."""
        m = len(queries)
        rows = np.arange(m)[:, None]
        seen = np.zeros((m, len(self.x) + 1), dtype=bool)
        beam = np.full((m, width), -1, dtype=np.int64)
        near = np.full((m, width), -2.0, dtype=np.float32)
        open_ = np.zeros((m, width), dtype=bool)
        new = entry
        active = np.arange(m)
        while len(active):
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            seen[:, -1] = False
            cosine = np.matmul(self.x[new], queries[active][:, :, None])[:, :, 0]
            cosine[new < 0] = -2
            everything = np.concatenate([near[active], cosine], axis=1)
            top = np.argpartition(-everything, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(everything, top, 1)
            beam[active] = np.take_along_axis(np.concatenate([beam[active], new], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], new >= 0], axis=1), top, 1)
            active = active[open_[active].any(axis=1)]
            if not len(active):
                break
            steps = max(2, width // 16)
            best = np.argsort(np.where(open_[active], -near[active], 3), axis=1)[:, :steps]
            going = np.take_along_axis(open_[active], best, 1)
            nodes = np.where(going, np.take_along_axis(beam[active], best, 1), -1)
            open_[active[:, None], best] = False
            new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1).astype(np.int64)
        order = np.argsort(-near, axis=1)
        return beam[rows, order], near[rows, order]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        top = self.levels[0][0]
        entry = top[np.random.default_rng(_SEED).integers(0, len(top), (len(queries), 4))]
        for _, links in self.levels[:-1]:
            entry, _ = self._beam(links, queries, entry, 8)
        return self._beam(self.levels[-1][1], queries, entry, width)


def linked(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query row, vector) pairs of unit vectors whose cosine, in double precision, is ``least`` or more."""
    audit = np.random.default_rng(_SEED).permutation(len(queries))[:_AUDITED]
    true = (queries[audit] @ vectors.T >= least).sum()
    width = _BEAM
    while width < len(vectors):
        if len(_range_search(graph, vectors, queries[audit], least, width)[0]) >= _RECALL * true:
            break
        width *= 2
    return _range_search(graph, vectors, queries, least, width)


def _range_search(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float, width: int):
    single = queries.astype(np.float32)
    rows, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = np.arange(len(queries))
    while len(todo):
        wider = [np.zeros(0, np.int64)]
        width = min(width, len(vectors))
        at_once = max(8, _AT_ONCE * _BEAM // width)
        for i in range(0, len(todo), at_once):
            part = todo[i : i + at_once]
            found, near = graph.search(single[part], width)
            near = near >= least - 1e-4
            full = near.all(axis=1) & (width < len(vectors))
            wider.append(part[full])
            a, b = np.nonzero(near & ~full[:, None])
            a, b = part[a], found[a, b]
            exact = np.einsum("ij,ij->i", queries[a], vectors[b]) >= least
            rows.append(a[exact])
            others.append(b[exact])
        todo = np.concatenate(wider)
        width *= 2
    return np.concatenate(rows), np.concatenate(others)


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1)[:, None]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The graph of every shard from its rows (shard, id, copies, vector)."""
    received = [b for b in batches if b.num_rows]
    if not received:
        return
    rows = pa.Table.from_batches(received).combine_chunks()
    shard, ids, copies = (rows[c].to_numpy() for c in ("shard", "id", "copies"))
    vectors = _unit(rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
    for number in np.unique(shard):
        own = np.flatnonzero(shard == number)
        graph = Graph(vectors[own].astype(np.float32))
        yield packed((ids[own], copies[own], vectors[own], graph), int(number))


def _search(least: float):
    """For each linked vector the number of its links in a shard, and the smallest id that it is tied to there."""

    def run(shard, block: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        ids, copies, vectors, graph = shard
        q_ids, queries = block
        a, b = linked(graph, vectors, _unit(queries), least)
        apart = q_ids[a] != ids[b]
        a, b = a[apart], b[apart]
        names, places = np.unique(np.concatenate([q_ids[a], ids[b]]), return_inverse=True)
        labels, found = np.arange(len(names)), np.zeros(len(names), dtype=np.int64)
        join_labels(labels, places[: len(a)], places[len(a) :])
        np.add.at(found, places[: len(a)], copies[b])
        return pa.RecordBatch.from_pydict({"id": names, "tied_to": names[labels], "found": found})

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float, shard_rows: int = 50_000) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors`` (id: long, vector: array of numbers).

    Vectors link if the cosine between them is ``least`` or more; n_links
    counts a vector's links, component_id is the smallest id reachable by
    links, the vector's own included.  No link below ``least`` is made; of the
    others the search finds nearly all (see ``linked``).  Vectors that are
    null, zero, or hold a null or non-finite component link with nothing;
    shorter ones count as filled with zeros.  Equal vectors are searched for
    once.  A shard and its graph must fit a task, so there are as many shards as
    it takes to hold about ``shard_rows`` vectors each, and at least four.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    takes_part = F.coalesce(usable("vector") & (length > 0) & F.col("id").isNotNull(), F.lit(False))
    vectors = vectors.select(F.col("id").cast("long"), "vector")
    good, _ = padded(vectors.where(takes_part), "vector")
    good = stored(good, "vectors")
    distinct = good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    shards = max(4, -(-distinct.count() // shard_rows))
    distinct = distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    graphs = stored(distinct.repartitionById(shards, "shard").mapInArrow(_build, BLOCKS), "graphs")
    queries = stored(as_visitors(pack_blocks(distinct, _QUERY_ROWS)), "queries")
    found = stored(meet(graphs, queries, shards, _search(least), "id long, tied_to long, found long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("found").alias("found"))
    groups = components(found.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    classes = (
        distinct.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    alone = vectors.where(~takes_part).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return good.join(classes, "vector").select("id", "n_links", "component_id").union(alone)
