"""Packing token pieces into training sequences by minimum bin slack.

A piece fills a sequence by its length alone, so the packing is planned on the
number of pieces of each length: at most ``capacity`` numbers, however large
the corpus.  For each sequence the longest piece left is set, and a subset-sum
search over the lengths still available (the reachable sums are the bits of
one integer) finds the fullest combination beside it.  That combination is
removed as often as the supply lasts.  The pieces then look up their places by
their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import in_parts, offsets_of, stored, without
from tessera.llm.tokens import encode_texts

_RANK_BITS = 44
#: Bytes of text encoded together; more of them share more words but take more memory.
_TEXT_AT_ONCE = 1 << 22


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of every document of ``docs`` (doc_id, text).

    A document is its token ids and ``end_id``; one longer than ``capacity``
    is cut into pieces of that length, the last of which may be shorter.  A
    null or empty text is one piece that holds ``end_id`` alone; a repeated
    row gives its pieces again.  Columns: doc_id, piece (from 0), start (ids of
    the document before it), length, ids_crc32 (of its little-endian unsigned
    32-bit ids).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, _TEXT_AT_ONCE):
            ids, ends = encode_texts(batch.column("text"), tokenizer)
            totals = np.diff(ends) + 1
            pieces = -(-totals // capacity)
            first = offsets_of(pieces)
            number = np.arange(first[-1]) - np.repeat(first[:-1], pieces)
            start = number * capacity
            length = np.minimum(np.repeat(totals, pieces) - start, capacity)
            crcs = np.empty(len(number), dtype=np.int64)
            row = 0
            for i, total in enumerate(totals):
                content = np.append(ids[ends[i] : ends[i + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                for s in range(0, total, capacity):
                    crcs[row] = zlib.crc32(content[s : s + capacity])
                    row += 1
            doc = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(totals)), pieces)))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(crcs)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass
class Plan:
    """Places for pieces, by length and rank: one entry per length and kind of sequence, sorted by ``key``."""

    key: np.ndarray
    first_rank: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the pieces with these lengths and ranks."""
        i = np.searchsorted(self.key, (length << _RANK_BITS) | rank, side="right") - 1
        turn = rank - self.first_rank[i]
        return self.first_sequence[i] + turn // self.copies[i], self.offset[i] + turn % self.copies[i] * length


def _fullest(supply: list[tuple[int, int]], room: int) -> dict[int, int]:
    """Copies of each length in the fullest combination of at most ``room``; ``supply`` has (length, count), longest first."""
    reached = [1]
    used = []
    within = (1 << (room + 1)) - 1
    for length, count in supply:
        if length > room:
            continue
        sums, left, step = reached[-1], min(count, room // length), 1
        while left:
            step = min(step, left)
            sums |= (sums << (step * length)) & within
            left -= step
            step *= 2
        reached.append(sums)
        used.append(length)
        if sums >> room:
            break
    total = reached[-1].bit_length() - 1
    chosen: dict[int, int] = {}
    for length, before in zip(reversed(used), reversed(reached[:-1])):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Plan:
    """Places for ``counts[length]`` pieces of each length in as few sequences as the search finds."""
    left = {length: counts[length] for length in sorted(counts, reverse=True)}
    if left and max(left) > capacity:
        raise ValueError(f"a piece of length {max(left)} exceeds the capacity of {capacity}")
    taken = dict.fromkeys(left, 0)
    rows = []
    sequence = 0
    while left:
        longest = next(iter(left))
        supply = [(length, n - (length == longest)) for length, n in left.items()]
        content = _fullest([x for x in supply if x[1]], capacity - longest)
        content[longest] = content.get(longest, 0) + 1
        times = min(left[length] // n for length, n in content.items())
        offset = 0
        for length, n in content.items():
            rows.append((length << _RANK_BITS | taken[length], taken[length], n, sequence, offset))
            offset += n * length
            taken[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return Plan(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and each row's rank among the task's rows of equal length."""
    seen: dict[int, int] = {}
    task = TaskContext.get().partitionId()
    for batch in batches:
        length = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)
        order = np.argsort(length, kind="stable")
        values, starts, sizes = np.unique(length[order], return_index=True, return_counts=True)
        before = np.array([seen.get(v, 0) for v in values.tolist()], dtype=np.int64)
        rank = np.empty(len(length), dtype=np.int64)
        rank[order] = np.arange(len(length)) + np.repeat(before - starts, sizes)
        seen.update(zip(values.tolist(), (before + sizes).tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(rank)],
            names=[*batch.schema.names, "_task", "_rank"],
        )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with a place for each: sequence_id and offset, gapless from 0 in every sequence.

    ``pieces`` needs an integer column ``length``; its other columns are kept,
    but for those named like a column added here.  No sequence holds more than
    ``capacity`` and no piece is cut; a longer one is an error.  A piece whose
    length is null or below 1 takes no room: its place is null.
    """
    pieces = without(pieces, ["sequence_id", "offset", "_task", "_rank"]).withColumn("length", F.col("length").cast("long"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = stored(pieces.mapInArrow(_ranked, f"{fields}, _task int, _rank long"), "pieces")
    counts = ranked.where("length > 0").groupBy("length", "_task").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = ranked.sparkSession.sparkContext.broadcast(plan_sequences(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            real = length > 0
            sequence, offset = np.zeros((2, len(length)), dtype=np.int64)
            sequence[real], offset[real] = plan.value.places(length[real], rank[real])
            kept = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence, mask=~real), pa.array(offset, mask=~real)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    placed = ranked.join(before, ["length", "_task"], "left").select(
        *pieces.columns, (F.col("_rank") + F.coalesce("_before", F.lit(0))).alias("_rank")
    )
    return placed.mapInArrow(place, f"{fields}, sequence_id long, offset long")
