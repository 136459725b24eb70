"""Vectors in packed blocks, so that tasks compare matrices rather than rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.meetings import BLOCKS, packed

_BLOCK = "block long, size int, norm double, ids binary, values binary"


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    off = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, off)


def padded(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``vectors`` as doubles of one width, shorter ones filled with zeros, and that width."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    filled = F.concat(F.col(column).cast("array<double>"), F.array_repeat(F.lit(0.0), width - F.size(column)))
    return vectors.withColumn(column, filled), width


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The partitions of ``vectors`` (id, vector) cut into blocks of at most ``rows`` vectors, in their order.

    ``norm`` is the length of the longest vector of a block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("id").to_numpy()
            values = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            for i in range(0, len(ids), rows):
                part = values[i : i + rows]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": [number],
                        "size": pa.array([len(part)], pa.int32()),
                        "norm": [float(np.linalg.norm(part, axis=1).max())],
                        "ids": [ids[i : i + rows].tobytes()],
                        "values": [np.ascontiguousarray(part).tobytes()],
                    }
                )
                number += 1

    return vectors.select(F.col("id").cast("long"), "vector").mapInArrow(run, _BLOCK)


def unpack(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    names = np.frombuffer(ids, dtype=np.int64)
    return names, np.frombuffer(values, dtype=np.float64).reshape(len(names), -1)


def as_visitors(blocks: DataFrame) -> DataFrame:
    """Packed blocks as rows that ``meetings.meet`` takes for visitors: the ids and vectors of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield packed(unpack(r["ids"], r["values"]), r["block"])

    return blocks.select("block", "ids", "values").mapInArrow(run, BLOCKS)
