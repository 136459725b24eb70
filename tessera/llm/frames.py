"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage: later jobs and retries after a lost executor read the
    files instead of repeating the work.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without columns that would clash with ``names``, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def ragged_take(flat: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``index`` of the ragged array ``(flat, offsets)``, as a new ragged array."""
    lengths = (offsets[1:] - offsets[:-1])[index]
    ends = np.zeros(len(index) + 1, dtype=np.int64)
    np.cumsum(lengths, out=ends[1:])
    source = np.repeat(offsets[:-1][index] - ends[:-1], lengths)
    source += np.arange(ends[-1], dtype=np.int64)
    return flat[source], ends


def offsets_of(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Start of each row of a ragged array, and the end of the last."""
    ends = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=ends[1:])
    return ends


def in_parts(batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the column ``text`` of each holds about ``most_bytes`` at most, or a single row.

    Python workers serve many tasks; at the end the memory that this one no
    longer needs goes back to the system.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()
