"""Positional numbering within groups that stays balanced under hot groups.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task, so a group holding a third of the table becomes a third of the work
in a single task.  ``number_within`` gives the same numbers without that:

1. a global sort on ``(g, o)``; Spark's range partitioner samples the keys, so
   one large group is spread over many partitions;
2. one vectorised pass per partition (Arrow batches, no per-row Python) numbers
   each run of equal ``g`` locally and marks the partition's first and last rows;
3. the numbered rows are checkpointed to the shared checkpoint folder, so the
   sort and the pass run once and the lineage is cut;
4. a running sum over the first/last rows -- at most two per partition, so
   their size is bounded by the partition count, not the data -- gives each
   partition the count of rows its first group already had in earlier ones;
5. that small table is broadcast and added to the local numbers.

The result equals ``row_number()`` over ``(g, o)`` whenever ``o`` orders the
rows of a group totally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

_PID = "_np_pid"
_RUN = "_np_run"
_FIRST = "_np_first_run"
_EDGE = "_np_edge"
_FIRST_ROW = 1
_LAST_ROW = 2


def _same_as_previous(keys: list[pa.Array]) -> np.ndarray:
    """For rows 1..n-1: is the group key equal to the previous row's (nulls equal)?"""
    n = len(keys[0]) if keys else 0
    same = np.ones(max(n - 1, 0), dtype=bool)
    for arr in keys:
        cur, prev = arr.slice(1), arr.slice(0, n - 1)
        eq = pc.fill_null(pc.equal(cur, prev), False)
        both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
        same &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    return same


def _row_key(keys: list[pa.Array], i: int) -> tuple:
    return tuple(arr[i].as_py() for arr in keys)


def _number_runs(group_cols: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key = None
        carry = 0
        first_run_open = True
        started = False
        pending: tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray] | None = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(c) for c in group_cols]
            new_run = np.empty(n, dtype=bool)
            new_run[1:] = ~_same_as_previous(keys)
            new_run[0] = (not started) or (_row_key(keys, 0) != prev_key)
            idx = np.arange(n, dtype=np.int64)
            starts = np.maximum.accumulate(np.where(new_run, idx, -1))
            runs = np.where(starts >= 0, idx - starts + 1, carry + idx + 1)
            started_here = np.cumsum(new_run)
            if not started:
                in_first = started_here == 1
            elif first_run_open:
                in_first = started_here == 0
            else:
                in_first = np.zeros(n, dtype=bool)
            edge = np.zeros(n, dtype=np.int8)
            if not started:
                edge[0] |= _FIRST_ROW
            if pending is not None:
                yield _emit(*pending)
            pending = (batch, runs, in_first, edge)
            first_run_open = first_run_open and bool(in_first[-1])
            started = True
            prev_key = _row_key(keys, n - 1)
            carry = int(runs[-1])
        if pending is not None:
            batch, runs, in_first, edge = pending
            edge[-1] |= _LAST_ROW
            yield _emit(batch, runs, in_first, edge)

    return run


def _emit(batch: pa.RecordBatch, runs: np.ndarray, in_first: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
    cols = list(batch.columns) + [pa.array(runs, pa.int64()), pa.array(in_first, pa.bool_()), pa.array(edge, pa.int8())]
    names = list(batch.schema.names) + [_RUN, _FIRST, _EDGE]
    return pa.RecordBatch.from_arrays(cols, names=names)


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    out_col: str = "position",
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group.

    ``order`` must order the rows of each group totally (add a unique column
    as the last key), otherwise positions among equal rows are arbitrary.
    The output keeps all input columns and is range-partitioned by
    ``(group_cols, order)``.
    """
    if not group_cols:
        raise ValueError("number_within needs at least one group column")
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + order_exprs
    ordered = df.orderBy(*sort_keys).withColumn(_PID, F.spark_partition_id())
    schema = T.StructType(
        ordered.schema.fields
        + [
            T.StructField(_RUN, T.LongType(), False),
            T.StructField(_FIRST, T.BooleanType(), False),
            T.StructField(_EDGE, T.ByteType(), False),
        ]
    )
    checkpoint_root(df.sparkSession)
    marked = ordered.mapInArrow(_number_runs(list(group_cols)), schema).checkpoint(eager=True)

    # At most two rows per partition.  A partition's first group continues the runs that ended earlier partitions.
    both = F.array(F.lit(_FIRST_ROW), F.lit(_LAST_ROW))
    edge = F.col(_EDGE).cast("int")
    edges = marked.where(F.col(_EDGE) > 0).select(
        _PID, *group_cols, _RUN, F.explode(F.when(edge == _FIRST_ROW + _LAST_ROW, both).otherwise(F.array(edge))).alias("_np_kind")
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_PID, "_np_kind")
    ended = F.sum(F.when(F.col("_np_kind") == _LAST_ROW, F.col(_RUN))).over(earlier)
    carry = (
        edges.select(F.col(_PID).alias("_np_p"), "_np_kind", ended.alias("_np_carry"))
        .where(F.col("_np_kind") == _FIRST_ROW)
        .drop("_np_kind")
    )
    numbered = marked.join(F.broadcast(carry), marked[_PID] == carry["_np_p"], "left")
    position = F.col(_RUN) + F.when(F.col(_FIRST), F.coalesce(F.col("_np_carry"), F.lit(0))).otherwise(F.lit(0))
    return numbered.withColumn(out_col, position).drop(_PID, _RUN, _FIRST, _EDGE, "_np_p", "_np_carry")
