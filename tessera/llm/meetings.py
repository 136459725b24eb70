"""Every block of queries meets every large object, each of which is read once.

An object here is what a task builds once and uses for many queries, such as
the search tree of a shard.  The object goes to a partition of its own, ahead
of the query blocks, so the task loads it and then takes the blocks one by one.
What is shuffled grows with queries x objects; objects travel once per slice.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "number long, content binary"


def packed(content: object, number: int = 0) -> pa.RecordBatch:
    """A row of BLOCKS with any content."""
    return pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int64()), "content": [pickle.dumps(content)]})


def meet(
    objects: DataFrame, visitors: DataFrame, n_objects: int, run: Callable[[object, object], pa.RecordBatch | None], result: str
) -> DataFrame:
    """Rows that ``run(object, visitor)`` makes of each pair of rows of ``objects`` and ``visitors``.

    Both have the columns of BLOCKS; ``objects`` are numbered from 0 to
    ``n_objects`` - 1.  A visitor with a number in a column ``visits`` meets
    only so many of them, from the first on.  Where there are fewer objects
    than the cluster has cores, the visitors of each are dealt to several tasks.
    """
    slices = max(1, -(-objects.sparkSession.sparkContext.defaultParallelism // max(1, n_objects)))
    own = (F.col("number") * slices).cast("int")
    first = objects.select(F.explode(F.sequence(own, own + slices - 1)).alias("task"), F.lit(0).alias("turn"), "content")
    turn = F.pmod(F.xxhash64("number"), F.lit(slices)).cast("int")
    visits = F.col("visits") if "visits" in visitors.columns else F.lit(max(n_objects, 1))
    places = F.slice(F.sequence(F.lit(0), F.lit(max(n_objects, 1) - 1)), F.lit(1), visits.cast("int"))
    tasks = F.transform(places, lambda place: place * slices + turn)
    then = visitors.select(F.explode(tasks).alias("task"), F.lit(1).alias("turn"), "content")
    dealt = first.union(then).repartitionById(max(n_objects, 1) * slices, "task").sortWithinPartitions("turn")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for turn, content in zip(batch.column("turn").to_pylist(), batch.column("content")):
                if turn == 0:
                    held = pickle.loads(content.as_buffer())
                elif held is not None:
                    found = run(held, pickle.loads(content.as_buffer()))
                    if found is not None and found.num_rows:
                        yield found

    return dealt.select("turn", "content").mapInArrow(work, result)
