"""Running aggregates kept across restarts, written as a change log.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose totals changed.  Each micro-batch is written to its own folder
``batch_id=<n>/attempt=<t>``; a replayed batch (after a failure) gets a new,
later attempt and nothing is deleted.  The current result is, per key, the row
of the latest batch, taking the latest attempt of each batch -- the replay that
completed.  The aggregation state lives in the checkpoint, so a restarted
stream continues its running totals.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import table_path


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of dataset ``base`` read as an append-only stream of its files."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_changes(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={attempt_id()}")

    return write


def run_changelog(
    aggregated: DataFrame, out: str, checkpoint: str, query_name: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation until all available input is processed (``availableNow``)."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_changes(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def latest_attempts(spark: SparkSession, out: str) -> DataFrame:
    """All rows of the change log, keeping for each batch only its latest attempt."""
    changes = spark.read.parquet(out)
    chosen = changes.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # one row per micro-batch: bounded by the number of batches, not by the data
    return changes.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi")


def current_view(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The latest value of every key in the change log."""
    changes = latest_attempts(spark, out)
    values = [c for c in changes.columns if c not in (*keys, "batch_id", "attempt")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
