"""The snapshot comparison as a job that can be stopped and restarted.

Progress is kept in a work folder, so a restart continues where the last run
stopped and finished work is not redone:

1. **prepare** -- the raw lines stream into a parsed, narrow table partitioned
   by a hash bucket of the key.  Structured Streaming's logs record which input
   files are done; lines added later are taken up by the next run.
2. **compare** -- one bucket after the other is paired (all rows of a key share
   a bucket) and written to ``report/upto=<n>/bucket=<b>``, where ``n`` is the
   last prepared batch.  A finished bucket is skipped by a restart, unless lines
   have arrived since.

Every write goes to a folder ``attempt=<t>`` of its own.  One that was broken
off is never read: it lacks the marker that Spark leaves at the end of a job.
Within a bucket the pairing uses the same balanced numbering as the one-shot
comparison, so a hot key is still spread over many tasks.

The bucket count follows the size of the input.  It is recorded in the work
folder on the first run and reused on every restart, since rows bucketed two
ways would split keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.diff import align_stored, compare
from tessera.plans.snapshots import KEY, MANDATORY, PAIR_ORDER, report_schema
from tessera.session import new_work_dir
from tessera.sources.snapshot import parse_lines
from tessera.sources.tables import table_path
from tessera.streaming.changelog import attempt_id, stream_table

BYTES_PER_BUCKET = 64 * 1024**3
FILES_PER_PREPARE_BATCH = 10_000
# Files per bucket and prepared batch: a bucket's rows are written by this many tasks.
PARTS_PER_BUCKET = 8

_TEXT_COLUMNS = list(dict.fromkeys([*KEY, *PAIR_ORDER[:-1], *MANDATORY]))
_PREPARED = f"snapshot string, line_no long, {', '.join(f'{c} string' for c in _TEXT_COLUMNS)}, bucket int"


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder), from the file system's metadata."""
    fs, p = _file_system(spark, path)
    return int(fs.getContentSummary(p).getLength())


def buckets_for(total_bytes: int, bytes_per_bucket: int = BYTES_PER_BUCKET) -> int:
    """Number of buckets for an input of ``total_bytes``."""
    return max(1, -(-total_bytes // bytes_per_bucket))


def _write(df: DataFrame, path: str, *partition_by: str) -> None:
    out = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    out.partitionBy(*partition_by).parquet(f"{path}/attempt={attempt_id()}")


def _finished(spark: SparkSession, path: str) -> dict[int, str]:
    """The latest finished attempt under each ``<name>=<number>`` of ``path``, by number."""
    literal = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    fs, pattern = _file_system(spark, f"{literal}/*=*/attempt=*/_SUCCESS")
    attempts = sorted(str(found.getPath().getParent()) for found in fs.globStatus(pattern) or [])
    return {int(a.split("/")[-2].split("=")[1]): a for a in attempts}


def _read_finished(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the latest finished attempts under ``path``."""
    empty = spark.createDataFrame([], schema)
    attempts = list(_finished(spark, path).values())
    if not attempts:
        return empty
    return spark.read.schema(empty.schema).option("basePath", path).parquet(*attempts).select(*empty.columns)


def _recorded_buckets(spark: SparkSession, work: str, buckets: int) -> int:
    """The bucket count of ``work``: the first one recorded there, else ``buckets`` (now recorded)."""
    path = f"{work}/settings"
    fs, p = _file_system(spark, path)
    if fs.exists(p):
        recorded = spark.read.schema("buckets int, attempt string").json(path)
        first = recorded.orderBy("attempt").select("buckets").first()
        if first is not None:
            return int(first.buckets)
    row = spark.createDataFrame([(buckets,)], "buckets int")
    row.write.mode("errorifexists").json(f"{path}/attempt={attempt_id()}")
    return buckets


def _prepare(spark: SparkSession, base: str, work: str, buckets: int, files_per_batch: int) -> None:
    def store(lines: DataFrame, batch_id: int) -> None:
        rows = parse_lines(lines).select("snapshot", "line_no", *_TEXT_COLUMNS).where(F.col("snapshot").isin("old", "new"))
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))
        # a bucket is written by a few tasks, not by every task that read lines of it
        dealt = rows.repartition("bucket", F.pmod(F.xxhash64("line_no"), F.lit(PARTS_PER_BUCKET)))
        _write(dealt, f"{work}/prepared/batch_id={batch_id}", "bucket")

    (
        stream_table(spark, base, "snapshot_lines", files_per_batch)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{work}/prepared-checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def compare_rows(rows: DataFrame) -> DataFrame:
    pairs = align_stored(rows, KEY, PAIR_ORDER, ["line_no", *MANDATORY])
    return compare(pairs, KEY, MANDATORY).drop("__old_missing", "__new_missing")


def _report_folder(spark: SparkSession, work: str) -> str:
    return f"{work}/report/upto={max(_finished(spark, f'{work}/prepared'), default=-1)}"


def _compare(spark: SparkSession, work: str, buckets: int, after_bucket: Callable[[int], None] | None) -> None:
    rows = _read_finished(spark, f"{work}/prepared", _PREPARED)
    folder = _report_folder(spark, work)
    done = _finished(spark, folder)
    for bucket in range(buckets):
        if bucket not in done:
            _write(compare_rows(rows.where(F.col("bucket") == bucket)), f"{folder}/bucket={bucket}")
            if after_bucket is not None:
                after_bucket(bucket)


def report(spark: SparkSession, work: str) -> DataFrame:
    """The report as far as it is finished: every pair once, over all lines prepared so far."""
    return _read_finished(spark, _report_folder(spark, work), report_schema(MANDATORY))


def diff_files_resumable(
    spark: SparkSession,
    base: str,
    work: str | None = None,
    buckets: int | None = None,
    after_bucket: Callable[[int], None] | None = None,
    files_per_prepare_batch: int = FILES_PER_PREPARE_BATCH,
) -> DataFrame:
    """Run (or resume) the comparison in ``work`` and return the report.

    A stop loses at most the bucket being compared, or the batch of at most
    ``files_per_prepare_batch`` input files being parsed.  ``buckets`` defaults
    to one per ``BYTES_PER_BUCKET`` of stored input; a resumed run keeps the
    count recorded by the first run of ``work``.  ``after_bucket`` is called
    with each bucket just finished (progress reporting); an exception raised
    there stops the job, and calling this function again with the same ``work``
    resumes it.  If lines were added to the table since, all buckets are
    compared again, as any of them may have changed.
    """
    work = work or new_work_dir(spark, "diff-resumable")
    buckets = _recorded_buckets(spark, work, buckets or buckets_for(stored_bytes(spark, table_path(base, "snapshot_lines"))))
    _prepare(spark, base, work, buckets, files_per_prepare_batch)
    _compare(spark, work, buckets, after_bucket)
    return report(spark, work)
