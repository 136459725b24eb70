"""Loading text records into a typed table by appending.

Each field is converted with a ``try_`` conversion, so text that does not
convert becomes null instead of failing the job.  A row whose non-null text
failed to convert goes to a reject table with the reason; every other row is
appended to the typed table, which Spark creates on the first append.
Nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def date_from_text(fmt: str = "yyyy-MM-dd"):
    return lambda c: F.try_to_date(c, fmt)


def cast_from_text(dtype: str):
    return lambda c: F.trim(c).try_cast(dtype)


def as_text(c: Column) -> Column:
    return c


def convert(text_rows: DataFrame, converters: Mapping[str, object]) -> DataFrame:
    """Typed columns plus ``__reject`` (names of fields whose text did not convert, or null)."""
    typed = [converters[c](F.col(c)).alias(c) for c in converters]
    failed = [F.when(F.col(c).isNotNull() & converters[c](F.col(c)).isNull(), F.lit(c)) for c in converters]
    reason = F.concat_ws(",", *failed)
    return text_rows.select(*typed, F.when(reason != "", reason).alias("__reject"), *[F.col(c).alias(f"__text_{c}") for c in converters])


def append_typed(
    spark: SparkSession, text_rows: DataFrame, converters: Mapping[str, object], table: str, rejects: str
) -> DataFrame:
    """Append converted rows to ``table`` and failed rows (as text, with ``reason``) to ``rejects``.

    The converted batch is checkpointed once so both writes read the same
    rows without converting twice.  Returns the typed table as it now is.
    """
    checkpoint_root(spark)
    converted = convert(text_rows, converters).checkpoint(eager=True)
    good = converted.where(F.col("__reject").isNull()).select(*converters)
    bad = converted.where(F.col("__reject").isNotNull()).select(
        *[F.col(f"__text_{c}").alias(c) for c in converters], F.col("__reject").alias("reason")
    )
    good.write.mode("append").parquet(table)
    bad.write.mode("append").parquet(rejects)
    return spark.read.parquet(table)
