"""Table profiles: every column of every table with its type, row count and column count.

Column metadata comes from the schemas (bounded by the number of columns);
row counts are one aggregate per table, unioned into a single plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.tables import read_table

TABLES = [
    "purchases", "menu", "members", "invoice", "invoice_line", "track", "covid_deaths", "covid_vaccinations",
    "housing", "matches", "deliveries", "snapshot_lines",
]
# The different values of all columns are dealt to at least so many tasks, each of which holds its share in memory.
LEAST_PARTS = 200


def profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    columns = [
        (name, f.name, i + 1, f.dataType.simpleString(), len(df.schema.fields))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    meta = spark.createDataFrame(
        columns, "table_name string, column_name string, ordinal int, data_type string, column_count int"
    )
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return meta.join(counts, "table_name", "inner").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "column_count"
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each value occurs in each column of a batch; columns are named by their numbers."""
    for batch in batches:
        for name, cells in zip(batch.schema.names, batch.columns):
            found = pc.value_counts(cells)
            column = pa.array(np.full(len(found), int(name), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([column, found.field("values"), found.field("counts")], names=["column", "value", "n"])


def value_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column of ``tables`` its nulls, different values and most frequent value, all exact.

    Values are counted as text, batch by batch before the shuffle: a frequent
    value is shuffled once a batch only, and a task that reads a large file of
    different texts never holds them all.  The most frequent value is given for
    text columns only, ties to the smallest.
    """
    fields = [(name, f) for name, df in tables.items() for f in df.schema.fields]
    is_text = [f.dataType.simpleString() == "string" for _, f in fields]
    meta = spark.createDataFrame(
        [(i, name, f.name, is_text[i]) for i, (name, f) in enumerate(fields)], "column int, table_name string, column_name string, is_text boolean"
    )
    zero_is_zero = lambda f: F.col(f.name) + 0.0 if f.dataType.simpleString() in ("double", "float") else F.col(f.name)
    counts = None
    for table, df in tables.items():
        cells = df.select(*[zero_is_zero(f).cast("string").alias(str(i)) for i, (name, f) in enumerate(fields) if name == table])
        one = cells.mapInArrow(_count_batches, "column int, value string, n long")
        counts = one if counts is None else counts.unionByName(one)
    # dealt out first, else Spark would gather the values of each task before the shuffle too
    parts = max(LEAST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = counts.repartition(parts, "column", "value").groupBy("column", "value").agg(F.sum("n").alias("n"))
    counts = stored(counts, "value-counts")
    real = F.col("value").isNotNull()
    found = counts.groupBy("column").agg(
        F.sum(F.when(~real, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"), F.max(F.when(real, F.col("n"))).alias("top_count")
    )
    found = stored(found, "column-counts")
    texts = found.join(meta.where("is_text"), "column").select("column", F.col("top_count").alias("n"))
    # one smallest text per column without grouping, since grouping would sort the texts
    smallest = counts.where(real).join(F.broadcast(texts), ["column", "n"]).agg(
        F.count(F.lit(1)), *[F.min(F.when(F.col("column") == i, F.col("value"))).alias(str(i)) for i, text in enumerate(is_text) if text]
    )
    top_value = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("column") == i, F.col(str(i))) for i, text in enumerate(is_text) if text])
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return meta.join(found, "column", "left").crossJoin(F.broadcast(smallest)).select(
        "table_name", "column_name", none("nulls"), none("distinct_values"), none("top_count"), top_value.alias("top_value")
    )


def profile_columns(spark: SparkSession, base: str, names: Sequence[str] = (*TABLES, "chart_pages", "dimension_lines")) -> DataFrame:
    return value_profile(spark, {n: read_table(spark, base, n) for n in names})


def profile_tables(spark: SparkSession, base: str, names: Sequence[str] = tuple(TABLES)) -> DataFrame:
    return profile(spark, {n: read_table(spark, base, n) for n in names})


_DUCK_TYPE = """
CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'INTEGER' THEN 'int'
     WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(replace(data_type, ' ', '')) END
"""

PROFILE_TABLES_SQL = f"""
WITH c AS (SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal, {_DUCK_TYPE} AS data_type,
                  CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count
           FROM information_schema.columns WHERE table_name IN ({", ".join(f"'{t}'" for t in TABLES)})),
n AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)})
SELECT c.table_name, c.column_name, c.ordinal, c.data_type, n.row_count, c.column_count
FROM c JOIN n ON c.table_name = n.table_name
"""

_CELLS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"
    for t in (*TABLES, "chart_pages", "dimension_lines")
)
PROFILE_COLUMNS_SQL = f"""
WITH n AS (SELECT table_name, column_name, value, count(*) AS n FROM ({_CELLS}) GROUP BY ALL),
f AS (SELECT table_name, column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls, count(value) AS distinct_values,
             coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
             first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value FROM n GROUP BY ALL)
SELECT f.* EXCLUDE (top_value), CASE WHEN c.data_type = 'VARCHAR' THEN top_value END AS top_value
FROM f JOIN information_schema.columns c ON f.table_name = c.table_name AND f.column_name = c.column_name
"""
