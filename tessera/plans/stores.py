"""The store dimension, loaded from raw lines of the store and region files.

Both files are comma-separated text with quoted fields, US dates and a header
that may stand anywhere.  A line is loaded if it has all its fields, an own id,
whole numbers where numbers belong and dates that exist.  The others go to a
quarantine table with their file and line number, so that they can be mended
and loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_quoted
from tessera.session import new_work_dir
from tessera.sources.tables import read_tables

# Fields of each file in order, with their types; the first is the row's own id.
STORE_FIELDS = {
    "store_id": "bigint", "region_id": "bigint", "store_type": "string", "store_name": "string",
    "store_street_address": "string", "store_city": "string", "store_state": "string", "store_country": "string",
    "store_phone": "string", "first_opened_date": "date", "last_remodel_date": "date", "total_sqft": "bigint",
    "grocery_sqft": "bigint",
}
REGION_FIELDS = {"region_id": "bigint", "sales_district": "string", "sales_region": "string"}
DATE_FORMAT = "M/d/yyyy"


def _typed(text: Column, kind: str) -> Column:
    if kind == "date":
        return F.try_to_date(text, DATE_FORMAT)
    if kind == "bigint":
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return text


def typed_lines(lines: DataFrame, file: str, fields: dict[str, str]) -> DataFrame:
    """``file``, ``line_no``, ``line``, ``valid`` and the typed ``fields`` of a file's data lines."""
    content = F.regexp_replace("line", r"\r\z", "")
    parts = lines.where((F.col("file") == file) & (content != ",".join(fields))).select(
        "file", "line_no", "line", split_quoted(content, ",").alias("parts")
    )
    text = {name: F.nullif(F.get("parts", F.lit(i)), F.lit("")) for i, name in enumerate(fields)}
    valid = (F.size("parts") == len(fields)) & text[next(iter(fields))].isNotNull()
    for name, kind in fields.items():
        valid &= text[name].isNull() | _typed(text[name], kind).isNotNull()
    return parts.select("file", "line_no", "line", valid.alias("valid"), *[_typed(text[n], k).alias(n) for n, k in fields.items()])


def latest(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Of the valid rows with the same own id, the one that stands last in the file."""
    own_id, *others = fields
    last = rows.where("valid").groupBy(own_id).agg(F.max_by(F.struct(*others), "line_no").alias("last"))
    return last.select(own_id, "last.*")


def store_dimension(lines: DataFrame) -> DataFrame:
    """One typed row per store with the district and region of its region id."""
    stores = latest(typed_lines(lines, "stores", STORE_FIELDS), STORE_FIELDS)
    regions = latest(typed_lines(lines, "regions", REGION_FIELDS), REGION_FIELDS)
    return stores.join(regions, "region_id", "left").select(*STORE_FIELDS, "sales_district", "sales_region")


def quarantined(lines: DataFrame) -> DataFrame:
    """File, number and text of the lines that can't be loaded."""
    files = typed_lines(lines, "stores", STORE_FIELDS), typed_lines(lines, "regions", REGION_FIELDS)
    bad = [f.where(~F.col("valid")).select("file", "line_no", "line") for f in files]
    return bad[0].union(bad[1])


def load_stores(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the dimension to the folder ``table`` and bad lines to ``quarantine``; returns the dimension as stored."""
    quarantined(lines).write.parquet(quarantine)
    store_dimension(lines).write.parquet(table)
    return lines.sparkSession.read.parquet(table)


def store_dimension_load(spark: SparkSession, base: str) -> DataFrame:
    (lines,) = read_tables(spark, base, "dimension_lines")
    return load_stores(lines, new_work_dir(spark, "store-dimension"), new_work_dir(spark, "store-quarantine"))
