"""Property-sale cleaning as one lazy Spark plan written once.

Steps, in the order that matters (the filled address is part of the
duplicate key):

1. backfill a missing ``PropertyAddress`` from the smallest non-null address
   of the same parcel (a partially aggregated ``min`` joined back);
2. drop duplicate sales -- equal parcel, filled address, price, date and
   legal reference -- keeping the smallest ``UniqueID`` (a ``min_by``
   aggregate, so large groups of copies are combined map-side);
3. convert the sale date, split both addresses, recode ``SoldAsVacant`` and
   drop the source columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import part_from_right, percent, split_first, standardize_date
from tessera.operators.cleaning import backfill, drop_duplicates_keep_first, find_duplicates, recode
from tessera.operators.positions import number_within
from tessera.session import new_work_dir
from tessera.sources.tables import read_tables

DUPLICATE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
VACANCY_RECODE = {"Yes": "Y", "No": "N"}
DROPPED = ["SaleDate", "OwnerAddress", "PropertyAddress", "TaxDistrict"]
CLEAN_COLUMNS = [
    "UniqueID", "ParcelID", "LandUse", "SalePrice", "LegalReference", "SoldAsVacant", "OwnerName", "Acreage",
    "YearBuilt", "SaleDateConverted", "PropertyStreetAddress", "PropertyCity", "OwnerStreetAdress", "OwnerCity",
    "OwnerState",
]


def backfilled(housing: DataFrame) -> DataFrame:
    return backfill(housing, "ParcelID", "PropertyAddress")


def clean(housing: DataFrame) -> DataFrame:
    rows = drop_duplicates_keep_first(backfilled(housing), DUPLICATE_KEY, "UniqueID")
    street, city = split_first("PropertyAddress", ",")
    return rows.select(
        "UniqueID", "ParcelID", "LandUse", "SalePrice", "LegalReference",
        recode("SoldAsVacant", VACANCY_RECODE).alias("SoldAsVacant"),
        "OwnerName", "Acreage", "YearBuilt",
        standardize_date("SaleDate").alias("SaleDateConverted"),
        street.alias("PropertyStreetAddress"),
        city.alias("PropertyCity"),
        part_from_right("OwnerAddress", 3).alias("OwnerStreetAdress"),
        part_from_right("OwnerAddress", 2).alias("OwnerCity"),
        part_from_right("OwnerAddress", 1).alias("OwnerState"),
    )


def address_donors(housing: DataFrame) -> DataFrame:
    """Pairs (a, b) of sales of the same parcel where a lacks its address."""
    a = housing.where(F.col("ParcelID").isNotNull() & F.col("PropertyAddress").isNull()).select(
        F.col("UniqueID").alias("a_UniqueID"), "ParcelID", F.col("PropertyAddress").alias("__a_addr")
    )
    b = housing.where(F.col("ParcelID").isNotNull()).select(
        F.col("UniqueID").alias("b_UniqueID"), "ParcelID", F.col("PropertyAddress").alias("b_PropertyAddress")
    )
    pairs = a.join(b, "ParcelID", "inner").where(F.col("a_UniqueID") != F.col("b_UniqueID"))
    return pairs.select(
        "a_UniqueID", "ParcelID", "b_UniqueID", "b_PropertyAddress",
        F.coalesce(F.col("__a_addr"), F.col("b_PropertyAddress")).alias("filled"),
    )


def resales(housing: DataFrame) -> DataFrame:
    """Every sale of a parcel but its first, beside the sale before it.

    A parcel's sales are numbered by date and each meets the one numbered
    before, so that a parcel with very many sales is spread over many tasks.
    """
    known = backfilled(housing.where(F.col("ParcelID").isNotNull()).select("UniqueID", *DUPLICATE_KEY))
    sales = known.groupBy(*DUPLICATE_KEY).agg(F.min("UniqueID").alias("UniqueID"))
    dated = sales.select("ParcelID", "UniqueID", "SaleDate", F.col("SalePrice").alias("price"))
    numbered = number_within(dated, ["ParcelID"], [F.col("SaleDate").asc(), F.col("UniqueID").asc()], "place")
    numbered = numbered.withColumn("sale_date", standardize_date("SaleDate"))
    before = numbered.select(
        "ParcelID", (F.col("place") + 1).alias("place"), F.col("UniqueID").alias("previous_id"),
        F.col("sale_date").alias("previous_date"), F.col("price").alias("previous_price"),
    )
    gain = F.col("price") - F.col("previous_price")
    return numbered.join(before, ["ParcelID", "place"], "inner").select(
        "ParcelID", "UniqueID", "sale_date", "price", "previous_id", "previous_date", "previous_price",
        F.datediff("sale_date", "previous_date").alias("days_held"),
        gain.alias("gain"),
        percent(gain, "previous_price").alias("gain_percent"),
    )


def duplicates(housing: DataFrame) -> DataFrame:
    rows = backfilled(housing).select("UniqueID", *DUPLICATE_KEY)
    return find_duplicates(rows, DUPLICATE_KEY, "UniqueID", "rn").select(
        "UniqueID", "ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference", "rn"
    )


def price_by_city_year(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.select(
            F.ltrim("PropertyCity").alias("city"), F.year("SaleDateConverted").alias("year"), "SalePrice"
        )
        .groupBy("city", "year")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("SalePrice").alias("total_price"),
            F.max("SalePrice").alias("max_price"),
        )
    )


def price_quantiles(housing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of sale price per land use.

    ``percentile_approx`` keeps a bounded summary per group; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("SalePrice", [0.5, 0.9], accuracy)
    return housing.where(F.col("SalePrice").isNotNull()).groupBy("LandUse").agg(q.alias("__q")).select(
        "LandUse", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90")
    )


def owner_addresses(housing: DataFrame) -> DataFrame:
    """Owner street, city and state of every sale, and how many of the three are missing.

    The parts are the third-from-last, second-from-last and last
    comma-separated pieces of ``OwnerAddress`` (spaces kept, empty pieces
    null), the same split the cleaning plan stores.  A narrow projection: no
    shuffle, and the scan reads two columns.
    """
    parts = [part_from_right("OwnerAddress", n) for n in (3, 2, 1)]
    missing = sum(F.when(p.isNull(), F.lit(1)).otherwise(F.lit(0)) for p in parts)
    return housing.select(
        "UniqueID", "OwnerAddress",
        parts[0].alias("OwnerStreetAdress"), parts[1].alias("OwnerCity"), parts[2].alias("OwnerState"),
        missing.cast("int").alias("missing_parts"),
    )


def vacant_counts(housing: DataFrame) -> DataFrame:
    stages = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("SoldAsVacant").alias("value")),
        F.struct(F.lit("after").alias("stage"), recode("SoldAsVacant", VACANCY_RECODE).alias("value")),
    )
    return housing.select(F.inline(stages)).groupBy("stage", "value").agg(F.count(F.lit(1)).alias("n"))


# -- jobs over a dataset folder ------------------------------------------------


def _housing(spark, base):
    return read_tables(spark, base, "housing")[0]


def housing_clean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the cleaned table to ``out`` (a new folder by default) and return it as read back.

    The input table is only read.
    """
    out = out or new_work_dir(spark, "housing-clean")
    clean(_housing(spark, base)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def housing_address_donors(spark: SparkSession, base: str) -> DataFrame:
    return address_donors(_housing(spark, base))


def housing_resales(spark: SparkSession, base: str) -> DataFrame:
    return resales(*read_tables(spark, base, "housing"))


def housing_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return duplicates(_housing(spark, base))


def housing_price_by_city_year(spark: SparkSession, base: str) -> DataFrame:
    return price_by_city_year(clean(_housing(spark, base)))


def housing_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return price_quantiles(_housing(spark, base))


def housing_owner_addresses(spark: SparkSession, base: str) -> DataFrame:
    return owner_addresses(_housing(spark, base))


def housing_vacant_counts(spark: SparkSession, base: str) -> DataFrame:
    return vacant_counts(_housing(spark, base))


# -- reference SQL (DuckDB, views named after the tables) ----------------------

_BACKFILLED = """
SELECT h.* REPLACE (coalesce(h.PropertyAddress, d.addr) AS PropertyAddress)
FROM housing h LEFT JOIN (SELECT ParcelID, min(PropertyAddress) AS addr FROM housing
                          WHERE ParcelID IS NOT NULL GROUP BY ParcelID) d ON h.ParcelID = d.ParcelID
"""

_NUMBERED = f"""
SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                             ORDER BY UniqueID) AS rn
FROM ({_BACKFILLED})
"""


def _part(n: int) -> str:
    return (
        f"CASE WHEN len(string_split(OwnerAddress, ',')) >= {n} "
        f"THEN nullif(string_split(OwnerAddress, ',')[len(string_split(OwnerAddress, ',')) - {n - 1}], '') END"
    )


CLEAN_SQL = f"""
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference,
       CASE WHEN SoldAsVacant = 'Yes' THEN 'Y' WHEN SoldAsVacant = 'No' THEN 'N' ELSE SoldAsVacant END AS SoldAsVacant,
       OwnerName, Acreage, YearBuilt, CAST(SaleDate AS DATE) AS SaleDateConverted,
       CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
            ELSE PropertyAddress END AS PropertyStreetAddress,
       CASE WHEN strpos(PropertyAddress, ',') > 0 THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END
         AS PropertyCity,
       {_part(3)} AS OwnerStreetAdress, {_part(2)} AS OwnerCity, {_part(1)} AS OwnerState
FROM ({_NUMBERED}) WHERE rn = 1
"""

ADDRESS_DONORS_SQL = """
SELECT a.UniqueID AS a_UniqueID, a.ParcelID, b.UniqueID AS b_UniqueID, b.PropertyAddress AS b_PropertyAddress,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS filled
FROM housing a JOIN housing b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""

DUPLICATES_SQL = f"""
SELECT UniqueID, ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference, CAST(rn AS INTEGER) AS rn
FROM ({_NUMBERED}) WHERE rn > 1
"""

PRICE_BY_CITY_YEAR_SQL = f"""
SELECT ltrim(PropertyCity) AS city, CAST(year(SaleDateConverted) AS INTEGER) AS year, count(*) AS sales,
       CAST(sum(SalePrice) AS DECIMAL(28,2)) AS total_price, max(SalePrice) AS max_price
FROM ({CLEAN_SQL}) GROUP BY 1, 2
"""

OWNER_ADDRESSES_SQL = f"""
SELECT UniqueID, OwnerAddress, {_part(3)} AS OwnerStreetAdress, {_part(2)} AS OwnerCity, {_part(1)} AS OwnerState,
       CAST(({_part(3)}) IS NULL AS INTEGER) + CAST(({_part(2)}) IS NULL AS INTEGER)
         + CAST(({_part(1)}) IS NULL AS INTEGER) AS missing_parts
FROM housing
"""

VACANT_COUNTS_SQL = """
SELECT 'before' AS stage, SoldAsVacant AS value, count(*) AS n FROM housing GROUP BY 2
UNION ALL
SELECT 'after', CASE WHEN SoldAsVacant = 'Yes' THEN 'Y' WHEN SoldAsVacant = 'No' THEN 'N' ELSE SoldAsVacant END,
       count(*) FROM housing GROUP BY 2
"""

RESALES_SQL = """
WITH f AS (SELECT UniqueID, ParcelID, SalePrice, SaleDate, LegalReference,
                  coalesce(PropertyAddress, min(PropertyAddress) OVER (PARTITION BY ParcelID)) AS PropertyAddress
           FROM housing WHERE ParcelID IS NOT NULL),
s AS (SELECT ParcelID, min(UniqueID) AS UniqueID, SaleDate, SalePrice AS price
      FROM f GROUP BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference),
p AS (SELECT ParcelID, UniqueID, CAST(SaleDate AS DATE) AS sale_date, price, lag(UniqueID) OVER w AS previous_id,
             CAST(lag(SaleDate) OVER w AS DATE) AS previous_date, lag(price) OVER w AS previous_price
      FROM s WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID))
SELECT *, CAST(sale_date - previous_date AS INTEGER) AS days_held, price - previous_price AS gain,
       CAST(price - previous_price AS DOUBLE) * 100 / nullif(CAST(previous_price AS DOUBLE), 0) AS gain_percent
FROM p WHERE previous_id IS NOT NULL
"""
