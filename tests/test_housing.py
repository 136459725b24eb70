"""Property-sale cleaning: SQL agreement, the address split rules and the quantile bound."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import part_from_right, split_first
from tessera.plans import housing
from tests.conftest import assert_same_rows, dataset, duck

CASES = [
    (housing.housing_clean, housing.CLEAN_SQL),
    (housing.housing_address_donors, housing.ADDRESS_DONORS_SQL),
    (housing.housing_duplicates, housing.DUPLICATES_SQL),
    (housing.housing_price_by_city_year, housing.PRICE_BY_CITY_YEAR_SQL),
    (housing.housing_vacant_counts, housing.VACANT_COUNTS_SQL),
    (housing.housing_owner_addresses, housing.OWNER_ADDRESSES_SQL),
    (housing.housing_resales, housing.RESALES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql):
    base = dataset(name)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_clean_keeps_schema(spark):
    got = housing.housing_clean(spark, dataset("sf0.001"))
    assert got.columns == housing.CLEAN_COLUMNS
    assert dict(got.dtypes)["SaleDateConverted"] == "date"


def test_address_splits(spark):
    df = spark.createDataFrame(
        [("1 ELM ST, TOWN", "1 ELM ST., TOWN, TN"), ("1 ELM ST", "TOWN, TN"), (None, None), ("A,", "X,,Y")],
        "p string, o string",
    )
    street, city = split_first("p")
    got = df.select(street, city, part_from_right("o", 3), part_from_right("o", 2), part_from_right("o", 1)).collect()
    assert [tuple(r) for r in got] == [
        ("1 ELM ST", " TOWN", "1 ELM ST.", " TOWN", " TN"),
        ("1 ELM ST", None, None, "TOWN", " TN"),
        (None, None, None, None, None),
        ("A", "", "X", None, "Y"),
    ]


def test_owner_address_missing_parts(spark):
    df = spark.createDataFrame(
        [(1, "1 ELM ST, TOWN, TN"), (2, "TOWN, TN"), (3, None), (4, "X,,Y"), (5, "")],
        "UniqueID long, OwnerAddress string",
    )
    got = {r.UniqueID: (r.OwnerStreetAdress, r.OwnerCity, r.OwnerState, r.missing_parts)
           for r in housing.owner_addresses(df).collect()}
    assert got == {
        1: ("1 ELM ST", " TOWN", " TN", 0),
        2: (None, "TOWN", " TN", 1),
        3: (None, None, None, 3),
        4: ("X", None, "Y", 1),
        5: (None, None, None, 3),
    }


def test_backfill_and_dedup_rules(spark):
    d = dt.datetime(2020, 1, 1)
    p = Decimal("1.00")
    rows = [
        (1, "P1", None, d, p, "R"), (2, "P1", "B", d, p, "R"), (3, "P1", "A", d, p, "R"),
        (4, None, None, d, p, "R"), (5, None, "C", d, p, "R"),
        (6, "P1", None, d, p, "R"),
    ]
    df = spark.createDataFrame(rows, "UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, SalePrice decimal(18,2), LegalReference string")
    filled = {r.UniqueID: r.PropertyAddress for r in housing.backfilled(df).collect()}
    assert filled == {1: "A", 2: "B", 3: "A", 4: None, 5: "C", 6: "A"}
    dups = sorted((r.UniqueID, r.rn) for r in housing.duplicates(df).collect())
    assert dups == [(3, 2), (6, 3)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_price_quantiles_rank_bound(spark, name):
    base = dataset(name)
    got = {r.LandUse: (r.p50, r.p90) for r in housing.housing_price_quantiles(spark, base).collect()}
    prices = duck(base, "SELECT LandUse, CAST(SalePrice AS DOUBLE) AS p FROM housing WHERE SalePrice IS NOT NULL")
    for use, grp in prices.groupby("LandUse"):
        vals = sorted(grp.p)
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[use]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (use, q, est)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
