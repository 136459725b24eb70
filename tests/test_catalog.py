"""Table profiles agree with DuckDB's catalog and counts."""

from __future__ import annotations

import pytest

from tessera.plans import catalog
from tessera.session import stored
from tests.conftest import assert_same_rows, dataset, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, name):
    base = dataset(name)
    assert_same_rows(catalog.profile_tables(spark, base), duck(base, catalog.PROFILE_TABLES_SQL))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_value_profile_matches_sql(spark, name):
    base = dataset(name)
    assert_same_rows(catalog.profile_columns(spark, base), duck(base, catalog.PROFILE_COLUMNS_SQL))


def test_value_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    found = catalog.value_profile(spark, {"empty": empty}).orderBy("column_name").collect()
    assert [tuple(r) for r in found] == [("empty", "a", 0, 0, 0, None), ("empty", "b", 0, 0, 0, None)]


def test_value_profile_over_several_files_and_batches(spark):
    """Frequent, rare and missing values that come in many batches; ties go to the smallest text."""
    rows = [(i % 3 or None, f"text {i}", "b" if i % 2 else "a", 0.0 if i % 2 else -0.0) for i in range(30_000)]
    table = spark.createDataFrame(rows, "k int, different string, two string, zero double").repartition(2)
    found = catalog.value_profile(spark, {"t": table, "numbers": table.select("k")}).collect()
    assert sorted(tuple(r) for r in found) == [
        ("numbers", "k", 10_000, 2, 10_000, None),
        ("t", "different", 0, 30_000, 1, "text 0"),
        ("t", "k", 10_000, 2, 10_000, None),
        ("t", "two", 0, 2, 15_000, "a"),
        ("t", "zero", 0, 1, 30_000, None),
    ]


def test_value_profile_gathers_values_only_after_the_shuffle(spark, monkeypatch):
    """A task that reads many different texts must not hold them all in a hash table."""
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(catalog, "stored", noted)
    catalog.value_profile(spark, {"t": spark.range(100).selectExpr("id", "string(id) AS text")}).collect()
    plan = plans["value-counts"]
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
