"""Epidemic panel metrics: SQL agreement on the datasets and formatting edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import number_from_text, percent, thousands
from tessera.plans import covid
from tests.conftest import assert_same_rows, dataset, duck

CASES = [
    (covid.covid_base_series, covid.BASE_SERIES_SQL, False),
    (covid.covid_death_percent, covid.DEATH_PERCENT_SQL, False),
    (covid.covid_infected_percent, covid.INFECTED_PERCENT_SQL, False),
    (covid.covid_peak_infection, covid.PEAK_INFECTION_SQL, False),
    (covid.covid_deaths_by_location, covid.DEATHS_BY_LOCATION_SQL, False),
    (covid.covid_deaths_by_continent, covid.DEATHS_BY_CONTINENT_SQL, False),
    (covid.covid_daily_totals, covid.DAILY_TOTALS_SQL, False),
    (covid.covid_joined_panel, covid.JOINED_PANEL_SQL, False),
    (covid.covid_vaccination_totals, covid.VACCINATION_TOTALS_SQL, False),
    (covid.covid_location_summary, covid.LOCATION_SUMMARY_SQL, False),
    (covid.covid_waves, covid.WAVES_SQL, False),
    (covid.covid_trend_panel, covid.TREND_PANEL_SQL, False),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered):
    base = dataset(name)
    assert_same_rows(job(spark, base), duck(base, sql), ordered=ordered)


def test_base_series_order(spark):
    rows = [(r.location, r.date) for r in covid.covid_base_series(spark, dataset("sf0.01")).collect()]
    assert rows == sorted(rows)


def test_text_numbers_and_formatting(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("",), (None,), ("1234567",), ("0",)], "t string")
    got = [r[0] for r in df.select(number_from_text("t")).collect()]
    assert got == [12, 12, None, None, 1234567, 0]
    fmt = [r[0] for r in df.select(thousands(number_from_text("t"))).collect()]
    assert fmt == ["12", "12", None, None, "1,234,567", ""]


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5.0, 0), (1.0, 4), (None, 4)], "a double, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [None, 25.0, None]
    assert [r[0] for r in df.select(percent(F.col("a"), F.lit(0))).collect()] == [None, None, None]
