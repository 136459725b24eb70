"""Streaming totals: equal to the batch results, and continued across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import covid, diner, music
from tessera.streaming import jobs
from tests.conftest import assert_same_rows, dataset, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_streams_equal_batch(spark, name, tmp_path):
    base = dataset(name)
    assert_same_rows(jobs.diner_points_stream(spark, base, str(tmp_path / "p")), duck(base, diner.POINTS_SQL))
    assert_same_rows(jobs.covid_daily_totals_stream(spark, base, str(tmp_path / "c")), duck(base, covid.DAILY_TOTALS_SQL))
    assert_same_rows(
        jobs.music_invoices_by_country_stream(spark, base, str(tmp_path / "m")), duck(base, music.INVOICES_BY_COUNTRY_SQL)
    )
    assert_same_rows(jobs.deliveries_innings_stream(spark, base, str(tmp_path / "d")), duck(base, jobs.INNINGS_SQL))


def test_points_continue_across_restart(spark, tmp_path):
    src = dataset("sf0.01")
    purchases = spark.read.parquet(os.path.join(src, "purchases.parquet"))
    staged = tmp_path / "data"
    # the purchases arrive in four parts; late rows with old dates are among them
    parts = purchases.withColumn("__part", F.pmod(F.hash("customer_id", "order_date", "product_id"), F.lit(4)))
    for i in range(4):
        part = parts.where(F.col("__part") == i).drop("__part")
        part.write.mode("append").parquet(str(staged / "purchases.parquet"))
        if i == 1:
            spark.read.parquet(os.path.join(src, "menu.parquet")).write.parquet(str(staged / "menu.parquet"))
            first = jobs.diner_points_stream(spark, str(staged), str(tmp_path / "work"), max_files_per_trigger=1)
            assert first.count() > 0
    final = jobs.diner_points_stream(spark, str(staged), str(tmp_path / "work"), max_files_per_trigger=1)
    assert_same_rows(final, duck(src, diner.POINTS_SQL))
