"""Streaming versions of the running totals.

Each job reads its table as an append-only stream, keeps per-key totals in
Spark's state store (no watermark: rows for any date or key may arrive at any
time and still count) and writes changed totals to a change log under a work
folder.  Starting the job again with the same work folder resumes from the
checkpoint and continues the totals.  The returned DataFrame is the current
result read from the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import number_from_text, percent
from tessera.plans.diner import BONUS_ITEM, points_expr
from tessera.session import new_work_dir
from tessera.streaming.changelog import current_view, run_changelog, stream_table
from tessera.sources.tables import read_table


def _run(spark: SparkSession, aggregated: DataFrame, keys: list[str], work: str | None, label: str) -> DataFrame:
    work = work or new_work_dir(spark, label)
    run_changelog(aggregated, f"{work}/changes", f"{work}/checkpoint")
    return current_view(spark, f"{work}/changes", keys)


def diner_points_stream(
    spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running loyalty points per customer; purchases stream joined to the static menu."""
    purchases = stream_table(spark, base, "purchases", max_files_per_trigger)
    menu = read_table(spark, base, "menu")
    totals = purchases.join(menu, "product_id", "inner").groupBy("customer_id").agg(
        F.sum(points_expr(BONUS_ITEM)).alias("total_points")
    )
    return _run(spark, totals, ["customer_id"], work, "diner-points-stream")


def covid_daily_totals_stream(
    spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily worldwide new cases and deaths; the ratio is computed on the current totals."""
    deaths = stream_table(spark, base, "covid_deaths", max_files_per_trigger)
    totals = deaths.where(F.col("continent").isNotNull()).groupBy("date").agg(
        F.sum("new_cases").alias("Total_cases"), F.sum(number_from_text("new_deaths")).alias("Total_deaths")
    )
    view = _run(spark, totals, ["date"], work, "covid-daily-stream")
    return view.withColumn("DeathPercentage", percent("Total_deaths", "Total_cases"))


def music_invoices_by_country_stream(
    spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    invoices = stream_table(spark, base, "invoice", max_files_per_trigger)
    counts = invoices.groupBy("billing_country").agg(F.count(F.lit(1)).alias("c"))
    return _run(spark, counts, ["billing_country"], work, "invoices-stream").select("c", "billing_country")


def deliveries_innings_stream(
    spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    deliveries = stream_table(spark, base, "deliveries", max_files_per_trigger)
    totals = deliveries.groupBy("id", "inning").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
    )
    return _run(spark, totals, ["id", "inning"], work, "innings-stream")


INNINGS_SQL = """
SELECT id, inning, count(*) AS balls, CAST(sum(total_runs) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets
FROM deliveries GROUP BY id, inning
"""
