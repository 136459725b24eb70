"""Epidemic panel metrics over a (location, date) panel of deaths and vaccinations.

Rows with a null continent are aggregate locations (world, continents); the
country-level metrics keep only rows with a continent.  Rates use safe
division: a zero or missing denominator gives null.  Numbers stored as text
(``new_deaths``, ``new_vaccinations``) are read as whole numbers, so ``'12'``
and ``'12.0'`` agree and empty text counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import number_from_text, percent, thousands
from tessera.sources.tables import read_tables


def countries(deaths: DataFrame) -> DataFrame:
    return deaths.where(F.col("continent").isNotNull())


def base_series(deaths: DataFrame) -> DataFrame:
    return deaths.select("location", "date", "total_cases", "new_cases", "total_deaths", "population").orderBy(
        F.col("location").asc_nulls_last(), F.col("date").asc_nulls_last()
    )


def death_percent(deaths: DataFrame) -> DataFrame:
    return deaths.select(
        "location", "date", "total_cases", "total_deaths",
        percent("total_deaths", "total_cases").alias("DeathPercent"), "population",
    )


def infected_percent(deaths: DataFrame) -> DataFrame:
    return countries(deaths).select(
        "location", "date", "total_cases", "population",
        percent("total_cases", "population").alias("PercentPopulationInfected"),
    )


def peak_infection(deaths: DataFrame) -> DataFrame:
    return (
        countries(deaths)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("HighestInfectionCount"),
            F.max(percent("total_cases", "population")).alias("PercentPopulationInfected"),
        )
        .orderBy(F.col("PercentPopulationInfected").desc_nulls_last())
    )


def deaths_by_location(deaths: DataFrame) -> DataFrame:
    return countries(deaths).groupBy("location").agg(F.max("total_deaths").alias("TotalDeathCount"))


def deaths_by_continent(deaths: DataFrame) -> DataFrame:
    return countries(deaths).groupBy("continent").agg(F.max("total_deaths").alias("TotalDeathCount"))


def daily_totals(deaths: DataFrame) -> DataFrame:
    daily = countries(deaths).groupBy("date").agg(
        F.sum("new_cases").alias("Total_cases"),
        F.sum(number_from_text("new_deaths")).alias("Total_deaths"),
    )
    return daily.withColumn("DeathPercentage", percent("Total_deaths", "Total_cases"))


def joined_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    vac = vaccinations.select(
        "location", "date", F.col("continent").alias("vac_continent"), "new_vaccinations"
    )
    return deaths.join(vac, ["location", "date"], "inner").select(
        "continent", "location", "date", "total_cases", "new_cases", "total_deaths", "new_deaths", "population",
        "vac_continent", "new_vaccinations",
    )


def vaccination_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination days beside the location's total, as formatted text.

    The per-location total is a partially aggregated sum joined back on
    location rather than a window, so one large location is not a single task.
    """
    vac = vaccinations.where(F.col("new_vaccinations").isNotNull()).select(
        "location", "date", number_from_text("new_vaccinations").alias("__vac")
    )
    days = countries(deaths).select("continent", "location", "date", "population").join(vac, ["location", "date"], "inner")
    totals = days.groupBy("location").agg(F.sum("__vac").alias("__total"))
    return days.join(totals, "location", "inner").select(
        "continent", "location", "date",
        thousands("population").alias("population"),
        thousands("__vac").alias("new_vaccinations"),
        thousands("__total").alias("total_vaccination"),
    )


def trend_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Daily country rows with seven-day averages and vaccinations to date.

    Repeated rows go first, so a location holds one row a day and its window
    stays small however often the day was delivered.  Vaccination days that
    the deaths lack still count towards the later ones.
    """
    days = countries(deaths).dropDuplicates(["location", "date"]).select(
        "location", "date", "continent", "new_cases", number_from_text("new_deaths").alias("new_deaths"), "population"
    )
    doses = vaccinations.dropDuplicates(["location", "date"]).select(
        "location", "date", number_from_text("new_vaccinations").alias("doses")
    )
    by_day = Window.partitionBy("location").orderBy(F.unix_date("date"))
    week, so_far = by_day.rangeBetween(-6, 0), by_day.rangeBetween(Window.unboundedPreceding, 0)
    trend = days.join(doses, ["location", "date"], "full").select(
        "location", "date", "continent", "new_cases", "new_deaths", "population",
        F.avg("new_cases").over(week).alias("cases_avg7"),
        F.avg("new_deaths").over(week).alias("deaths_avg7"),
        F.sum("doses").over(so_far).alias("vaccinations_to_date"),
    )
    return countries(trend).withColumn("doses_per_hundred", percent("vaccinations_to_date", "population")).drop("population")


def waves(deaths: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Each country's epidemic waves: runs of days with a seven-day average of ``threshold`` cases per 100,000 people or more.

    Repeated rows go first, so a location has one row a day and its windows are
    bounded by the calendar.
    """
    days = countries(deaths).dropDuplicates(["location", "date"]).select("location", "date", "new_cases", "population")
    by_day = Window.partitionBy("location").orderBy(F.unix_date("date"))
    averaged = days.withColumn("avg7", F.avg("new_cases").over(by_day.rangeBetween(-6, 0)))
    high = averaged.where(F.try_divide("avg7", "population") * 100000 >= threshold)
    # Consecutive dates less their place in order give the same day, which names the run.
    runs = high.withColumn("run", F.unix_date("date") - F.row_number().over(by_day))
    found = runs.groupBy("location", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("new_cases").alias("cases"), F.max("avg7").alias("peak_avg7"), F.min_by("date", F.struct(-F.col("avg7"), F.col("date"))).alias("peak_date"),
    )
    number = F.row_number().over(Window.partitionBy("location").orderBy("start_date"))
    return found.select("location", number.alias("wave"), "start_date", "end_date", "days", "cases", "peak_avg7", "peak_date")


def location_summary(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country.  Maxima and minima ignore repeated rows by nature;
    the vaccination sum is taken over distinct vaccination rows."""
    per_location = countries(deaths).groupBy("location").agg(
        F.min("continent").alias("continent"),
        F.min("population").alias("population"),
        F.max("total_cases").alias("peak_cases"),
        F.max("total_deaths").alias("deaths"),
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date"),
    )
    vac = (
        vaccinations.select("continent", "location", "date", "new_vaccinations")
        .distinct()
        .groupBy("location")
        .agg(F.sum(number_from_text("new_vaccinations")).alias("vaccinations"))
    )
    return per_location.join(vac, "location", "left").select(
        "location", "continent", "population", "peak_cases", "deaths",
        percent("peak_cases", "population").alias("peak_percent"), "first_case_date", "vaccinations",
    )


# -- jobs over a dataset folder ------------------------------------------------


def _deaths(spark, base):
    return read_tables(spark, base, "covid_deaths")[0]


def covid_base_series(spark: SparkSession, base: str) -> DataFrame:
    return base_series(_deaths(spark, base))


def covid_death_percent(spark: SparkSession, base: str) -> DataFrame:
    return death_percent(_deaths(spark, base))


def covid_infected_percent(spark: SparkSession, base: str) -> DataFrame:
    return infected_percent(_deaths(spark, base))


def covid_peak_infection(spark: SparkSession, base: str) -> DataFrame:
    return peak_infection(_deaths(spark, base))


def covid_deaths_by_location(spark: SparkSession, base: str) -> DataFrame:
    return deaths_by_location(_deaths(spark, base))


def covid_deaths_by_continent(spark: SparkSession, base: str) -> DataFrame:
    return deaths_by_continent(_deaths(spark, base))


def covid_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return daily_totals(_deaths(spark, base))


def covid_joined_panel(spark: SparkSession, base: str) -> DataFrame:
    return joined_panel(*read_tables(spark, base, "covid_deaths", "covid_vaccinations"))


def covid_vaccination_totals(spark: SparkSession, base: str) -> DataFrame:
    return vaccination_totals(*read_tables(spark, base, "covid_deaths", "covid_vaccinations"))


def covid_waves(spark: SparkSession, base: str) -> DataFrame:
    return waves(read_tables(spark, base, "covid_deaths")[0])


def covid_trend_panel(spark: SparkSession, base: str) -> DataFrame:
    return trend_panel(*read_tables(spark, base, "covid_deaths", "covid_vaccinations"))


def covid_location_summary(spark: SparkSession, base: str) -> DataFrame:
    return location_summary(*read_tables(spark, base, "covid_deaths", "covid_vaccinations"))


# -- reference SQL (DuckDB, views named after the tables) ----------------------


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100 END"


def _whole(text: str) -> str:
    return f"CAST(floor(TRY_CAST(trim({text}) AS DOUBLE)) AS BIGINT)"


BASE_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM covid_deaths
ORDER BY location ASC NULLS LAST, date ASC NULLS LAST
"""

DEATH_PERCENT_SQL = f"""
SELECT location, date, total_cases, total_deaths, {_pct('total_deaths', 'total_cases')} AS DeathPercent, population
FROM covid_deaths
"""

INFECTED_PERCENT_SQL = f"""
SELECT location, date, total_cases, population, {_pct('total_cases', 'population')} AS PercentPopulationInfected
FROM covid_deaths WHERE continent IS NOT NULL
"""

PEAK_INFECTION_SQL = f"""
SELECT location, population, max(total_cases) AS HighestInfectionCount,
       max({_pct('total_cases', 'population')}) AS PercentPopulationInfected
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location, population
ORDER BY PercentPopulationInfected DESC NULLS LAST
"""

DEATHS_BY_LOCATION_SQL = """
SELECT location, max(total_deaths) AS TotalDeathCount FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
"""

DEATHS_BY_CONTINENT_SQL = """
SELECT continent, max(total_deaths) AS TotalDeathCount FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
"""

DAILY_TOTALS_SQL = f"""
WITH d AS (SELECT date, sum(new_cases) AS Total_cases, CAST(sum({_whole('new_deaths')}) AS BIGINT) AS Total_deaths
           FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date)
SELECT date, Total_cases, Total_deaths, {_pct('Total_deaths', 'Total_cases')} AS DeathPercentage FROM d
"""

JOINED_PANEL_SQL = """
SELECT d.continent, d.location, d.date, d.total_cases, d.new_cases, d.total_deaths, d.new_deaths, d.population,
       v.continent AS vac_continent, v.new_vaccinations
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
"""


def _fmt(x: str) -> str:
    return f"CASE WHEN {x} = 0 THEN '' ELSE format('{{:,d}}', {x}) END"


VACCINATION_TOTALS_SQL = f"""
WITH j AS (SELECT d.continent, d.location, d.date, d.population, {_whole('v.new_vaccinations')} AS vac
           FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
           WHERE d.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL),
t AS (SELECT *, CAST(sum(vac) OVER (PARTITION BY location) AS BIGINT) AS total FROM j)
SELECT continent, location, date, {_fmt('population')} AS population, {_fmt('vac')} AS new_vaccinations,
       {_fmt('total')} AS total_vaccination FROM t
"""

LOCATION_SUMMARY_SQL = f"""
WITH l AS (SELECT location, min(continent) AS continent, min(population) AS population, max(total_cases) AS peak_cases,
                  max(total_deaths) AS deaths, min(CASE WHEN total_cases > 0 THEN date END) AS first_case_date
           FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location),
v AS (SELECT location, CAST(sum({_whole('new_vaccinations')}) AS BIGINT) AS vaccinations
      FROM (SELECT DISTINCT continent, location, date, new_vaccinations FROM covid_vaccinations) GROUP BY location)
SELECT l.location, l.continent, l.population, l.peak_cases, l.deaths, {_pct('l.peak_cases', 'l.population')} AS peak_percent,
       l.first_case_date, v.vaccinations
FROM l LEFT JOIN v ON l.location = v.location
"""

TREND_PANEL_SQL = """
WITH d AS (SELECT DISTINCT location, date, continent, new_cases, CAST(floor(TRY_CAST(new_deaths AS DOUBLE)) AS BIGINT) AS new_deaths, population
           FROM covid_deaths WHERE continent IS NOT NULL),
v AS (SELECT DISTINCT location, date, CAST(floor(TRY_CAST(new_vaccinations AS DOUBLE)) AS BIGINT) AS doses FROM covid_vaccinations),
t AS (SELECT d.location, d.date, d.continent, d.new_cases, d.new_deaths,
             (SELECT avg(w.new_cases) FROM d w WHERE w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date) AS cases_avg7,
             (SELECT avg(w.new_deaths) FROM d w WHERE w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date) AS deaths_avg7,
             (SELECT CAST(sum(v.doses) AS BIGINT) FROM v WHERE v.location = d.location AND v.date <= d.date) AS vaccinations_to_date,
             d.population
      FROM d)
SELECT * EXCLUDE (population), vaccinations_to_date * 100.0 / nullif(population, 0) AS doses_per_hundred FROM t
"""

WAVES_SQL = """
WITH d AS (SELECT DISTINCT location, date, new_cases, population FROM covid_deaths WHERE continent IS NOT NULL),
a AS (SELECT *, avg(new_cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg7 FROM d),
h AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS run
      FROM a WHERE avg7 / nullif(population, 0) * 100000 >= 10),
w AS (SELECT location, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, sum(new_cases) AS cases,
             max(avg7) AS peak_avg7, first(date ORDER BY avg7 DESC, date) AS peak_date FROM h GROUP BY location, run)
SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY start_date) AS INTEGER) AS wave, * EXCLUDE (location) FROM w
"""
