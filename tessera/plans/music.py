"""Music-store rankings over invoices, invoice lines and the track catalog.

The catalog folds album, artist and genre into ``track``.  Money stays
decimal, so sums are exact and ties on totals compare equal.  "One winner per
group" picks use a ``min_by`` aggregate (combined on the map side); "all tied
winners" join the group maximum back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.baskets import most_often_together
from tessera.operators.ranking import ties_at_max, top_one_per_group, totals_with_labels
from tessera.operators.relational import checked_broadcast
from tessera.sources.tables import read_tables

GENRE = "Rock"
# Largest catalog (track id, artist, genre: five columns) that is broadcast to
# every task; about 200k rows stay within a few tens of MB.  A larger catalog
# joins by shuffle.
CATALOG_ROWS_BOUND = 200_000


def senior_employee(employee: DataFrame) -> DataFrame:
    """The employee with the highest ``levels`` (as text); ties to the smallest ``employee_id``."""
    return (
        employee.orderBy(F.col("levels").desc_nulls_last(), F.col("employee_id").asc())
        .limit(1)
        .select("title", "last_name", "first_name")
    )


def invoices_by_country(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy("billing_country").agg(F.count(F.lit(1)).alias("c")).select("c", "billing_country")


def invoice_totals(invoice: DataFrame) -> DataFrame:
    return invoice.select("total").orderBy(F.col("total").desc())


def best_city(invoice: DataFrame) -> DataFrame:
    sums = invoice.groupBy("billing_city").agg(F.sum("total").alias("invoicetotal"))
    return sums.orderBy(F.col("invoicetotal").desc(), F.col("billing_city").asc_nulls_last()).limit(1)


def customer_totals(invoice: DataFrame, by_country: bool = False) -> DataFrame:
    keys = ["customer_id", "billing_country"] if by_country else ["customer_id"]
    names = {"first_name": "first_name", "last_name": "last_name"}
    return totals_with_labels(invoice, keys, names, {"total_spending": F.sum("total")})


def best_customer(invoice: DataFrame) -> DataFrame:
    return (
        customer_totals(invoice)
        .orderBy(F.col("total_spending").desc(), F.col("customer_id").asc())
        .limit(1)
        .select("customer_id", "first_name", "last_name", "total_spending")
    )


def lines_with_tracks(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Invoice lines joined to the catalog; lines naming an unknown track drop.

    The line's own ``unit_price`` is kept; the catalog's list price is not used.
    """
    catalog = track.select("track_id", "artist_id", "artist_name", "genre_id", "genre_name")
    return invoice_line.join(checked_broadcast(catalog, CATALOG_ROWS_BOUND), "track_id", "inner")


def genre_listeners(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame, genre: str = GENRE) -> DataFrame:
    """Distinct (email, first_name, last_name) of invoices with a line of ``genre``.

    Written as a semi-join: only the ids of qualifying invoices travel.
    """
    genre_tracks = track.where(F.col("genre_name") == genre).select("track_id")
    invoices = invoice_line.join(checked_broadcast(genre_tracks, CATALOG_ROWS_BOUND), "track_id", "left_semi").select(
        "invoice_id"
    )
    return (
        invoice.join(invoices, "invoice_id", "left_semi")
        .select("email", "first_name", "last_name")
        .distinct()
        .orderBy(F.col("email").asc_nulls_last(), "first_name", "last_name")
    )


def top_genre_artists(track: DataFrame, genre: str = GENRE, k: int = 10) -> DataFrame:
    tracks = track.where(F.col("genre_name") == genre)
    return (
        totals_with_labels(tracks, ["artist_id"], {"name": "artist_name"}, {"number_of_songs": F.count(F.lit(1))})
        .orderBy(F.col("number_of_songs").desc(), F.col("artist_id").asc())
        .limit(k)
    )


def long_tracks(track: DataFrame) -> DataFrame:
    """Tracks longer than the average length (an uncorrelated scalar subquery)."""
    average = track.select(F.avg("milliseconds")).scalar()
    return track.where(F.col("milliseconds") > average).select("name", "milliseconds").orderBy(F.col("milliseconds").desc())


def spend_on_top_artist(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    lines = lines_with_tracks(invoice_line, track).withColumn("amount", F.col("unit_price") * F.col("quantity"))
    top = (
        lines.groupBy("artist_id")
        .agg(F.sum("amount").alias("__sales"))
        .orderBy(F.col("__sales").desc_nulls_last(), F.col("artist_id").asc())
        .limit(1)
        .select("artist_id")
    )
    mine = lines.join(F.broadcast(top), "artist_id", "inner").join(invoice, "invoice_id", "inner")
    names = {name: name for name in ("first_name", "last_name", "artist_name")}
    return totals_with_labels(mine, ["customer_id"], names, {"amount_spent": F.sum("amount").cast("decimal(38,2)")})


def _country_genre_lines(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    lines = lines_with_tracks(invoice_line, track).select("invoice_id", "genre_id", "genre_name", "quantity")
    return lines.join(invoice.select("invoice_id", "country"), "invoice_id", "inner")


def top_genre_by_country(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    lines = _country_genre_lines(invoice, invoice_line, track)
    counts = totals_with_labels(lines, ["country", "genre_id"], {"name": "genre_name"}, {"purchases": F.count("quantity")})
    top = top_one_per_group(
        counts, ["country"], [-F.col("purchases"), F.col("genre_id")], ["purchases", "name", "genre_id"]
    )
    return top.select("purchases", "country", "name", "genre_id", F.lit(1).alias("rowno"))


def top_genre_by_country_ties(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    lines = _country_genre_lines(invoice, invoice_line, track)
    counts = totals_with_labels(lines, ["country", "genre_id"], {"name": "genre_name"}, {"purchases_per_genre": F.count(F.lit(1))})
    return ties_at_max(counts, ["country"], "purchases_per_genre").select(
        "purchases_per_genre", "country", "name", "genre_id"
    )


def top_customer_by_country(invoice: DataFrame) -> DataFrame:
    totals = customer_totals(invoice, by_country=True)
    top = top_one_per_group(
        totals,
        ["billing_country"],
        [-F.col("total_spending"), F.col("customer_id")],
        ["customer_id", "first_name", "last_name", "total_spending"],
    )
    return top.select("customer_id", "first_name", "last_name", "billing_country", "total_spending", F.lit(1).alias("rowno"))


def top_customer_by_country_ties(invoice: DataFrame) -> DataFrame:
    totals = customer_totals(invoice.where(F.col("billing_country").isNotNull()), by_country=True)
    return ties_at_max(totals, ["billing_country"], "total_spending").select(
        "billing_country", "total_spending", "first_name", "last_name", "customer_id"
    )


def country_revenue(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total").alias("revenue"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_total"),
    )


def listeners_per_genre_approx(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame, rsd: float = 0.01) -> DataFrame:
    lines = lines_with_tracks(invoice_line, track).select("invoice_id", "genre_name")
    buyers = lines.join(invoice.select("invoice_id", "customer_id"), "invoice_id", "inner")
    return buyers.groupBy("genre_name").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("listeners"))


# -- jobs over a dataset folder ------------------------------------------------


def sales_cube(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Sales by year, customer country and genre, with every subtotal and the grand total.

    Lines are added up per customer first, so that the eight groupings repeat
    those sums instead of every line.
    """
    sold = invoice.select("invoice_id", "customer_id", "country", F.year("invoice_date").alias("year"))
    lines = lines_with_tracks(invoice_line, track).join(sold, "invoice_id")
    each = lines.groupBy("year", "country", "genre_name", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue")
    )
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return each.cube("year", "country", "genre_name").agg(
        total("lines", "long"), total("units", "long"), total("revenue", "decimal(38,2)"), F.count_distinct("customer_id").alias("customers")
    )


def buyers(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """(customer_id, track_id) of every known line of a known invoice, whatever its quantity."""
    known = invoice_line.join(track.select("track_id"), "track_id", "left_semi").select("invoice_id", "track_id")
    return known.join(invoice.select("invoice_id", "customer_id"), "invoice_id").select("customer_id", "track_id")


def bought_together(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame, k: int = 10) -> DataFrame:
    """For each track the ``k`` others that share most buyers with it."""
    held = buyers(invoice, invoice_line, track).select(F.col("customer_id").alias("basket"), F.col("track_id").alias("item"))
    return most_often_together(held, k).select(
        F.col("item").alias("track_id"), "place", F.col("other").alias("other_track_id"), F.col("baskets").alias("customers")
    )


def music_invoices_by_country(spark: SparkSession, base: str) -> DataFrame:
    return invoices_by_country(*read_tables(spark, base, "invoice"))


def music_invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    return invoice_totals(*read_tables(spark, base, "invoice"))


def music_best_city(spark: SparkSession, base: str) -> DataFrame:
    return best_city(*read_tables(spark, base, "invoice"))


def music_best_customer(spark: SparkSession, base: str) -> DataFrame:
    return best_customer(*read_tables(spark, base, "invoice"))


def music_genre_listeners(spark: SparkSession, base: str) -> DataFrame:
    return genre_listeners(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_top_genre_artists(spark: SparkSession, base: str) -> DataFrame:
    return top_genre_artists(*read_tables(spark, base, "track"))


def music_long_tracks(spark: SparkSession, base: str) -> DataFrame:
    return long_tracks(*read_tables(spark, base, "track"))


def music_spend_on_top_artist(spark: SparkSession, base: str) -> DataFrame:
    return spend_on_top_artist(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_top_genre_by_country(spark: SparkSession, base: str) -> DataFrame:
    return top_genre_by_country(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_top_genre_by_country_ties(spark: SparkSession, base: str) -> DataFrame:
    return top_genre_by_country_ties(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_top_customer_by_country(spark: SparkSession, base: str) -> DataFrame:
    return top_customer_by_country(*read_tables(spark, base, "invoice"))


def music_top_customer_by_country_ties(spark: SparkSession, base: str) -> DataFrame:
    return top_customer_by_country_ties(*read_tables(spark, base, "invoice"))


def music_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return bought_together(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return sales_cube(*read_tables(spark, base, "invoice", "invoice_line", "track"))


def music_country_revenue(spark: SparkSession, base: str) -> DataFrame:
    return country_revenue(*read_tables(spark, base, "invoice"))


def music_listeners_per_genre_approx(spark: SparkSession, base: str) -> DataFrame:
    return listeners_per_genre_approx(*read_tables(spark, base, "invoice", "invoice_line", "track"))


# -- reference SQL (DuckDB, views named after the tables) ----------------------

INVOICES_BY_COUNTRY_SQL = "SELECT count(*) AS c, billing_country FROM invoice GROUP BY billing_country"

INVOICE_TOTALS_SQL = "SELECT total FROM invoice ORDER BY total DESC"

BEST_CITY_SQL = """
SELECT billing_city, sum(total) AS invoicetotal FROM invoice GROUP BY billing_city
ORDER BY invoicetotal DESC, billing_city ASC NULLS LAST LIMIT 1
"""

BEST_CUSTOMER_SQL = """
SELECT customer_id, min(first_name) AS first_name, min(last_name) AS last_name, sum(total) AS total_spending
FROM invoice GROUP BY customer_id ORDER BY total_spending DESC, customer_id ASC LIMIT 1
"""

GENRE_LISTENERS_SQL = """
SELECT DISTINCT i.email, i.first_name, i.last_name FROM invoice i
WHERE i.invoice_id IN (SELECT l.invoice_id FROM invoice_line l JOIN track t ON l.track_id = t.track_id
                       WHERE t.genre_name = 'Rock')
ORDER BY i.email ASC NULLS LAST, i.first_name, i.last_name
"""

TOP_GENRE_ARTISTS_SQL = """
SELECT artist_id, min(artist_name) AS name, count(*) AS number_of_songs FROM track WHERE genre_name = 'Rock'
GROUP BY artist_id ORDER BY number_of_songs DESC, artist_id ASC LIMIT 10
"""

LONG_TRACKS_SQL = """
SELECT name, milliseconds FROM track WHERE milliseconds > (SELECT avg(milliseconds) FROM track)
ORDER BY milliseconds DESC
"""

SPEND_ON_TOP_ARTIST_SQL = """
WITH l AS (SELECT l.invoice_id, t.artist_id, t.artist_name, l.unit_price * l.quantity AS amount
           FROM invoice_line l JOIN track t ON l.track_id = t.track_id),
top AS (SELECT artist_id FROM l GROUP BY artist_id ORDER BY sum(amount) DESC NULLS LAST, artist_id LIMIT 1)
SELECT i.customer_id, min(i.first_name) AS first_name, min(i.last_name) AS last_name,
       min(l.artist_name) AS artist_name, CAST(sum(l.amount) AS DECIMAL(38,2)) AS amount_spent
FROM l JOIN top ON l.artist_id = top.artist_id JOIN invoice i ON l.invoice_id = i.invoice_id
GROUP BY i.customer_id
"""

_COUNTRY_GENRE = """
SELECT i.country, t.genre_id, t.genre_name, l.quantity FROM invoice_line l
JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
"""

TOP_GENRE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, genre_id, min(genre_name) AS name, count(quantity) AS purchases
           FROM ({_COUNTRY_GENRE}) GROUP BY country, genre_id),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY purchases DESC, genre_id ASC) AS rn FROM c)
SELECT purchases, country, name, genre_id, CAST(1 AS INTEGER) AS rowno FROM r WHERE rn = 1
"""

TOP_GENRE_BY_COUNTRY_TIES_SQL = f"""
WITH c AS (SELECT country, genre_id, min(genre_name) AS name, count(*) AS purchases_per_genre
           FROM ({_COUNTRY_GENRE}) GROUP BY country, genre_id)
SELECT purchases_per_genre, country, name, genre_id FROM c
WHERE purchases_per_genre = (SELECT max(purchases_per_genre) FROM c c2 WHERE c2.country = c.country)
"""

TOP_CUSTOMER_BY_COUNTRY_SQL = """
WITH c AS (SELECT customer_id, billing_country, min(first_name) AS first_name, min(last_name) AS last_name,
                  sum(total) AS total_spending FROM invoice GROUP BY customer_id, billing_country),
r AS (SELECT *, row_number() OVER (PARTITION BY billing_country ORDER BY total_spending DESC, customer_id) AS rn FROM c)
SELECT customer_id, first_name, last_name, billing_country, total_spending, CAST(1 AS INTEGER) AS rowno
FROM r WHERE rn = 1
"""

TOP_CUSTOMER_BY_COUNTRY_TIES_SQL = """
WITH c AS (SELECT customer_id, billing_country, min(first_name) AS first_name, min(last_name) AS last_name,
                  sum(total) AS total_spending FROM invoice WHERE billing_country IS NOT NULL
           GROUP BY customer_id, billing_country)
SELECT billing_country, total_spending, first_name, last_name, customer_id FROM c
WHERE total_spending = (SELECT max(total_spending) FROM c c2 WHERE c2.billing_country = c.billing_country)
"""

COUNTRY_REVENUE_SQL = """
SELECT billing_country, count(*) AS invoices, count(DISTINCT customer_id) AS customers, sum(total) AS revenue,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_total
FROM invoice GROUP BY billing_country
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.customer_id, l.track_id FROM invoice_line l JOIN invoice i ON l.invoice_id = i.invoice_id
           WHERE l.track_id IN (SELECT track_id FROM track)),
n AS (SELECT x.track_id, y.track_id AS other_track_id, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.track_id <> y.track_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY customers DESC, other_track_id) AS place FROM n)
SELECT track_id, CAST(place AS INTEGER) AS place, other_track_id, customers FROM r WHERE place <= 10
"""

SALES_CUBE_SQL = """
SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, i.country, t.genre_name, count(*) AS lines,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT i.customer_id) AS customers
FROM invoice_line l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
GROUP BY CUBE (year(i.invoice_date), i.country, t.genre_name)
"""
