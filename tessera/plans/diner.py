"""Restaurant loyalty analytics over purchases, the menu and the members list.

Purchases join the menu on ``product_id``; a null or unknown product drops out
of every analysis that needs a price or a name.  Customer ids are exact text:
case and trailing spaces make different customers.  Per-customer ranks and
firsts are computed on pre-aggregated (customer, date) rows and joined back,
so a shared account holding a large share of all purchases never lands in a
single window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import iso_week, label, percent
from tessera.operators.ranking import dense_rank_of_dates, rank_of_dates, ties_at_max, top_one_per_group
from tessera.operators.relational import checked_broadcast, nearest_dates
from tessera.session import stored
from tessera.sources.tables import read_tables

BONUS_ITEM = "sushi"
POINTS_PER_UNIT = 10
MENU_ROWS_BOUND = 100_000


def sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with their dish and price; unknown or null products drop."""
    return purchases.join(checked_broadcast(menu, MENU_ROWS_BOUND), "product_id", "inner")


def points_expr(bonus_item: str = BONUS_ITEM, double_all: F.Column | None = None) -> F.Column:
    """Points of one sale: price * 10, doubled for the bonus item (or for every dish when ``double_all``)."""
    double = F.col("product_name") == F.lit(bonus_item)
    if double_all is not None:
        double = double_all | double
    base = F.col("price").cast("long") * F.lit(POINTS_PER_UNIT)
    return F.when(double, base * 2).otherwise(base)


def total_spent(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    s = sales(purchases, menu)
    return s.groupBy("customer_id").agg(label(F.lit("$"), F.sum("price").cast("string")).alias("total_spent"))


def visit_days(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_count"))


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct dishes of each customer's earliest visit date.

    Distinct (customer, date, dish) rows are formed first; their number per
    customer is bounded by dates times dishes, so the per-customer minimum is
    cheap even for the busiest account.
    """
    triples = (
        sales(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date", "product_name")
        .distinct()
    )
    firsts = triples.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return triples.join(firsts, ["customer_id", "order_date"], "inner").select("customer_id", "product_name").distinct()


def purchase_sequence(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    s = sales(purchases, menu).select("customer_id", "order_date", "product_name")
    ranked = dense_rank_of_dates(s, "customer_id", "order_date", "rank_num")
    return ranked.select("customer_id", "order_date", "product_name", F.col("rank_num").cast("int"))


def top_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    counts = sales(purchases, menu).groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("total_count"))
    return (
        counts.orderBy(F.col("total_count").desc(), F.col("product_id").asc())
        .limit(1)
        .select(F.col("product_name").alias("most_purchased_item"), "total_count")
    )


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    counts = (
        sales(purchases, menu)
        .groupBy("customer_id", "product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    best = ties_at_max(counts, ["customer_id"], "order_count")
    return best.select("customer_id", "product_name", "order_count")


def _points_sums(bonus_item: str) -> list[F.Column]:
    """Points of a group of sales, as usual and with every dish doubled."""
    doubled = points_expr(bonus_item, double_all=F.lit(True))
    return [F.sum(points_expr(bonus_item)).alias("points"), F.sum(doubled).alias("doubled_points")]


def member_days(purchases: DataFrame, menu: DataFrame, members: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    """One row per member and day with sales: dishes, spend and points, beside the join date.

    Sales are summed before the join, so that a busy account brings one row a
    day to it instead of all its purchases.
    """
    days = (
        sales(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spent"), *_points_sums(bonus_item))
    )
    return days.join(members, "customer_id", "inner")


def first_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    s = sales(purchases, menu).select("customer_id", "order_date", "product_name")
    rows = nearest_dates(s, members, "customer_id", "order_date", "join_date", "after")
    return rows.select("customer_id", "product_name", "order_date")


def last_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    s = sales(purchases, menu).select("customer_id", "order_date", "product_name")
    rows = nearest_dates(s, members, "customer_id", "order_date", "join_date", "before")
    return rows.select("customer_id", "product_name", "order_date")


def spend_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    before = member_days(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.sum("items").alias("total_items"), F.sum("spent").cast("long").alias("amount_spent")
    )


def points(purchases: DataFrame, menu: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    return (
        sales(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum(points_expr(bonus_item)).alias("total_points"))
    )


def member_points_expr() -> F.Column:
    """Points of a member's day: everything doubles when the join date is in ISO week 1."""
    return F.when(iso_week("join_date") == 1, F.col("doubled_points")).otherwise(F.col("points"))


def member_points(purchases: DataFrame, menu: DataFrame, members: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    after = member_days(purchases, menu, members, bonus_item).where(F.col("order_date") >= F.col("join_date"))
    return after.groupBy("customer_id").agg(F.sum(member_points_expr()).alias("total_points"))


def member_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each joining month's members who buy in that and later months.

    Purchases shrink to the last visit of each customer and month before the
    join; the member was active in the month if that visit is not before the
    join date.
    """
    visits = (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.max("order_date").alias("last_visit"))
    )
    joined = members.select("customer_id", "join_date", F.trunc("join_date", "month").alias("cohort"))
    months = lambda c: F.year(c) * 12 + F.month(c)
    active = (
        joined.join(visits, "customer_id", "inner")
        .where(F.col("last_visit") >= F.col("join_date"))
        .groupBy("cohort", (months("month") - months("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    return active.join(sizes, "cohort", "inner").select(
        "cohort", "months_since", "members", "active", percent("active", "members").alias("active_percent")
    )


def member_flag(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    flagged = purchases.join(checked_broadcast(menu, MENU_ROWS_BOUND), "product_id", "left").join(
        members, "customer_id", "left"
    )
    is_member = F.col("join_date").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return flagged.select(
        "customer_id", "order_date", "product_name", "price",
        F.when(is_member, F.lit("Y")).otherwise(F.lit("N")).alias("member"),
    )


def member_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """All sales with their membership flag; those of members ranked by date (null for the rest).

    The flagged sales are stored, so that purchases are read and joined once.
    """
    flagged = stored(member_flag(purchases, menu, members), "flagged-sales")
    ys = flagged.where(F.col("member") == "Y")
    ranked = rank_of_dates(ys, "customer_id", "order_date", "ranking")
    ns = flagged.where(F.col("member") == "N").withColumn("ranking", F.lit(None).cast("int"))
    return ranked.select(*ns.columns).unionByName(ns)


def customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    """One profile row per customer, from sums per customer and day over one pass of all purchases.

    Products that are not on the menu have no price, so they count as visits only.
    """
    days = (
        purchases.join(checked_broadcast(menu, MENU_ROWS_BOUND), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spent"), *_points_sums(bonus_item))
    )
    return days.join(members, "customer_id", "left").groupBy("customer_id").agg(
        F.count("order_date").alias("visit_count"),
        F.sum("spent").cast("long").alias("total_spent"),
        F.sum("points").alias("total_points"),
        F.max(F.col("join_date").isNotNull()).alias("is_member"),
        F.sum(F.when(F.col("order_date") >= F.col("join_date"), member_points_expr())).alias("member_points"),
    )


def daily_visitors_approx(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per day (HyperLogLog++; ``rsd`` is the relative standard deviation)."""
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("visitors"))
    )


# -- jobs over a dataset folder ------------------------------------------------


def diner_total_spent(spark: SparkSession, base: str) -> DataFrame:
    return total_spent(*read_tables(spark, base, "purchases", "menu"))


def diner_member_retention(spark: SparkSession, base: str) -> DataFrame:
    return member_retention(*read_tables(spark, base, "purchases", "members"))


def diner_visit_days(spark: SparkSession, base: str) -> DataFrame:
    return visit_days(*read_tables(spark, base, "purchases"))


def diner_first_items(spark: SparkSession, base: str) -> DataFrame:
    return first_items(*read_tables(spark, base, "purchases", "menu"))


def diner_purchase_sequence(spark: SparkSession, base: str) -> DataFrame:
    return purchase_sequence(*read_tables(spark, base, "purchases", "menu"))


def diner_top_item(spark: SparkSession, base: str) -> DataFrame:
    return top_item(*read_tables(spark, base, "purchases", "menu"))


def diner_favourite_items(spark: SparkSession, base: str) -> DataFrame:
    return favourite_items(*read_tables(spark, base, "purchases", "menu"))


def diner_first_after_join(spark: SparkSession, base: str) -> DataFrame:
    return first_after_join(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_last_before_join(spark: SparkSession, base: str) -> DataFrame:
    return last_before_join(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_spend_before_join(spark: SparkSession, base: str) -> DataFrame:
    return spend_before_join(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_points(spark: SparkSession, base: str) -> DataFrame:
    return points(*read_tables(spark, base, "purchases", "menu"))


def diner_member_points(spark: SparkSession, base: str) -> DataFrame:
    return member_points(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_member_flag(spark: SparkSession, base: str) -> DataFrame:
    return member_flag(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_member_ranking(spark: SparkSession, base: str) -> DataFrame:
    return member_ranking(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_customer_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_summary(*read_tables(spark, base, "purchases", "menu", "members"))


def diner_daily_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    return daily_visitors_approx(*read_tables(spark, base, "purchases"))


# -- reference SQL (DuckDB, views named after the tables) ----------------------

_SALES = "purchases p JOIN menu m ON p.product_id = m.product_id"

TOTAL_SPENT_SQL = f"""
SELECT p.customer_id, '$' || coalesce(CAST(sum(m.price) AS VARCHAR), '') AS total_spent
FROM {_SALES} GROUP BY p.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS visit_count FROM purchases GROUP BY customer_id
"""

FIRST_ITEMS_SQL = f"""
WITH s AS (SELECT p.customer_id, p.order_date, m.product_name FROM {_SALES} WHERE p.order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS d FROM s GROUP BY customer_id)
SELECT DISTINCT s.customer_id, s.product_name FROM s JOIN f ON s.customer_id = f.customer_id AND s.order_date = f.d
"""

PURCHASE_SEQUENCE_SQL = f"""
SELECT p.customer_id, p.order_date, m.product_name,
       CAST(dense_rank() OVER (PARTITION BY p.customer_id ORDER BY p.order_date ASC NULLS LAST) AS INTEGER) AS rank_num
FROM {_SALES}
"""

TOP_ITEM_SQL = f"""
SELECT m.product_name AS most_purchased_item, count(*) AS total_count
FROM {_SALES} GROUP BY m.product_id, m.product_name
ORDER BY total_count DESC, m.product_id ASC LIMIT 1
"""

FAVOURITE_ITEMS_SQL = f"""
WITH c AS (SELECT p.customer_id, m.product_id, m.product_name, count(*) AS order_count
           FROM {_SALES} GROUP BY p.customer_id, m.product_id, m.product_name)
SELECT customer_id, product_name, order_count FROM c
WHERE order_count = (SELECT max(order_count) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""

_MEMBER_SALES = f"""
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM {_SALES} JOIN members b ON p.customer_id = b.customer_id WHERE p.order_date IS NOT NULL
"""

FIRST_AFTER_JOIN_SQL = f"""
WITH s AS ({_MEMBER_SALES}), a AS (SELECT * FROM s WHERE order_date > join_date)
SELECT customer_id, product_name, order_date FROM a
WHERE order_date = (SELECT min(order_date) FROM a a2 WHERE a2.customer_id = a.customer_id)
"""

LAST_BEFORE_JOIN_SQL = f"""
WITH s AS ({_MEMBER_SALES}), a AS (SELECT * FROM s WHERE order_date < join_date)
SELECT customer_id, product_name, order_date FROM a
WHERE order_date = (SELECT max(order_date) FROM a a2 WHERE a2.customer_id = a.customer_id)
"""

SPEND_BEFORE_JOIN_SQL = f"""
WITH s AS ({_MEMBER_SALES})
SELECT customer_id, count(*) AS total_items, CAST(sum(price) AS BIGINT) AS amount_spent
FROM s WHERE order_date < join_date GROUP BY customer_id
"""

POINTS_SQL = f"""
SELECT p.customer_id,
       CAST(sum(CASE WHEN m.product_name = 'sushi' THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM {_SALES} GROUP BY p.customer_id
"""

MEMBER_POINTS_SQL = f"""
WITH s AS ({_MEMBER_SALES})
SELECT customer_id,
       CAST(sum(CASE WHEN weekofyear(join_date) = 1 OR product_name = 'sushi' THEN price * 20 ELSE price * 10 END) AS BIGINT)
         AS total_points
FROM s WHERE order_date >= join_date GROUP BY customer_id
"""

_FLAGGED = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN b.join_date IS NOT NULL AND p.order_date IS NOT NULL AND p.order_date >= b.join_date
            THEN 'Y' ELSE 'N' END AS member
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
"""

MEMBER_FLAG_SQL = _FLAGGED

MEMBER_RANKING_SQL = f"""
WITH f AS ({_FLAGGED})
SELECT *, CASE WHEN member = 'Y' THEN CAST(rank() OVER (
          PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER) END AS ranking
FROM f
"""

CUSTOMER_SUMMARY_SQL = """
WITH r AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date FROM purchases p
  LEFT JOIN menu m ON p.product_id = m.product_id LEFT JOIN members b ON p.customer_id = b.customer_id)
SELECT customer_id,
       count(DISTINCT order_date) AS visit_count,
       CAST(sum(CASE WHEN product_name IS NOT NULL THEN price END) AS BIGINT) AS total_spent,
       CAST(sum(CASE WHEN product_name IS NOT NULL THEN
                CASE WHEN product_name = 'sushi' THEN price * 20 ELSE price * 10 END END) AS BIGINT) AS total_points,
       bool_or(join_date IS NOT NULL) AS is_member,
       CAST(sum(CASE WHEN product_name IS NOT NULL AND join_date IS NOT NULL AND order_date >= join_date THEN
                CASE WHEN weekofyear(join_date) = 1 OR product_name = 'sushi' THEN price * 20 ELSE price * 10 END
           END) AS BIGINT) AS member_points
FROM r GROUP BY customer_id
"""

MEMBER_RETENTION_SQL = """
WITH m AS (SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort FROM members),
sizes AS (SELECT cohort, count(*) AS members FROM m GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, order_date) AS INTEGER) AS months_since, any_value(sizes.members) AS members,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) * 100.0 / any_value(sizes.members) AS active_percent
FROM m JOIN purchases USING (customer_id) JOIN sizes USING (cohort) WHERE order_date >= join_date GROUP BY 1, 2
"""
