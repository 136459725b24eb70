"""Diner analytics: hand-worked answers on a tiny menu, and SQL agreement on the datasets."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import diner
from tests.conftest import assert_same_rows, dataset, duck

CASES = [
    (diner.diner_total_spent, diner.TOTAL_SPENT_SQL),
    (diner.diner_visit_days, diner.VISIT_DAYS_SQL),
    (diner.diner_first_items, diner.FIRST_ITEMS_SQL),
    (diner.diner_purchase_sequence, diner.PURCHASE_SEQUENCE_SQL),
    (diner.diner_top_item, diner.TOP_ITEM_SQL),
    (diner.diner_favourite_items, diner.FAVOURITE_ITEMS_SQL),
    (diner.diner_first_after_join, diner.FIRST_AFTER_JOIN_SQL),
    (diner.diner_last_before_join, diner.LAST_BEFORE_JOIN_SQL),
    (diner.diner_spend_before_join, diner.SPEND_BEFORE_JOIN_SQL),
    (diner.diner_points, diner.POINTS_SQL),
    (diner.diner_member_points, diner.MEMBER_POINTS_SQL),
    (diner.diner_member_flag, diner.MEMBER_FLAG_SQL),
    (diner.diner_member_ranking, diner.MEMBER_RANKING_SQL),
    (diner.diner_customer_summary, diner.CUSTOMER_SUMMARY_SQL),
    (diner.diner_member_retention, diner.MEMBER_RETENTION_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql):
    base = dataset(name)
    assert_same_rows(job(spark, base), duck(base, sql))


def _tiny(spark):
    """Three customers made up for the test: one joins late, one in the first week of the year, one never."""

    def d(m, day):
        return dt.date(2021, m, day)

    sales = [
        ("P", d(2, 1), 2), ("P", d(2, 3), 1), ("P", d(2, 3), 3), ("P", d(2, 9), 3), ("P", d(2, 20), 2),
        ("Q", d(1, 2), 3), ("Q", d(1, 2), 2), ("Q", d(2, 10), 1), ("Q", d(2, 25), 3),
        ("R", d(2, 5), 1), ("R", d(2, 6), 1), ("R", d(2, 7), 1),
    ]
    purchases = spark.createDataFrame(sales, "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "sushi", 8), (2, "udon", 11), (3, "tempura", 9)], "product_id int, product_name string, price int")
    members = spark.createDataFrame([("P", d(2, 5)), ("Q", d(1, 8))], "customer_id string, join_date date")
    return purchases, menu, members


def test_hand_worked_answers(spark):
    p, m, b = _tiny(spark)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(diner.total_spent(p, m)) == [("P", "$48"), ("Q", "$37"), ("R", "$24")]
    assert rows(diner.visit_days(p)) == [("P", 4), ("Q", 3), ("R", 3)]
    assert rows(diner.first_items(p, m)) == [("P", "udon"), ("Q", "tempura"), ("Q", "udon"), ("R", "sushi")]
    assert tuple(diner.top_item(p, m).first()) == ("sushi", 5)
    assert rows(diner.points(p, m)) == [("P", 560), ("Q", 450), ("R", 480)]
    assert rows(diner.member_points(p, m, b)) == [("P", 200), ("Q", 340)]
    assert rows(diner.spend_before_join(p, m, b)) == [("P", 3, 28), ("Q", 2, 20)]
    after = sorted((r.customer_id, r.product_name) for r in diner.first_after_join(p, m, b).collect())
    assert after == [("P", "tempura"), ("Q", "sushi")]
    before = sorted((r.customer_id, r.product_name) for r in diner.last_before_join(p, m, b).collect())
    assert before == [("P", "sushi"), ("P", "tempura"), ("Q", "tempura"), ("Q", "udon")]
    ranks = [(r.order_date, r.ranking) for r in diner.member_ranking(p, m, b).collect() if r.customer_id == "P"]
    assert [r for _, r in sorted(ranks, key=lambda r: r[0])] == [None, None, None, 1, 2]
    assert [r[1:] for r in sorted(map(tuple, diner.member_retention(p, b).collect()))] == [(1, 1, 1, 100.0), (0, 1, 1, 100.0)]
    visits = [(r.order_date, r.rank_num) for r in diner.purchase_sequence(p, m).collect() if r.customer_id == "P"]
    assert [n for _, n in sorted(visits)] == [1, 2, 2, 3, 4]


def test_null_date_ranks_after_all_dates(spark):
    p = spark.createDataFrame(
        [("X", dt.date(2021, 1, 2), 1), ("X", None, 1), ("X", None, 1), ("X", dt.date(2021, 1, 1), 1)],
        "customer_id string, order_date date, product_id int",
    )
    m = spark.createDataFrame([(1, "sushi", 10)], "product_id int, product_name string, price int")
    got = sorted((r.order_date is None, r.order_date, r.rank_num) for r in diner.purchase_sequence(p, m).collect())
    assert [g[2] for g in got] == [1, 2, 3, 3]


def test_daily_visitors_within_five_percent(spark):
    base = dataset("sf0.01")
    approx = {r.order_date: r.visitors for r in diner.diner_daily_visitors_approx(spark, base).collect()}
    exact = duck(base, "SELECT order_date, count(DISTINCT customer_id) AS n FROM purchases WHERE order_date IS NOT NULL GROUP BY 1")
    assert len(approx) == len(exact)
    for d, n in zip(exact.order_date, exact.n):
        assert abs(approx[d.date() if hasattr(d, "date") else d] - n) <= 0.05 * n
