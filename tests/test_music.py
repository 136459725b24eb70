"""Music-store rankings: SQL agreement on the datasets, plus tie and skew edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.plans import music
from tests.conftest import assert_same_rows, dataset, duck

CASES = [
    (music.music_invoices_by_country, music.INVOICES_BY_COUNTRY_SQL, False),
    (music.music_invoice_totals, music.INVOICE_TOTALS_SQL, True),
    (music.music_best_city, music.BEST_CITY_SQL, False),
    (music.music_best_customer, music.BEST_CUSTOMER_SQL, False),
    (music.music_genre_listeners, music.GENRE_LISTENERS_SQL, True),
    (music.music_top_genre_artists, music.TOP_GENRE_ARTISTS_SQL, True),
    (music.music_long_tracks, music.LONG_TRACKS_SQL, False),
    (music.music_spend_on_top_artist, music.SPEND_ON_TOP_ARTIST_SQL, False),
    (music.music_top_genre_by_country, music.TOP_GENRE_BY_COUNTRY_SQL, False),
    (music.music_top_genre_by_country_ties, music.TOP_GENRE_BY_COUNTRY_TIES_SQL, False),
    (music.music_top_customer_by_country, music.TOP_CUSTOMER_BY_COUNTRY_SQL, False),
    (music.music_top_customer_by_country_ties, music.TOP_CUSTOMER_BY_COUNTRY_TIES_SQL, False),
    (music.music_sales_cube, music.SALES_CUBE_SQL, False),
    (music.music_bought_together, music.BOUGHT_TOGETHER_SQL, False),
    (music.music_country_revenue, music.COUNTRY_REVENUE_SQL, False),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered):
    base = dataset(name)
    assert_same_rows(job(spark, base), duck(base, sql), ordered=ordered)


def test_long_tracks_are_sorted(spark):
    ms = [r.milliseconds for r in music.music_long_tracks(spark, dataset("sf0.01")).collect()]
    assert ms == sorted(ms, reverse=True)


def test_ties_one_row_versus_all(spark):
    rows = [
        (1, 10, "A", "a", "X", Decimal("5.00")),
        (2, 11, "B", "b", "X", Decimal("5.00")),
        (3, 12, "C", "c", "Y", Decimal("1.00")),
        (4, 12, "C", "c", None, Decimal("2.00")),
    ]
    inv = spark.createDataFrame(rows, "invoice_id long, customer_id long, first_name string, last_name string, billing_country string, total decimal(18,2)")
    one = {r.billing_country: r.customer_id for r in music.top_customer_by_country(inv).collect()}
    assert one == {"X": 10, "Y": 12, None: 12}
    ties = sorted((r.billing_country, r.customer_id) for r in music.top_customer_by_country_ties(inv).collect())
    assert ties == [("X", 10), ("X", 11), ("Y", 12)]


def test_listeners_per_genre_within_five_percent(spark):
    base = dataset("sf0.01")
    got = {r.genre_name: r.listeners for r in music.music_listeners_per_genre_approx(spark, base).collect()}
    exact = duck(base, """SELECT t.genre_name, count(DISTINCT i.customer_id) AS n FROM invoice_line l
        JOIN track t ON l.track_id = t.track_id JOIN invoice i ON l.invoice_id = i.invoice_id GROUP BY 1""")
    assert set(got) == set(exact.genre_name)
    for g, n in zip(exact.genre_name, exact.n):
        assert abs(got[g] - n) <= 0.05 * n
