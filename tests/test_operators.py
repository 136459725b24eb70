"""Relational and ranking helpers against brute-force versions on small built rows with nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import fixed, number_from_text, percent
from tessera.operators.ranking import dense_rank_of_dates, rank_of_dates, ties_at_max, top_one_per_group
from tessera.operators.relational import checked_broadcast, nearest_dates, null_safe_join

D = dt.date


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_checked_broadcast_only_within_bound(spark):
    small = spark.range(10)
    assert _hinted(checked_broadcast(small, 10))
    assert not _hinted(checked_broadcast(small, 9))
    assert checked_broadcast(small, 9).count() == 10


EVENTS = [
    ("a", D(2021, 1, 1), "x"), ("a", D(2021, 1, 3), "y"), ("a", D(2021, 1, 3), "y"), ("a", D(2021, 1, 5), "z"),
    ("a", None, "n"), ("b", D(2021, 1, 2), "x"), ("c", D(2021, 1, 9), "x"), ("A", D(2021, 1, 4), "q"),
]
ANCHORS = [("a", D(2021, 1, 2)), ("b", D(2021, 1, 2)), ("d", D(2021, 1, 1))]


def _brute_nearest(direction):
    anchors = dict(ANCHORS)
    out = []
    for key, anchor in anchors.items():
        dates = [d for k, d, _ in EVENTS if k == key and d is not None and (d > anchor if direction == "after" else d < anchor)]
        if not dates:
            continue
        best = min(dates) if direction == "after" else max(dates)
        out += [(k, d, p) for k, d, p in EVENTS if k == key and d == best]
    return sorted(out)


def test_nearest_dates_match_brute_force(spark):
    events = spark.createDataFrame(EVENTS, "k string, d date, p string")
    anchors = spark.createDataFrame(ANCHORS, "k string, j date")
    for direction in ("after", "before"):
        got = nearest_dates(events, anchors, "k", "d", "j", direction).select("k", "d", "p").collect()
        assert sorted(tuple(r) for r in got) == _brute_nearest(direction)


ROWS = [
    ("g1", "a", 5), ("g1", "b", 5), ("g1", "c", 3), ("g2", "a", None), ("g2", "b", 1),
    (None, "a", 2), (None, "b", 2), ("g3", "a", None), ("g1", "b", 5),
]


def test_ties_at_max_keeps_all_ties_and_null_groups(spark):
    df = spark.createDataFrame(ROWS, "g string, v string, m int")
    got = sorted((r.g or "", r.v, r.m) for r in ties_at_max(df, ["g"], "m").collect())
    best = defaultdict(lambda: None)
    for g, _, m in ROWS:
        if m is not None and (best[g] is None or m > best[g]):
            best[g] = m
    expected = sorted((g or "", v, m) for g, v, m in ROWS if m is not None and m == best[g])
    assert got == expected


def test_top_one_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame(ROWS, "g string, v string, m int").where("m IS NOT NULL")
    got = {r.g: (r.v, r.m) for r in top_one_per_group(df, ["g"], [-F.col("m"), F.col("v")], ["v", "m"]).collect()}
    assert got == {"g1": ("a", 5), "g2": ("b", 1), None: ("a", 2)}


DATED = [
    ("a", D(2021, 1, 1)), ("a", D(2021, 1, 1)), ("a", D(2021, 1, 3)), ("a", None), ("a", None),
    ("b", D(2021, 1, 2)), ("b", D(2021, 1, 7)), ("b", D(2021, 1, 7)), ("b", D(2021, 1, 9)),
]


def test_date_ranks_equal_window_functions(spark):
    df = spark.createDataFrame(DATED, "k string, d date").withColumn("uid", F.monotonically_increasing_id())
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last())
    expected = df.withColumn("dr", F.dense_rank().over(w)).withColumn("r", F.rank().over(w))

    def key(row):
        return row[0], row[1] is None, row[1] or D.min, row[2:]

    want = sorted(((r.k, r.d, r.dr, r.r) for r in expected.collect()), key=key)
    dense = dense_rank_of_dates(df, "k", "d", "dr")
    both = rank_of_dates(dense, "k", "d", "r")
    got = sorted(((r.k, r.d, r.dr, r.r) for r in both.collect()), key=key)
    assert got == want


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    right = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, b int")
    got = sorted((r.k or "", r.a, r.b) for r in null_safe_join(left, right, ["k"]).collect())
    assert got == [("", 1, 10), ("x", 2, 20)]


def test_exact_halves_round_up(spark):
    df = spark.createDataFrame([(23, 160)], "n long, d long")
    assert df.select(fixed(percent("n", "d"), 2)).first()[0] == "14.38"


def test_numbers_from_text_are_exact(spark):
    texts = ["9007199254740993", "12.0", " 7 ", "-1.5", "NaN", "Infinity", "12d", "", None, "9" * 25]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(number_from_text("t")).collect()]
    assert got == [9007199254740993, 12, 7, -2, None, None, None, None, None, None]
