"""Cricket exploration: SQL agreement, histogram edges, the heavy-hitter bound and null filling."""

from __future__ import annotations

import pytest

from tessera.operators.profile import histogram
from tessera.operators.sketches import heavy_hitters
from tessera.plans import cricket
from tessera.sources.tables import read_tables
from tests.conftest import assert_same_rows, dataset, duck

CASES = [
    (cricket.cricket_top_players, cricket.TOP_PLAYERS_SQL, True),
    (cricket.cricket_match_frequencies, cricket.MATCH_FREQUENCIES_SQL, False),
    (cricket.cricket_matches_by_year, cricket.MATCHES_BY_YEAR_SQL, False),
    (cricket.cricket_margin_histograms, cricket.MARGIN_HISTOGRAMS_SQL, False),
    (cricket.cricket_winners_by_result, cricket.WINNERS_BY_RESULT_SQL, False),
    (cricket.cricket_toss_win_rate, cricket.TOSS_WIN_RATE_SQL, False),
    (cricket.cricket_delivery_frequencies, cricket.DELIVERY_FREQUENCIES_SQL, False),
    (cricket.cricket_missing_bowling_team, cricket.MISSING_BOWLING_TEAM_SQL, False),
    (cricket.cricket_innings_breakdown, cricket.INNINGS_BREAKDOWN_SQL, False),
    (cricket.cricket_match_preview, cricket.MATCH_PREVIEW_SQL, True),
    (cricket.cricket_team_summary, cricket.TEAM_SUMMARY_SQL, False),
    (cricket.cricket_player_careers, cricket.PLAYER_CAREERS_SQL, False),
    (cricket.cricket_season_table, cricket.SEASON_TABLE_SQL, False),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, name, job, sql, ordered):
    base = dataset(name)
    assert_same_rows(job(spark, base), duck(base, sql), ordered=ordered)


def test_careers_of_the_most_awarded(spark):
    base = dataset("sf0.01")
    everyone = duck(base, cricket.PLAYER_CAREERS_SQL).sort_values(["awards", "player"], ascending=[False, True])
    top = cricket.player_careers(*read_tables(spark, base, "matches", "deliveries"), k=3)
    assert [r.player for r in top.collect()] == everyone.player.head(3).tolist()


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (9.0,), (10.0,), (None,)], "x double")
    got = {r.bin: r.n for r in histogram(df, "x").collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 2}
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = sorted(histogram(const, "x").collect(), key=lambda r: r.bin)
    assert rows[0].lo == 2.5 and rows[-1].hi == pytest.approx(3.5) and sum(r.n for r in rows) == 2


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_heavy_hitters_bound(spark, name):
    base = dataset(name)
    got = {r.player_of_match: r.n_est for r in cricket.cricket_top_players_approx(spark, base).collect()}
    exact = duck(base, "SELECT player_of_match p, count(*) n FROM matches WHERE player_of_match IS NOT NULL GROUP BY 1")
    total = int(exact.n.sum())
    counts = dict(zip(exact.p, exact.n))
    for p, n in counts.items():
        if n >= 0.02 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.01 * total
        assert abs(counts[p] - est) <= 0.01 * total


def test_heavy_hitters_with_one_hot_value_over_many_partitions(spark):
    rows = [("hot",)] * 3000 + [(f"v{i % 997}",) for i in range(6000)] + [("warm",)] * 400
    df = spark.createDataFrame(rows, "p string").repartition(16)
    got = {r.p: r.n_est for r in heavy_hitters(df, "p", 0.02, 0.01).collect()}
    n = len(rows)
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.01 * n
    assert "warm" in got and abs(got["warm"] - 400) <= 0.01 * n
    assert all(k in ("hot", "warm") or k.startswith("v") for k in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fill_deliveries(spark, name):
    base = dataset(name)
    report = {r.column: (r.nulls_before, r.nulls_after) for r in cricket.cricket_fill_deliveries(spark, base).collect()}
    cols = duck(base, "SELECT * FROM deliveries LIMIT 0").columns
    assert set(report) == set(cols)
    for c in cols:
        before = int(duck(base, f'SELECT count(*) - count("{c}") AS n FROM deliveries').n[0])
        after = 0 if c in cricket.DELIVERY_FILLS else before
        assert report[c] == (before, after)
