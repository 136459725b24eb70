"""Cricket league exploration: frequencies, histograms, null profiling and filling.

Counting several columns is done in one scan with ``inline`` over (column,
value) pairs and one partially aggregated ``groupBy``, instead of one job per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import fixed, percent, standardize_date
from tessera.operators.cleaning import fill_nulls
from tessera.operators.profile import column_value_counts, histogram, null_counts, top_share
from tessera.operators.sketches import heavy_hitters
from tessera.session import new_work_dir
from tessera.sources.tables import read_tables

RESULTS_WITH_MARGIN = ("runs", "wickets")
DELIVERY_FILLS = {
    # labels written into missing delivery details
    "dismissal_kind": "No Dismissal",
    "player_dismissed": "No one dismissed",
    "fielder": "No fielder",
    "extras_type": "No extra",
}
#: Dismissals that count as the bowler's wicket, and extras that aren't charged to the bowler.
BOWLER_DISMISSALS = ["caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"]
EXTRAS_NOT_BOWLED = ["byes", "legbyes", "penalty"]
_CAREER_SUMS = ["runs", "balls_faced", "dismissals", "wickets", "runs_conceded"]
DELIVERIES_COLUMNS = [
    "id", "inning", "over", "ball", "batsman", "non_striker", "bowler", "batsman_runs", "extra_runs", "total_runs",
    "non_boundary", "is_wicket", "dismissal_kind", "player_dismissed", "fielder", "extras_type", "batting_team",
    "bowling_team",
]
MATCHES_SCHEMA = (
    "id bigint, city string, date string, player_of_match string, venue string, neutral_venue int, team1 string, "
    "team2 string, toss_winner string, toss_decision string, winner string, result string, result_margin double, "
    "eliminator string, method string, umpire1 string, umpire2 string"
)


def top_players(matches: DataFrame) -> DataFrame:
    return (
        matches.where(F.col("player_of_match").isNotNull())
        .groupBy("player_of_match")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("player_of_match").asc())
    )


def match_frequencies(matches: DataFrame) -> DataFrame:
    return column_value_counts(matches, [(c, F.col(c)) for c in ("result", "toss_winner", "city")])


def matches_by_year(matches: DataFrame) -> DataFrame:
    year = F.year(standardize_date("date", "yyyy-MM-dd"))
    return matches.select(year.alias("year")).where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n")
    )


def margin_histograms(matches: DataFrame, bins: int = 10) -> DataFrame:
    decided = matches.where(F.col("result").isin(*RESULTS_WITH_MARGIN))
    return histogram(decided, "result_margin", ["result"], bins)


def winners_by_result(matches: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        matches.where(F.col("result").isin(*RESULTS_WITH_MARGIN) & F.col("winner").isNotNull())
        .groupBy("result", "winner")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_share(counts, ["result"], "winner", "n", k).select("result", "winner", "n", "share")


def toss_win_rate(matches: DataFrame) -> DataFrame:
    won = F.count_if(F.col("toss_winner") == F.col("winner"))
    agg = matches.agg(won.alias("n"), percent(won, F.count("winner")).alias("percent"))
    return agg.withColumn("percent_text", fixed("percent", 2))


def fill_deliveries(deliveries: DataFrame) -> DataFrame:
    return fill_nulls(deliveries, DELIVERY_FILLS)


def fill_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """``column, nulls_before, nulls_after`` for every column of ``before``."""
    b = null_counts(before).withColumnRenamed("nulls", "nulls_before")
    a = null_counts(after).withColumnRenamed("nulls", "nulls_after")
    return b.join(a, "column", "left")


def delivery_frequencies(deliveries: DataFrame) -> DataFrame:
    return column_value_counts(
        deliveries,
        [
            ("dismissal_kind", F.col("dismissal_kind")),
            ("dismissal_kind_filled", F.coalesce(F.col("dismissal_kind"), F.lit(DELIVERY_FILLS["dismissal_kind"]))),
            ("player_dismissed", F.col("player_dismissed")),
            ("bowling_team", F.col("bowling_team")),
            ("id", F.col("id")),
        ],
    )


def missing_bowling_team(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("bowling_team").isNull())


def innings_breakdown(deliveries: DataFrame, match_id) -> DataFrame:
    """Counts of runs per ball and of (filled) dismissal kinds, per innings of one match."""
    one = deliveries.where((F.col("id") == match_id) & F.col("inning").isin(1, 2))
    pairs = F.array(
        F.struct(F.lit("batsman_runs").alias("column"), F.col("batsman_runs").cast("string").alias("value")),
        F.struct(
            F.lit("dismissal_kind").alias("column"),
            F.coalesce(F.col("dismissal_kind"), F.lit(DELIVERY_FILLS["dismissal_kind"])).alias("value"),
        ),
    )
    return (
        one.select("inning", F.inline(pairs))
        .groupBy("inning", "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def match_preview(matches: DataFrame, n: int = 5) -> DataFrame:
    return matches.orderBy(F.col("id").asc()).limit(n)


def team_summary(matches: DataFrame) -> DataFrame:
    per_team = matches.select(
        "id", "winner", "toss_winner", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    )
    won = F.col("winner") == F.col("team")
    toss = F.col("toss_winner") == F.col("team")
    return per_team.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("wins"),
        F.count_if(toss).alias("toss_wins"),
        F.count_if(won & toss).alias("toss_and_match"),
        percent(F.count_if(won), F.count("winner")).alias("win_percent"),
    )


def season_table(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """League table of every season: results, points, net run rate and position per team.

    Deliveries are first added up per match and batting team, so the ball by
    ball table is read once and only its totals meet the teams.
    """
    season = F.year(standardize_date("date", "yyyy-MM-dd")).alias("season")
    teams = F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    games = matches.select("id", season, "winner", teams).where(F.col("season").isNotNull())
    won, open_ = F.count_if(F.col("winner") == F.col("team")), F.count_if(F.col("winner").isNull())
    results = games.groupBy("season", "team").agg(F.count(F.lit(1)).alias("played"), won.alias("won"), open_.alias("no_result"))

    fair = F.coalesce(~F.col("extras_type").isin("wides", "noballs"), F.lit(True))
    batted = deliveries.groupBy("id", "batting_team").agg(F.sum("total_runs").alias("runs"), F.count_if(fair).alias("balls"))
    own, other = F.col("batting_team") == F.col("team"), F.col("batting_team") != F.col("team")
    per_over = lambda side: F.try_divide(F.sum(F.when(side, F.col("runs"))), F.sum(F.when(side, F.col("balls"))) / 6.0)
    rates = (
        games.where(F.col("winner").isNotNull()).join(batted, "id").groupBy("season", "team").agg((per_over(own) - per_over(other)).alias("net_run_rate"))
    )
    # A season has as many rows as teams, so numbering them in one task is cheap.
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team")
    table = results.join(rates, ["season", "team"], "left").withColumn("points", 2 * F.col("won") + F.col("no_result"))
    return table.select(
        "season", F.row_number().over(order).alias("position"), "team", "played", "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"), "no_result", "points", "net_run_rate",
    )


def top_players_approx(matches: DataFrame, support: float = 0.02, error: float = 0.01) -> DataFrame:
    return heavy_hitters(matches, "player_of_match", support, error)


# -- jobs over a dataset folder ------------------------------------------------


def _matches(spark, base):
    return read_tables(spark, base, "matches")[0]


def _deliveries(spark, base):
    return read_tables(spark, base, "deliveries")[0]


def cricket_top_players(spark: SparkSession, base: str) -> DataFrame:
    return top_players(_matches(spark, base))


def cricket_match_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return match_frequencies(_matches(spark, base))


def cricket_matches_by_year(spark: SparkSession, base: str) -> DataFrame:
    return matches_by_year(_matches(spark, base))


def cricket_season_table(spark: SparkSession, base: str) -> DataFrame:
    return season_table(*read_tables(spark, base, "matches", "deliveries"))


def cricket_margin_histograms(spark: SparkSession, base: str) -> DataFrame:
    return margin_histograms(_matches(spark, base))


def cricket_winners_by_result(spark: SparkSession, base: str) -> DataFrame:
    return winners_by_result(_matches(spark, base))


def cricket_toss_win_rate(spark: SparkSession, base: str) -> DataFrame:
    return toss_win_rate(_matches(spark, base))


def cricket_delivery_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return delivery_frequencies(_deliveries(spark, base))


def cricket_missing_bowling_team(spark: SparkSession, base: str) -> DataFrame:
    return missing_bowling_team(_deliveries(spark, base))


def cricket_innings_breakdown(spark: SparkSession, base: str, match_id: int | None = None) -> DataFrame:
    """Breakdown of ``match_id``; by default the match with the smallest id."""
    deliveries = _deliveries(spark, base)
    mid = F.lit(match_id) if match_id is not None else deliveries.select(F.min("id")).scalar()
    return innings_breakdown(deliveries, mid)


def cricket_match_preview(spark: SparkSession, base: str) -> DataFrame:
    return match_preview(_matches(spark, base))


def player_careers(matches: DataFrame, deliveries: DataFrame, k: int | None = None) -> DataFrame:
    """Career figures of everyone who played a delivery or won an award; with ``k`` only those with the most awards.

    Each delivery gives one row for every role in it.  They are summed per
    player and match first, so the matches of a player need no distinct count.
    """
    extras = F.coalesce("extras_type", F.lit(""))
    kind = F.coalesce("dismissal_kind", F.lit(""))

    def role(player: str, plays: bool, **figures: F.Column) -> F.Column:
        values = [figures.get(c, F.lit(0)).cast("long").alias(c) for c in _CAREER_SUMS]
        return F.struct(F.col(player).alias("player"), F.lit(int(plays)).alias("plays"), *values)

    roles = F.array(
        role("batsman", True, runs=F.col("batsman_runs"), balls_faced=extras != "wides"),
        role("non_striker", True),
        role(
            "bowler", True, wickets=kind.isin(BOWLER_DISMISSALS),
            runs_conceded=F.when(~extras.isin(EXTRAS_NOT_BOWLED), F.col("total_runs")),
        ),
        role("player_dismissed", False, dismissals=kind != "retired hurt"),
    )
    sums = [F.sum(c).alias(c) for c in _CAREER_SUMS]
    per_match = deliveries.select("id", F.inline(roles)).groupBy("player", "id").agg(F.max("plays").alias("plays"), *sums)
    awards = matches.groupBy(F.col("player_of_match").alias("player")).agg(F.count(F.lit(1)).alias("awards"))
    careers = (
        per_match.withColumn("awards", F.lit(0).cast("long"))
        .unionByName(awards, allowMissingColumns=True)
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.sum("plays").alias("matches_played"), *sums, F.sum("awards").alias("awards"))
        .na.fill(0)
        .where((F.col("matches_played") > 0) | (F.col("awards") > 0))
        .select(
            "player", "matches_played", "runs", "balls_faced", percent("runs", "balls_faced").alias("strike_rate"),
            "dismissals", "wickets", "runs_conceded", "awards",
        )
    )
    return careers if k is None else careers.orderBy(F.desc("awards"), "player").limit(k)


def cricket_player_careers(spark: SparkSession, base: str) -> DataFrame:
    return player_careers(*read_tables(spark, base, "matches", "deliveries"))


def cricket_team_summary(spark: SparkSession, base: str) -> DataFrame:
    return team_summary(_matches(spark, base))


def cricket_top_players_approx(spark: SparkSession, base: str) -> DataFrame:
    return top_players_approx(_matches(spark, base))


def cricket_fill_deliveries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fill the four delivery details, write the filled table, report nulls before and after.

    ``out`` is the folder for the filled table; by default a new folder under
    the session's checkpoint folder.  The "after" counts are read back from
    the written table.
    """
    deliveries = _deliveries(spark, base)
    out = out or new_work_dir(spark, "deliveries-filled")
    fill_deliveries(deliveries).write.mode("errorifexists").parquet(out)
    return fill_report(deliveries, spark.read.parquet(out))


# -- reference SQL (DuckDB, views named after the tables) ----------------------

TOP_PLAYERS_SQL = """
SELECT player_of_match, count(*) AS n FROM matches WHERE player_of_match IS NOT NULL
GROUP BY player_of_match ORDER BY n DESC, player_of_match ASC
"""

MATCH_FREQUENCIES_SQL = """
SELECT 'result' AS "column", result AS value, count(*) AS n FROM matches WHERE result IS NOT NULL GROUP BY result
UNION ALL SELECT 'toss_winner', toss_winner, count(*) FROM matches WHERE toss_winner IS NOT NULL GROUP BY toss_winner
UNION ALL SELECT 'city', city, count(*) FROM matches WHERE city IS NOT NULL GROUP BY city
"""

MATCHES_BY_YEAR_SQL = """
SELECT CAST(year(TRY_CAST(date AS DATE)) AS INTEGER) AS year, count(*) AS n FROM matches
WHERE TRY_CAST(date AS DATE) IS NOT NULL GROUP BY 1
"""

MARGIN_HISTOGRAMS_SQL = """
WITH v AS (SELECT result, result_margin AS x FROM matches WHERE result IN ('runs', 'wickets') AND result_margin IS NOT NULL),
s AS (SELECT result, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v GROUP BY result),
w AS (SELECT result, lo0, (hi0 - lo0) / 10.0 AS w FROM s),
b AS (SELECT w.result, CAST(g.b AS INTEGER) AS bin, lo0 + (g.b - 1) * w AS lo, lo0 + g.b * w AS hi
      FROM w, range(1, 11) g(b))
SELECT b.result, b.bin, b.lo, b.hi,
       (SELECT count(*) FROM v WHERE v.result = b.result AND v.x >= b.lo AND (v.x < b.hi OR (b.bin = 10 AND v.x <= b.hi))) AS n
FROM b
"""

WINNERS_BY_RESULT_SQL = """
WITH c AS (SELECT result, winner, count(*) AS n FROM matches
           WHERE result IN ('runs', 'wickets') AND winner IS NOT NULL GROUP BY result, winner),
r AS (SELECT *, row_number() OVER (PARTITION BY result ORDER BY n DESC, winner ASC) AS rn FROM c)
SELECT result, winner, n, n * 100.0 / sum(n) OVER (PARTITION BY result) AS share FROM r WHERE rn <= 5
"""

TOSS_WIN_RATE_SQL = """
WITH a AS (SELECT count(*) FILTER (WHERE toss_winner = winner) AS n, count(winner) AS d FROM matches)
SELECT n, CASE WHEN d = 0 THEN NULL ELSE n * 100.0 / d END AS percent,
       CASE WHEN d = 0 THEN NULL ELSE printf('%.2f', round(n * 100.0 / d, 2)) END AS percent_text FROM a
"""

DELIVERY_FREQUENCIES_SQL = """
SELECT 'dismissal_kind' AS "column", dismissal_kind AS value, count(*) AS n FROM deliveries
  WHERE dismissal_kind IS NOT NULL GROUP BY 2
UNION ALL SELECT 'dismissal_kind_filled', coalesce(dismissal_kind, 'No Dismissal'), count(*) FROM deliveries GROUP BY 2
UNION ALL SELECT 'player_dismissed', player_dismissed, count(*) FROM deliveries WHERE player_dismissed IS NOT NULL GROUP BY 2
UNION ALL SELECT 'bowling_team', bowling_team, count(*) FROM deliveries WHERE bowling_team IS NOT NULL GROUP BY 2
UNION ALL SELECT 'id', CAST(id AS VARCHAR), count(*) FROM deliveries GROUP BY 2
"""

MISSING_BOWLING_TEAM_SQL = "SELECT * FROM deliveries WHERE bowling_team IS NULL"

INNINGS_BREAKDOWN_SQL = """
WITH d AS (SELECT * FROM deliveries WHERE id = (SELECT min(id) FROM deliveries) AND inning IN (1, 2))
SELECT inning, 'batsman_runs' AS "column", CAST(batsman_runs AS VARCHAR) AS value, count(*) AS n FROM d GROUP BY 1, 3
UNION ALL SELECT inning, 'dismissal_kind', coalesce(dismissal_kind, 'No Dismissal'), count(*) FROM d GROUP BY 1, 3
"""

MATCH_PREVIEW_SQL = "SELECT * FROM matches ORDER BY id LIMIT 5"

TEAM_SUMMARY_SQL = """
WITH t AS (SELECT id, winner, toss_winner, team1 AS team FROM matches
           UNION SELECT id, winner, toss_winner, team2 FROM matches)
SELECT team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS wins,
       count(*) FILTER (WHERE toss_winner = team) AS toss_wins,
       count(*) FILTER (WHERE winner = team AND toss_winner = team) AS toss_and_match,
       CASE WHEN count(winner) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE winner = team) * 100.0 / count(winner) END AS win_percent
FROM t GROUP BY team
"""

FILL_DELIVERIES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS nulls_before,
        {'0' if c in DELIVERY_FILLS else f'count(*) - count("{c}")'} AS nulls_after FROM deliveries"""
    for c in DELIVERIES_COLUMNS
)

PLAYER_CAREERS_SQL = """
WITH named AS (SELECT batsman AS player, id FROM deliveries UNION SELECT non_striker, id FROM deliveries UNION SELECT bowler, id FROM deliveries),
played AS (SELECT player, count(id) AS n FROM named GROUP BY player),
bat AS (SELECT batsman AS player, sum(batsman_runs) AS runs, count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS balls
        FROM deliveries GROUP BY 1),
gone AS (SELECT player_dismissed AS player, count(*) AS n FROM deliveries WHERE dismissal_kind IS DISTINCT FROM 'retired hurt' GROUP BY 1),
bowl AS (SELECT bowler AS player,
                count(*) FILTER (WHERE dismissal_kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')) AS wickets,
                sum(total_runs) FILTER (WHERE coalesce(extras_type, '') NOT IN ('byes', 'legbyes', 'penalty')) AS conceded
         FROM deliveries GROUP BY 1),
won AS (SELECT player_of_match AS player, count(*) AS n FROM matches GROUP BY 1),
everyone AS (SELECT player FROM played UNION SELECT player FROM won)
SELECT player, coalesce(played.n, 0) AS matches_played, CAST(coalesce(runs, 0) AS BIGINT) AS runs, coalesce(balls, 0) AS balls_faced,
       coalesce(runs, 0) * 100.0 / nullif(balls, 0) AS strike_rate, coalesce(gone.n, 0) AS dismissals, coalesce(wickets, 0) AS wickets,
       CAST(coalesce(conceded, 0) AS BIGINT) AS runs_conceded, coalesce(won.n, 0) AS awards
FROM everyone LEFT JOIN played USING (player) LEFT JOIN bat USING (player) LEFT JOIN gone USING (player)
LEFT JOIN bowl USING (player) LEFT JOIN won USING (player) WHERE player IS NOT NULL
"""

SEASON_TABLE_SQL = """
WITH g AS (SELECT DISTINCT id, CAST(year(TRY_CAST(date AS DATE)) AS INTEGER) AS season, winner, unnest([team1, team2]) AS team
           FROM matches WHERE TRY_CAST(date AS DATE) IS NOT NULL),
r AS (SELECT season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
             count(*) FILTER (winner IS NULL) AS no_result FROM g GROUP BY ALL),
d AS (SELECT g.season, g.team, d.batting_team = g.team AS own, d.total_runs,
             coalesce(d.extras_type NOT IN ('wides', 'noballs'), true) AS fair
      FROM g JOIN deliveries d ON g.id = d.id WHERE g.winner IS NOT NULL),
n AS (SELECT season, team, sum(total_runs) FILTER (own) / nullif(count(*) FILTER (own AND fair) / 6.0, 0)
             - sum(total_runs) FILTER (NOT own) / nullif(count(*) FILTER (NOT own AND fair) / 6.0, 0) AS net_run_rate
      FROM d GROUP BY ALL),
t AS (SELECT r.*, 2 * won + no_result AS points, net_run_rate FROM r LEFT JOIN n USING (season, team))
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, net_run_rate DESC NULLS LAST, team) AS INTEGER) AS position,
       team, played, won, played - won - no_result AS lost, no_result, points, net_run_rate FROM t
"""
