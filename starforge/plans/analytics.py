"""Match analytics over the typed games and players inputs.

Every report here is a grouped aggregate. Spark aggregates each map task's
rows before the shuffle (partial aggregation), so a competition or club that
holds a large share of all games still sends one row per map task per group,
and only the small per-group results cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.functions import sql_text
from starforge.operators import graph, runs
from starforge.operators.keys import dense_keys, lookup
from starforge.plans import natural_star, surrogate_star
from starforge.plans.surrogate_star import load_clubs, load_competitions, load_games, load_players
from starforge.sources.tables import read_table

_H, _A = "home_club_goals", "away_club_goals"


def scored_games(games: DataFrame) -> DataFrame:
    """Games whose two scores are both known."""
    return games.where(C.scored(_H, _A))


def club_sides(games: DataFrame) -> DataFrame:
    """Each game twice, once from each club's side: club_id, goals_for, goals_against.

    NULL club ids are dropped per side. ``inline`` of a two-element array is a
    narrow operation, so this adds no shuffle.
    """
    sides = F.array(
        F.struct(F.col("home_club_id").alias("club_id"), F.col(_H).alias("goals_for"),
                 F.col(_A).alias("goals_against"), F.lit(True).alias("at_home")),
        F.struct(F.col("away_club_id").alias("club_id"), F.col(_A).alias("goals_for"),
                 F.col(_H).alias("goals_against"), F.lit(False).alias("at_home")),
    )
    others = [c for c in games.columns if c not in ("home_club_id", "away_club_id")]
    return games.select(*others, F.inline(sides)).where(F.col("club_id").isNotNull())


# ---- results and tables -----------------------------------------------------

def results_by_competition_season(games: DataFrame) -> DataFrame:
    """Match results counted per competition, season and result label."""
    fact = natural_star.fact_matches(games)
    return fact.groupBy(
        "competition_id", F.col("season").cast(T.IntegerType()).alias("season"), "result"
    ).agg(F.count(F.lit(1)).alias("matches"))


def club_season_table(games: DataFrame) -> DataFrame:
    """League table per (competition, season, club) over scored matches with both clubs known."""
    played = scored_games(games).where(F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull())
    sides = club_sides(played)
    won = (F.col("goals_for") > F.col("goals_against")).cast("long")
    drawn = (F.col("goals_for") == F.col("goals_against")).cast("long")
    lost = (F.col("goals_for") < F.col("goals_against")).cast("long")
    return sides.groupBy("competition_id", "season", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(won).alias("won"),
        F.sum(drawn).alias("drawn"),
        F.sum(lost).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        (F.sum(won) * 3 + F.sum(drawn)).alias("points"),
    )


def competition_season_standings(games: DataFrame) -> DataFrame:
    """Final position of every club in each competition and season.

    Ranked by points, then goal difference, then goals scored, then the lower
    club id. The ranking window runs over the league table, which already has
    one row per club, so a competition's window holds its clubs, not its games.
    """
    table = club_season_table(games).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("club_id").asc()
    )
    return table.select(
        "competition_id", "season", F.row_number().over(order).cast(T.IntegerType()).alias("position"),
        "club_id", "played", "points", "goal_difference", "goals_for",
    )


def home_advantage_by_season(games: DataFrame) -> DataFrame:
    """Share of home wins, draws and away wins and mean goals per side, per season."""
    s = scored_games(games)
    home_wins = F.sum((F.col(_H) > F.col(_A)).cast("long"))
    return s.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        home_wins.alias("home_wins"),
        F.sum((F.col(_H) == F.col(_A)).cast("long")).alias("draws"),
        F.sum((F.col(_H) < F.col(_A)).cast("long")).alias("away_wins"),
        (home_wins / F.count(F.lit(1))).alias("home_win_rate"),
        F.avg(_H).alias("avg_home_goals"),
        F.avg(_A).alias("avg_away_goals"),
    )


def matches_by_weekday(games: DataFrame) -> DataFrame:
    """Matches, scored matches and mean goals per weekday, read through the calendar dimension.

    Each game looks up its weekday in the calendar dimension (built from the
    same games) by date; the dimension is bounded by the calendar, so the
    lookup is a broadcast join and the games are never shuffled before the
    final, map-side combined aggregate.
    """
    calendar = surrogate_star.dim_time(surrogate_star.date_keys(games))
    joined = lookup(games, calendar, "date", "match_date", ["day_of_week"], null_matches_null=True,
                    bounded_by_calendar=True)
    total = F.col(_H) + F.col(_A)
    return joined.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(total).alias("scored_matches"),
        F.avg(total).alias("avg_goals"),
    )


def club_head_to_head(games: DataFrame) -> DataFrame:
    """Record of every pair of clubs that met in a scored match, pair unordered."""
    s = scored_games(games).where(
        F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull()
        & (F.col("home_club_id") != F.col("away_club_id"))
    )
    home_is_a = F.col("home_club_id") < F.col("away_club_id")
    home_won, away_won = F.col(_H) > F.col(_A), F.col(_H) < F.col(_A)
    a_won = F.when(home_is_a, home_won).otherwise(away_won)
    b_won = F.when(home_is_a, away_won).otherwise(home_won)
    return s.groupBy(
        F.least("home_club_id", "away_club_id").alias("club_a"),
        F.greatest("home_club_id", "away_club_id").alias("club_b"),
    ).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(a_won.cast("long")).alias("club_a_wins"),
        F.sum(b_won.cast("long")).alias("club_b_wins"),
        F.sum((F.col(_H) == F.col(_A)).cast("long")).alias("draws"),
    )


def top_scoring_clubs_per_season(games: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` clubs by goals scored in each season, ties broken by lower club id.

    The filter on ``row_number`` lets Spark cut each season to ``top`` rows in
    every map task before the shuffle (a window group limit), so a season's
    clubs are never gathered whole.
    """
    sides = club_sides(scored_games(games))
    goals = sides.groupBy("season", "club_id").agg(F.sum("goals_for").cast("long").alias("goals"))
    w = Window.partitionBy("season").orderBy(F.col("goals").desc(), F.col("club_id").asc())
    return (
        goals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("season", F.col("rank").cast(T.IntegerType()).alias("rank"), "club_id", "goals")
    )


def competition_goal_stats(games: DataFrame) -> DataFrame:
    """Matches, scored matches, total, mean and largest goals per match, per competition."""
    total = F.col(_H) + F.col(_A)
    return games.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(total).alias("scored_matches"),
        F.sum(total).cast("long").alias("total_goals"),
        F.avg(total).alias("avg_goals"),
        F.max(total).alias("max_goals"),
    )


def player_citizenship_counts(players: DataFrame) -> DataFrame:
    """Players per country of citizenship and how many were born in another country."""
    elsewhere = F.col("country_of_birth").isNotNull() & (
        ~F.col("country_of_birth").eqNullSafe(F.col("country_of_citizenship"))
    )
    return players.groupBy("country_of_citizenship").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(elsewhere.cast("long")).alias("born_elsewhere"),
    )


def season_calendar_span(games: DataFrame) -> DataFrame:
    """First and last match date, match days and matches of each season."""
    return games.groupBy("season").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("match_days"),
        F.count(F.lit(1)).alias("matches"),
    )


def competition_coverage(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Listed and played competitions side by side; unknown codes in games show up unlisted."""
    played = games.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    listed = competitions.select("competition_id").distinct().withColumn("listed", F.lit(True))
    return listed.join(played, "competition_id", "full").select(
        "competition_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        "first_season",
        "last_season",
    )


def dense_club_keys(clubs: DataFrame, games: DataFrame) -> DataFrame:
    """Every club id seen in clubs or games, numbered 1..N by id, flagged if listed."""
    ids = (
        clubs.select("club_id")
        .unionByName(games.select(F.col("home_club_id").alias("club_id")))
        .unionByName(games.select(F.col("away_club_id").alias("club_id")))
    )
    keys = dense_keys(ids, "club_id", "club_key")
    listed = clubs.select("club_id").where(F.col("club_id").isNotNull()).distinct().withColumn("in_clubs", F.lit(True))
    return keys.join(listed, "club_id", "left").select(
        "club_id", "club_key", F.coalesce("in_clubs", F.lit(False)).alias("in_clubs")
    )


def club_match_components(games: DataFrame) -> DataFrame:
    """Clubs grouped by having played each other: component id (smallest club id) and size."""
    vertices = games.select(F.explode(F.array("home_club_id", "away_club_id")).alias("vertex")).where(
        F.col("vertex").isNotNull()
    )
    edges = graph.undirected_edges(games, "home_club_id", "away_club_id")
    comps = graph.component_sizes(graph.connected_components(vertices, edges))
    return comps.select(F.col("vertex").alias("club_id"), F.col("component").alias("component_id"),
                        "component_size")


def club_unbeaten_runs(games: DataFrame) -> DataFrame:
    """Per club: scored matches and the longest run of consecutive matches without a defeat."""
    sides = club_sides(scored_games(games)).withColumn("year", F.year("date"))
    tasks = runs.tasks_for(games.sparkSession, 2 * games.count())  # far cheaper to count than the sides
    result = runs.longest_runs(sides, "club_id", "year", ["date", "game_id"],
                               F.col("goals_for") >= F.col("goals_against"), tasks)
    return result.select("club_id", F.col("events").alias("matches"), F.col("longest").alias("longest_unbeaten"))


# ---- approximate reports ----------------------------------------------------

def _appearances(games: DataFrame) -> DataFrame:
    """(club_id, opponent) once per games row a club appears in, home or away.

    A game whose two club ids are equal is one appearance, not two.
    """
    home = F.col("home_club_id")
    away = F.col("away_club_id")
    away_side = F.when(home.isNull() | (home != away), F.struct(away.alias("club_id"), home.alias("opponent")))
    sides = F.filter(
        F.array(F.struct(home.alias("club_id"), away.alias("opponent")), away_side), lambda x: x.isNotNull()
    )
    return games.select(F.inline(sides)).where(F.col("club_id").isNotNull())


def approx_distinct_opponents(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Matches and an estimate of distinct opponents per club (HyperLogLog++, ``rsd`` error)."""
    return _appearances(games).groupBy("club_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.approx_count_distinct("opponent", rsd).cast(T.DoubleType()).alias("opponents_estimate"),
    )


def approx_goal_quantiles(games: DataFrame, accuracy: int = 10_000, rank_slack: float = 0.01) -> DataFrame:
    """Median and 90th percentile of total goals per scored match, per competition.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries (rank error at most n / ``accuracy``). Goal totals are
    small integers with many ties, so a value's rank (count of values not
    above it) can jump past the target. One more map-side-combined pass
    counts the exact rank of the estimate and of the largest value below it;
    the neighbour is returned when its rank is within ``rank_slack`` of n
    (rounded up) of the target and the estimate's is not, otherwise the
    estimate, which is the usual quantile (smallest value reaching the
    target rank).
    """
    total = (F.col(_H) + F.col(_A)).alias("v")
    s = scored_games(games).select("competition_id", total)
    targets = (0.5, 0.9)
    cands = s.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(targets), accuracy).alias("c")
    )
    small = cands
    v, c = F.col("v"), F.col("c")
    stats = []
    for i in range(len(targets)):
        stats += [
            F.sum((v <= c[i]).cast("long")).alias(f"at{i}"),
            F.sum((v < c[i]).cast("long")).alias(f"below{i}"),
            F.max(F.when(v < c[i], v)).alias(f"prev{i}"),
        ]
    ranks = s.join(small, "competition_id").groupBy("competition_id", "n", "c").agg(*stats)

    def closest(i: int, target: float):
        goal = F.lit(target) * F.col("n")
        tol = F.ceil(F.lit(rank_slack) * F.col("n"))
        estimate_ok = F.abs(F.col(f"at{i}") - goal) <= tol
        prev_ok = F.col(f"prev{i}").isNotNull() & (F.abs(F.col(f"below{i}") - goal) <= tol)
        return F.when(prev_ok & ~estimate_ok, F.col(f"prev{i}")).otherwise(c[i]).cast(T.IntegerType())

    return ranks.select(
        "competition_id", F.col("n").alias("scored_matches"),
        closest(0, targets[0]).alias("p50"), closest(1, targets[1]).alias("p90"),
    )


def busiest_clubs(games: DataFrame, share: float = 0.005) -> DataFrame:
    """Clubs taking part in at least ``share`` of all games, with their appearance counts.

    The counts are exact: a per-club count aggregates map-side to one row per
    club per task, which is as cheap as a sketch and has no error. The number
    of games is a scalar subquery that Spark runs once and inlines.
    """
    n_games = games.select(F.count(F.lit(1))).scalar()
    appearances = _appearances(games).groupBy("club_id").agg(F.count(F.lit(1)).alias("appearances"))
    return appearances.where(F.col("appearances") >= F.lit(share) * n_games).select(
        "club_id", F.col("appearances").cast(T.DoubleType()).alias("appearances_estimate")
    )


# ---- jobs over a folder of raw exports -------------------------------------

def results_by_competition_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return results_by_competition_season(load_games(spark, base_dir))


def club_season_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_season_table(load_games(spark, base_dir))


def competition_season_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition_season_standings(load_games(spark, base_dir))


def home_advantage_by_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return home_advantage_by_season(load_games(spark, base_dir))


def matches_by_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches_by_weekday(load_games(spark, base_dir))


def club_head_to_head_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_head_to_head(load_games(spark, base_dir))


def top_scoring_clubs_per_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_scoring_clubs_per_season(load_games(spark, base_dir))


def competition_goal_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition_goal_stats(load_games(spark, base_dir))


def player_citizenship_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_citizenship_counts(load_players(spark, base_dir))


def season_calendar_span_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_calendar_span(load_games(spark, base_dir))


def competition_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition_coverage(load_games(spark, base_dir), load_competitions(spark, base_dir))


def dense_club_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dense_club_keys(load_clubs(spark, base_dir), load_games(spark, base_dir))


def club_match_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_match_components(read_table(spark, base_dir, "games"))


def club_unbeaten_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_unbeaten_runs(load_games(spark, base_dir))


def approx_distinct_opponents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_opponents(load_games(spark, base_dir))


def approx_goal_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_goal_quantiles(load_games(spark, base_dir))


def busiest_clubs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_clubs(read_table(spark, base_dir, "games"))


# ---- reference SQL over the raw tables --------------------------------------

_G = sql_text.typed_games()
_SCORED = f"(SELECT * FROM ({_G}) WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL)"
_SIDES = f"""(SELECT competition_id, season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga
             FROM {_SCORED} WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL
             UNION ALL
             SELECT competition_id, season, away_club_id, away_club_goals, home_club_goals
             FROM {_SCORED} WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL)"""

RESULTS_BY_COMPETITION_SEASON_SQL = f"""
SELECT competition_id, season,
       CASE WHEN home_club_goals > away_club_goals THEN 'Home Win'
            WHEN home_club_goals < away_club_goals THEN 'Away Win' ELSE 'Draw' END AS result,
       count(*) AS matches
FROM ({_G}) GROUP BY ALL
"""

CLUB_SEASON_TABLE_SQL = f"""
SELECT competition_id, season, club_id, count(*) AS played,
       sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS won, sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS drawn,
       sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
       sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points
FROM {_SIDES} GROUP BY ALL
"""

HOME_ADVANTAGE_BY_SEASON_SQL = f"""
SELECT season, count(*) AS matches,
       sum(CASE WHEN home_club_goals > away_club_goals THEN 1 ELSE 0 END) AS home_wins,
       sum(CASE WHEN home_club_goals = away_club_goals THEN 1 ELSE 0 END) AS draws,
       sum(CASE WHEN home_club_goals < away_club_goals THEN 1 ELSE 0 END) AS away_wins,
       sum(CASE WHEN home_club_goals > away_club_goals THEN 1 ELSE 0 END) / count(*) AS home_win_rate,
       avg(home_club_goals) AS avg_home_goals, avg(away_club_goals) AS avg_away_goals
FROM {_SCORED} GROUP BY season
"""

MATCHES_BY_WEEKDAY_SQL = f"""
SELECT strftime(date, '%A') AS day_of_week, count(*) AS matches,
       count(home_club_goals + away_club_goals) AS scored_matches,
       avg(home_club_goals + away_club_goals) AS avg_goals
FROM ({_G}) GROUP BY 1
"""

CLUB_HEAD_TO_HEAD_SQL = f"""
SELECT least(home_club_id, away_club_id) AS club_a, greatest(home_club_id, away_club_id) AS club_b,
       count(*) AS matches,
       sum(CASE WHEN (home_club_id < away_club_id AND home_club_goals > away_club_goals)
                  OR (home_club_id > away_club_id AND home_club_goals < away_club_goals) THEN 1 ELSE 0 END) AS club_a_wins,
       sum(CASE WHEN (home_club_id < away_club_id AND home_club_goals < away_club_goals)
                  OR (home_club_id > away_club_id AND home_club_goals > away_club_goals) THEN 1 ELSE 0 END) AS club_b_wins,
       sum(CASE WHEN home_club_goals = away_club_goals THEN 1 ELSE 0 END) AS draws
FROM {_SCORED}
WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL AND home_club_id <> away_club_id
GROUP BY 1, 2
"""

TOP_SCORING_CLUBS_PER_SEASON_SQL = f"""
WITH sides AS (
  SELECT season, home_club_id AS club_id, home_club_goals AS g FROM {_SCORED} WHERE home_club_id IS NOT NULL
  UNION ALL
  SELECT season, away_club_id, away_club_goals FROM {_SCORED} WHERE away_club_id IS NOT NULL),
totals AS (SELECT season, club_id, sum(g) AS goals FROM sides GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY goals DESC, club_id ASC) AS rank FROM totals)
SELECT season, CAST(rank AS INTEGER) AS rank, club_id, goals FROM ranked WHERE rank <= 10
"""

COMPETITION_GOAL_STATS_SQL = f"""
SELECT competition_id, count(*) AS matches, count(home_club_goals + away_club_goals) AS scored_matches,
       sum(home_club_goals + away_club_goals) AS total_goals, avg(home_club_goals + away_club_goals) AS avg_goals,
       max(home_club_goals + away_club_goals) AS max_goals
FROM ({_G}) GROUP BY ALL
"""

PLAYER_CITIZENSHIP_COUNTS_SQL = f"""
SELECT citizenship AS country_of_citizenship, count(*) AS players,
       sum(CASE WHEN birth IS NOT NULL AND birth IS DISTINCT FROM citizenship THEN 1 ELSE 0 END) AS born_elsewhere
FROM (SELECT {sql_text.text('country_of_birth')} AS birth,
             {sql_text.text('country_of_citizenship')} AS citizenship FROM players)
GROUP BY 1
"""

SEASON_CALENDAR_SPAN_SQL = f"""
SELECT season, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS match_days,
       count(*) AS matches
FROM ({_G}) GROUP BY season
"""

COMPETITION_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT {sql_text.text('competition_id')} AS competition_id FROM competitions),
played AS (SELECT competition_id, count(*) AS matches, min(season) AS first_season, max(season) AS last_season
           FROM ({_G}) GROUP BY ALL)
SELECT coalesce(l.competition_id, p.competition_id) AS competition_id, l.competition_id IS NOT NULL AS listed,
       coalesce(p.matches, 0) AS matches, p.first_season, p.last_season
FROM listed l FULL OUTER JOIN played p ON l.competition_id = p.competition_id
"""

DENSE_CLUB_KEYS_SQL = """
WITH ids AS (SELECT club_id FROM clubs UNION SELECT home_club_id FROM games UNION SELECT away_club_id FROM games)
SELECT club_id, row_number() OVER (ORDER BY club_id) AS club_key,
       club_id IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL) AS in_clubs
FROM ids WHERE club_id IS NOT NULL
"""

CLUB_UNBEATEN_RUNS_SQL = f"""
WITH sides AS (
  SELECT home_club_id AS club_id, date, game_id, home_club_goals < away_club_goals AS lost FROM {_SCORED}
  WHERE home_club_id IS NOT NULL
  UNION ALL
  SELECT away_club_id, date, game_id, away_club_goals < home_club_goals FROM {_SCORED}
  WHERE away_club_id IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN lost THEN 1 ELSE 0 END)
                         OVER (PARTITION BY club_id ORDER BY date, game_id ROWS UNBOUNDED PRECEDING) AS losses
             FROM sides),
runs AS (SELECT club_id, losses, sum(CASE WHEN lost THEN 0 ELSE 1 END) AS len FROM numbered GROUP BY ALL)
SELECT r.club_id, m.matches, max(r.len) AS longest_unbeaten
FROM runs r JOIN (SELECT club_id, count(*) AS matches FROM sides GROUP BY club_id) m USING (club_id)
GROUP BY r.club_id, m.matches
"""

COMPETITION_SEASON_STANDINGS_SQL = f"""
WITH t AS ({CLUB_SEASON_TABLE_SQL})
SELECT competition_id, season,
       CAST(row_number() OVER (PARTITION BY competition_id, season
                               ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, club_id) AS INTEGER)
         AS position,
       club_id, played, points, goals_for - goals_against AS goal_difference, goals_for
FROM t
"""
