"""The surrogate-key star: one match fact and four dimensions.

Dates and seasons get dense integer keys 1..N in calendar and numeric order
(NULL last), recomputed from the whole input on every run. The fact carries
club and competition ids as they are, so clubs or competitions missing from
their listings still reach it.

Plan shape: the two keyed dimensions are distinct aggregates over a
two-column projection of games, bounded by the calendar; the fact is a
projection of games with two broadcast lookups, so the fact rows are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.functions import sql_text
from starforge.operators.contracts import TableSpec
from starforge.operators.keys import distinct_members, lookup, number_members
from starforge.sources import inputs
from starforge.sources.tables import read_table

FACT_MATCH = TableSpec(
    "fact_match",
    (
        ("match_id", "BIGINT"), ("home_goals", "INT"), ("away_goals", "INT"),
        ("home_club_id", "BIGINT"), ("away_club_id", "BIGINT"), ("competition_id", "STRING"),
        ("date_id", "BIGINT"), ("season_id", "BIGINT"),
    ),
    ("match_id",),
)
DIM_SEASON = TableSpec("dim_season", (("season_id", "BIGINT"), ("season", "STRING")), ("season_id",))
DIM_CLUB = TableSpec("dim_club", (("club_id", "BIGINT"), ("club_name", "STRING")), ("club_id",))
DIM_COMPETITION = TableSpec(
    "dim_competition",
    (("competition_id", "STRING"), ("competition_name", "STRING"), ("country", "STRING")),
    ("competition_id",),
)
DIM_TIME = TableSpec(
    "dim_time",
    (
        ("date_id", "BIGINT"), ("match_date", "DATE"), ("year", "INT"), ("month", "INT"),
        ("day", "INT"), ("day_of_week", "STRING"),
    ),
    ("date_id",),
)
# Load order of the target tables.
SPECS: dict[str, TableSpec] = {
    s.name: s for s in (FACT_MATCH, DIM_SEASON, DIM_CLUB, DIM_COMPETITION, DIM_TIME)
}


def season_keys(games: DataFrame) -> DataFrame:
    """(season int, season_id): distinct seasons numbered in numeric order, NULL last."""
    return number_members(distinct_members(games, "season"), "season", "season_id")


def date_keys(games: DataFrame) -> DataFrame:
    """(date, date_id): distinct match dates numbered in calendar order, NULL last."""
    return number_members(distinct_members(games, "date"), "date", "date_id")


def dim_season(keys: DataFrame) -> DataFrame:
    """season_id and the season as text of the whole number ('2019')."""
    return keys.select("season_id", F.col("season").cast(T.StringType()).alias("season"))


def dim_time(keys: DataFrame) -> DataFrame:
    """date_id, the date and its calendar parts and full weekday name."""
    d = F.col("date")
    return keys.select(
        "date_id",
        d.alias("match_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        C.weekday_name(d).alias("day_of_week"),
    )


def dim_club(clubs: DataFrame) -> DataFrame:
    """One row per listed club: id and name without surrounding whitespace."""
    return clubs.select("club_id", C.strip_whitespace("name").alias("club_name"))


def dim_competition(competitions: DataFrame) -> DataFrame:
    """Every listed competition, played or not, with its name and country."""
    return competitions.select(
        "competition_id",
        F.col("name").alias("competition_name"),
        F.col("country_name").alias("country"),
    )


def fact_match(games: DataFrame, seasons: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per game with goals, club and competition ids and the two surrogate keys.

    A NULL season or date resolves to the id of the NULL member, so every
    fact row refers to a dimension row.
    """
    base = games.select(
        F.col("game_id").alias("match_id"),
        F.col("home_club_goals").alias("home_goals"),
        F.col("away_club_goals").alias("away_goals"),
        "home_club_id", "away_club_id", "competition_id", "season", "date",
    )
    with_season = lookup(base, seasons, "season", "season", ["season_id"], null_matches_null=True,
                         bounded_by_calendar=True)
    with_date = lookup(with_season, dates, "date", "date", ["date_id"], null_matches_null=True,
                       bounded_by_calendar=True)
    return with_date.select(*FACT_MATCH.column_names)


def build(games: DataFrame, clubs: DataFrame, competitions: DataFrame) -> dict[str, DataFrame]:
    """All five tables, keyed by target table name, from typed inputs."""
    seasons = season_keys(games)
    dates = date_keys(games)
    return {
        "fact_match": fact_match(games, seasons, dates),
        "dim_season": dim_season(seasons),
        "dim_club": dim_club(clubs),
        "dim_competition": dim_competition(competitions),
        "dim_time": dim_time(dates),
    }


# ---- jobs over a folder of raw exports -------------------------------------

def load_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_games(read_table(spark, base_dir, "games"))


def load_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_clubs(read_table(spark, base_dir, "clubs"))


def load_competitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_competitions(read_table(spark, base_dir, "competitions"))


def load_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_players(read_table(spark, base_dir, "players"))


def dim_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_season(season_keys(load_games(spark, base_dir)))


def dim_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_time(date_keys(load_games(spark, base_dir)))


def dim_club_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_club(load_clubs(spark, base_dir))


def dim_competition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_competition(load_competitions(spark, base_dir))


def fact_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    games = load_games(spark, base_dir)
    return fact_match(games, season_keys(games), date_keys(games))


def fact_match_enriched(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact with its dimension attributes looked up by key.

    Every lookup is a left join on the dimension's unique key, so the output
    has exactly one row per fact row; an unmatched or NULL id gives NULLs.
    """
    fact = tables["fact_match"]
    out = lookup(fact, tables["dim_time"], "date_id", "date_id", ["match_date"], bounded_by_calendar=True)
    out = lookup(out, tables["dim_season"], "season_id", "season_id", ["season"], bounded_by_calendar=True)
    out = lookup(out, tables["dim_club"].withColumnRenamed("club_name", "home_club_name"),
                 "home_club_id", "club_id", ["home_club_name"])
    out = lookup(out, tables["dim_club"].withColumnRenamed("club_name", "away_club_name"),
                 "away_club_id", "club_id", ["away_club_name"])
    out = lookup(out, tables["dim_competition"], "competition_id", "competition_id",
                 ["competition_name", "country"])
    return out.select(
        "match_id", "match_date", "season", "competition_id", "competition_name", "country",
        "home_club_id", "home_club_name", "away_club_id", "away_club_name", "home_goals", "away_goals",
    )


def fact_match_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = build(load_games(spark, base_dir), load_clubs(spark, base_dir),
                   load_competitions(spark, base_dir))
    return fact_match_enriched(tables)


# ---- reference SQL over the raw tables (games, clubs, competitions) ---------

_TYPED_GAMES = sql_text.typed_games()

DIM_SEASON_SQL = f"""
SELECT row_number() OVER (ORDER BY season ASC NULLS LAST) AS season_id, CAST(season AS VARCHAR) AS season
FROM (SELECT DISTINCT season FROM games)
"""

DIM_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY d ASC NULLS LAST) AS date_id, d AS match_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_of_week
FROM (SELECT DISTINCT date AS d FROM ({_TYPED_GAMES}))
"""

DIM_CLUB_SQL = f"""
SELECT club_id, {sql_text.stripped('name')} AS club_name FROM clubs
"""

DIM_COMPETITION_SQL = f"""
SELECT {sql_text.text('competition_id')} AS competition_id, {sql_text.text('name')} AS competition_name,
       {sql_text.text('country_name')} AS country
FROM competitions
"""

def fact_match_sql(games_table: str) -> str:
    """Reference SQL of the surrogate match fact over a raw games table or subquery."""
    return f"""
WITH g AS ({sql_text.typed_games(games_table)}),
s AS (SELECT season, row_number() OVER (ORDER BY season ASC NULLS LAST) AS season_id
      FROM (SELECT DISTINCT season FROM g)),
t AS (SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) AS date_id
      FROM (SELECT DISTINCT date FROM g))
SELECT g.game_id AS match_id, g.home_club_goals AS home_goals, g.away_club_goals AS away_goals,
       g.home_club_id, g.away_club_id, g.competition_id, t.date_id, s.season_id
FROM g LEFT JOIN s ON g.season IS NOT DISTINCT FROM s.season
       LEFT JOIN t ON g.date IS NOT DISTINCT FROM t.date
"""


FACT_MATCH_SQL = fact_match_sql("games")

FACT_MATCH_ENRICHED_SQL = f"""
WITH g AS ({_TYPED_GAMES})
SELECT g.game_id AS match_id, g.date AS match_date, CAST(g.season AS VARCHAR) AS season,
       g.competition_id, c.competition_name, c.country,
       g.home_club_id, h.club_name AS home_club_name, g.away_club_id, a.club_name AS away_club_name,
       g.home_club_goals AS home_goals, g.away_club_goals AS away_goals
FROM g
LEFT JOIN ({DIM_COMPETITION_SQL}) c ON g.competition_id = c.competition_id
LEFT JOIN ({DIM_CLUB_SQL}) h ON g.home_club_id = h.club_id
LEFT JOIN ({DIM_CLUB_SQL}) a ON g.away_club_id = a.club_id
"""
