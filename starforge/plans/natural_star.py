"""The natural-key star: one match fact and five dimensions keyed by their own values.

Ids are stored as decimal text (every digit kept), seasons as the text of
the whole number and dates as dates. Three tables are projections of an
input and three are distinct aggregates over one games column; none needs a
join, so nothing but the small distinct aggregates is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.functions import sql_text
from starforge.operators.contracts import TableSpec
from starforge.operators.keys import distinct_members
from starforge.plans.surrogate_star import load_clubs, load_games, load_players

FACT_MATCHES = TableSpec(
    "fact_matches",
    (
        ("game_id", "VARCHAR(50)"), ("date", "DATE"), ("season", "VARCHAR(20)"),
        ("competition_id", "VARCHAR(50)"), ("home_club_id", "VARCHAR(50)"),
        ("away_club_id", "VARCHAR(50)"), ("home_club_goals", "INT"), ("away_club_goals", "INT"),
        ("result", "STRING"),
    ),
    ("game_id",),
)
DIM_TIME = TableSpec("dim_time", (("date", "DATE"), ("time_id", "DATE")), ("date",))
DIM_SEASON = TableSpec("dim_season", (("season", "VARCHAR(20)"), ("season_id", "VARCHAR(20)")), ("season",))
DIM_PLAYERS = TableSpec(
    "dim_players",
    (
        ("player_id", "VARCHAR(50)"), ("name", "STRING"), ("country_of_birth", "STRING"),
        ("country_of_citizenship", "STRING"),
    ),
    ("player_id",),
)
DIM_CLUBS = TableSpec(
    "dim_clubs",
    (("club_id", "VARCHAR(50)"), ("name", "STRING"), ("total_market_value", "STRING"), ("squad_size", "INT")),
    ("club_id",),
)
DIM_COMPETITIONS = TableSpec(
    "dim_competitions", (("competition_id", "VARCHAR(50)"), ("competition_name", "STRING")), ("competition_id",)
)
# Creation and load order of the target tables.
SPECS: dict[str, TableSpec] = {
    s.name: s for s in (DIM_TIME, DIM_SEASON, DIM_PLAYERS, DIM_CLUBS, DIM_COMPETITIONS, FACT_MATCHES)
}

# The placeholder name every competition of this star carries: a value, not a
# missing marker.
PLACEHOLDER_NAME = "N/A"


def dim_time(games: DataFrame) -> DataFrame:
    """Distinct match dates; time_id equals the date."""
    return distinct_members(games, "date").select("date", F.col("date").alias("time_id"))


def dim_season(games: DataFrame) -> DataFrame:
    """Distinct seasons as text; season_id equals season."""
    text = F.col("season").cast(T.StringType())
    return distinct_members(games, "season").select(text.alias("season"), text.alias("season_id"))


def dim_players(players: DataFrame) -> DataFrame:
    """One row per player: id as text, name and the two countries."""
    return players.select(
        C.id_text("player_id").alias("player_id"), "name", "country_of_birth", "country_of_citizenship"
    )


def dim_clubs(clubs: DataFrame) -> DataFrame:
    """One row per club: id as text, the raw name, market value text and squad size."""
    return clubs.select(C.id_text("club_id").alias("club_id"), "name", "total_market_value", "squad_size")


def dim_competitions(games: DataFrame) -> DataFrame:
    """Competition ids seen in games, exactly as written, with the placeholder name."""
    return distinct_members(games, "competition_id").withColumn(
        "competition_name", F.lit(PLACEHOLDER_NAME)
    )


def fact_matches(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per game: text ids, date, season text, int goals and the result label.

    ``keep`` names extra columns of ``games`` to carry through unchanged.
    """
    return games.select(
        C.id_text("game_id").alias("game_id"),
        "date",
        F.col("season").cast(T.StringType()).alias("season"),
        "competition_id",
        C.id_text("home_club_id").alias("home_club_id"),
        C.id_text("away_club_id").alias("away_club_id"),
        "home_club_goals",
        "away_club_goals",
        C.match_result("home_club_goals", "away_club_goals").alias("result"),
        *keep,
    )


def build(games: DataFrame, players: DataFrame, clubs: DataFrame) -> dict[str, DataFrame]:
    """All six tables, keyed by target table name, from typed inputs."""
    return {
        "dim_time": dim_time(games),
        "dim_season": dim_season(games),
        "dim_players": dim_players(players),
        "dim_clubs": dim_clubs(clubs),
        "dim_competitions": dim_competitions(games),
        "fact_matches": fact_matches(games),
    }


# ---- jobs over a folder of raw exports -------------------------------------

def dim_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_time(load_games(spark, base_dir))


def dim_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_season(load_games(spark, base_dir))


def dim_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_players(load_players(spark, base_dir))


def dim_clubs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_clubs(load_clubs(spark, base_dir))


def dim_competitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_competitions(load_games(spark, base_dir))


def fact_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_matches(load_games(spark, base_dir))


# ---- reference SQL over the raw tables (games, players, clubs) --------------

_TYPED_GAMES = sql_text.typed_games()

DIM_TIME_SQL = f"SELECT DISTINCT date, date AS time_id FROM ({_TYPED_GAMES})"

DIM_SEASON_SQL = """
SELECT DISTINCT CAST(season AS VARCHAR) AS season, CAST(season AS VARCHAR) AS season_id FROM games
"""

DIM_PLAYERS_SQL = f"""
SELECT CAST(player_id AS VARCHAR) AS player_id, {sql_text.text('name')} AS name,
       {sql_text.text('country_of_birth')} AS country_of_birth,
       {sql_text.text('country_of_citizenship')} AS country_of_citizenship
FROM players
"""

DIM_CLUBS_SQL = f"""
SELECT CAST(club_id AS VARCHAR) AS club_id, {sql_text.text('name')} AS name,
       {sql_text.text('total_market_value')} AS total_market_value, squad_size
FROM clubs
"""

DIM_COMPETITIONS_SQL = f"""
SELECT DISTINCT competition_id, 'N/A' AS competition_name FROM ({_TYPED_GAMES})
"""

def fact_matches_sql(games_table: str) -> str:
    """Reference SQL of the natural match fact over a raw games table or subquery."""
    return f"""
SELECT CAST(game_id AS VARCHAR) AS game_id, date, CAST(season AS VARCHAR) AS season, competition_id,
       CAST(home_club_id AS VARCHAR) AS home_club_id, CAST(away_club_id AS VARCHAR) AS away_club_id,
       home_club_goals, away_club_goals,
       CASE WHEN home_club_goals > away_club_goals THEN 'Home Win'
            WHEN home_club_goals < away_club_goals THEN 'Away Win' ELSE 'Draw' END AS result
FROM ({sql_text.typed_games(games_table)})
"""


FACT_MATCHES_SQL = fact_matches_sql("games")
