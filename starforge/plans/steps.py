"""Each step of the star builders on its own, over the raw exports.

The builders in ``surrogate_star`` and ``natural_star`` are compositions of
small operators: projections, renames, aliases, constants, lookups, distinct
members, dense keys, sorting, and column conversions. These jobs run one
operator at a time on the real inputs, so each can be checked and timed by
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.functions import sql_text
from starforge.operators.contracts import conform
from starforge.operators.keys import distinct_members, lookup, number_members
from starforge.plans import natural_star, surrogate_star
from starforge.plans.surrogate_star import load_clubs, load_competitions, load_games
from starforge.sources.tables import read_table


def project_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """games columns chosen by name and put in the fact's order (extra columns dropped)."""
    return load_games(spark, base_dir).select(
        "game_id", "home_club_goals", "away_club_goals", "home_club_id", "away_club_id", "competition_id", "date",
    )


def rename_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """competitions with name -> competition_name and country_name -> country."""
    return load_competitions(spark, base_dir).select("competition_id", "name", "country_name").withColumnsRenamed(
        {"name": "competition_name", "country_name": "country"}
    )


def natural_key_alias_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct seasons with season_id a copy of the season value."""
    return distinct_members(load_games(spark, base_dir), "season").withColumn("season_id", F.col("season"))


def constant_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct competition ids of games with the placeholder name added as a constant."""
    return distinct_members(load_games(spark, base_dir), "competition_id").withColumn(
        "competition_name", F.lit(natural_star.PLACEHOLDER_NAME)
    )


def distinct_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (season) members of games; a missing season would be one member."""
    return distinct_members(load_games(spark, base_dir), "season")


def sort_nulls_last_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct seasons in ascending order, missing last, with their position in that order."""
    seasons = distinct_members(load_games(spark, base_dir), "season")
    return seasons.select(
        "season", F.row_number().over(Window.orderBy(F.col("season").asc_nulls_last())).alias("position")
    )


def surrogate_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct match dates numbered 1..N in date order without gaps."""
    return number_members(distinct_members(load_games(spark, base_dir), "date"), "date", "date_id")


def join_attribute_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game's season fetched back from games by game_id with a left lookup."""
    games = load_games(spark, base_dir)
    seasons = games.select(F.col("game_id").alias("gid"), "season")
    return lookup(games.select(F.col("game_id").alias("match_id")), seasons, "match_id", "gid", ["season"])


def join_season_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game's season resolved to its season_id (a missing season matches the missing member)."""
    games = load_games(spark, base_dir)
    keyed = lookup(games.select("game_id", "season"), surrogate_star.season_keys(games), "season", "season",
                   ["season_id"], null_matches_null=True)
    return keyed.select(F.col("game_id").alias("match_id"), "season", "season_id")


def join_date_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game's parsed date resolved to its date_id."""
    games = load_games(spark, base_dir)
    keyed = lookup(games.select("game_id", "date"), surrogate_star.date_keys(games), "date", "date",
                   ["date_id"], null_matches_null=True, bounded_by_calendar=True)
    return keyed.select(F.col("game_id").alias("match_id"), "date", "date_id")


def parse_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """games.date text parsed to a date (time of day dropped; invalid text fails)."""
    raw = read_table(spark, base_dir, "games")
    return raw.select("game_id", C.date_from(raw.schema["date"].dataType, "date").alias("date"))


def date_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and day of every distinct match date."""
    dates = distinct_members(load_games(spark, base_dir), "date")
    return dates.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("day"))


def weekday_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full English weekday name of every distinct match date."""
    dates = distinct_members(load_games(spark, base_dir), "date")
    return dates.select("date", C.weekday_name("date").alias("day_of_week"))


def nullable_int_cast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals text of every game as nullable ints ('2.0' -> 2, tokens -> NULL, fractions fail)."""
    raw = read_table(spark, base_dir, "games")
    return raw.select(
        "game_id",
        C.goals_from(raw.schema["home_club_goals"].dataType, "home_club_goals").alias("home_goals"),
        C.goals_from(raw.schema["away_club_goals"].dataType, "away_club_goals").alias("away_goals"),
    )


def strip_whitespace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Club names without leading or trailing Unicode whitespace."""
    return load_clubs(spark, base_dir).select("club_id", C.strip_whitespace("name").alias("club_name"))


def match_result_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home Win, Away Win or Draw for every game (a missing score is a Draw)."""
    games = load_games(spark, base_dir)
    return games.select("game_id", C.match_result("home_club_goals", "away_club_goals").alias("result"))


def schema_conform_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The natural fact conformed to its declared table types (lengths checked, casts exact)."""
    return conform(natural_star.fact_matches(load_games(spark, base_dir)), natural_star.FACT_MATCHES)


def table_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each natural-star table as built."""
    tables = natural_star.build(load_games(spark, base_dir), surrogate_star.load_players(spark, base_dir),
                                load_clubs(spark, base_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- reference SQL over the raw tables --------------------------------------

_G = sql_text.typed_games()

PROJECT_COLUMNS_SQL = f"""
SELECT game_id, home_club_goals, away_club_goals, home_club_id, away_club_id, competition_id, date FROM ({_G})
"""
RENAME_COLUMNS_SQL = f"""
SELECT {sql_text.text('competition_id')} AS competition_id, {sql_text.text('name')} AS competition_name,
       {sql_text.text('country_name')} AS country FROM competitions
"""
NATURAL_KEY_ALIAS_SQL = "SELECT DISTINCT season, season AS season_id FROM games"
CONSTANT_COLUMN_SQL = f"SELECT DISTINCT competition_id, 'N/A' AS competition_name FROM ({_G})"
DISTINCT_VALUES_SQL = "SELECT DISTINCT season FROM games"
SORT_NULLS_LAST_SQL = """
SELECT season, row_number() OVER (ORDER BY season ASC NULLS LAST) AS position FROM (SELECT DISTINCT season FROM games)
"""
SURROGATE_KEY_SQL = f"""
SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) AS date_id FROM (SELECT DISTINCT date FROM ({_G}))
"""
JOIN_ATTRIBUTE_LOOKUP_SQL = "SELECT game_id AS match_id, season FROM games"
JOIN_SEASON_KEY_SQL = f"""
SELECT g.game_id AS match_id, g.season, s.season_id FROM games g
JOIN (SELECT season, row_number() OVER (ORDER BY season ASC NULLS LAST) AS season_id
      FROM (SELECT DISTINCT season FROM games)) s ON g.season IS NOT DISTINCT FROM s.season
"""
JOIN_DATE_KEY_SQL = f"""
WITH g AS ({_G})
SELECT g.game_id AS match_id, g.date, t.date_id FROM g
JOIN (SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) AS date_id
      FROM (SELECT DISTINCT date FROM g)) t ON g.date IS NOT DISTINCT FROM t.date
"""
PARSE_DATE_SQL = f"SELECT game_id, date FROM ({_G})"
DATE_PARTS_SQL = f"""
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day FROM ({_G})
"""
WEEKDAY_NAME_SQL = f"SELECT DISTINCT date, strftime(date, '%A') AS day_of_week FROM ({_G})"
NULLABLE_INT_CAST_SQL = f"SELECT game_id, home_club_goals AS home_goals, away_club_goals AS away_goals FROM ({_G})"
STRIP_WHITESPACE_SQL = f"SELECT club_id, {sql_text.stripped('name')} AS club_name FROM clubs"
MATCH_RESULT_SQL = f"""
SELECT game_id, CASE WHEN home_club_goals > away_club_goals THEN 'Home Win'
                     WHEN home_club_goals < away_club_goals THEN 'Away Win' ELSE 'Draw' END AS result FROM ({_G})
"""
SCHEMA_CONFORM_SQL = natural_star.FACT_MATCHES_SQL
TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT substr(date, 1, 10) FROM games)
UNION ALL SELECT 'dim_season', count(*) FROM (SELECT DISTINCT season FROM games)
UNION ALL SELECT 'dim_players', count(*) FROM players
UNION ALL SELECT 'dim_clubs', count(*) FROM clubs
UNION ALL SELECT 'dim_competitions', count(*) FROM (SELECT DISTINCT competition_id FROM games)
UNION ALL SELECT 'fact_matches', count(*) FROM games
"""

