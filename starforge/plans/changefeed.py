"""The match change feed: latest state per game and merging it into the stars.

Each feed row is a version of one game: an ``upsert`` with its values or a
``delete``. The current state of a game is its version with the greatest
``updated_at``; exact re-deliveries are identical rows, so they never change
the answer, and arrival order plays no part.

The latest version is a ``max`` over a struct that leads with
``updated_at``. That is an ordinary aggregate, so Spark combines it inside
each map task before the shuffle: a game with a huge number of versions
still sends one row per task, never its whole history to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import sql_text
from starforge.operators import sinks
from starforge.plans import natural_star, pipelines, surrogate_star
from starforge.session import temporary_work_dir
from starforge.sources import inputs
from starforge.sources.tables import read_table

# Raw columns of a game that a feed row carries.
GAME_COLUMNS = inputs.GAMES_COLUMNS
DELETE_OP = "delete"


def latest_versions(updates: DataFrame) -> DataFrame:
    """One row per game_id: its newest version (raw columns, op and updated_at), deletes included."""
    values = [c for c in GAME_COLUMNS if c != "game_id"]
    newest = F.max(F.struct("updated_at", "op", *values)).alias("v")
    return (
        updates.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(newest)
        .select("game_id", "v.*")
    )


def current_games(updates: DataFrame) -> DataFrame:
    """Typed current state of every game in the feed whose newest version is not a delete."""
    return _typed_with_updated_at(latest_versions(updates).where(F.col("op") != DELETE_OP))


def _typed_with_updated_at(latest: DataFrame) -> DataFrame:
    typed = inputs.typed_games(latest, keep=("updated_at",))
    return typed.select(*GAME_COLUMNS, "updated_at")


def merged_games(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Raw games with the feed applied: newest versions replace or add games, deletes remove them.

    Games the feed does not mention pass through unchanged. The anti join is
    on the feed's distinct game ids only.
    """
    latest = latest_versions(updates)
    touched = latest.select("game_id")
    untouched = games.select(*GAME_COLUMNS).join(touched, "game_id", "left_anti")
    replaced = latest.where(F.col("op") != DELETE_OP).select(*GAME_COLUMNS)
    return untouched.unionByName(replaced)


def fact_changes(updates: DataFrame) -> DataFrame:
    """Feed turned into natural fact rows plus a ``_deleted`` flag, one row per game.

    One pass over the newest versions: a deleted game keeps only its key (its
    values are not converted), a live one is converted as a games row.
    """
    latest = latest_versions(updates)
    live = F.col("op") != DELETE_OP
    values = [F.col(c) if c == "game_id" else F.when(live, F.col(c)).alias(c) for c in GAME_COLUMNS]
    flagged = latest.select(*values, (~live).alias("_deleted"))
    return natural_star.fact_matches(inputs.typed_games(flagged, keep=("_deleted",)), keep=("_deleted",))


# ---- jobs over a folder of raw exports -------------------------------------

def game_updates_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_games(read_table(spark, base_dir, "game_updates"))


def fact_matches_upsert(spark: SparkSession, database: str, games: DataFrame, updates: DataFrame) -> DataFrame:
    """Build fact_matches from games in ``database``, merge the feed into it, return the table.

    Merging writes a new version of the table and then points the table at it,
    so a stop at any step leaves either the old or the merged table, and a
    rerun gives the same rows.
    """
    spec = natural_star.FACT_MATCHES
    table = sinks.qualified(database, spec.name)
    sinks.publish_star(spark, database, {spec.name: natural_star.fact_matches(inputs.typed_games(games))},
                       {spec.name: spec}, mode="replace")
    sinks.merge_by_key(spark, table, spec, fact_changes(updates))
    return spark.table(table)


def fact_matches_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    database = sinks.fresh_database(spark, "natural_star")
    return fact_matches_upsert(spark, database, read_table(spark, base_dir, "games"),
                               read_table(spark, base_dir, "game_updates"))


def surrogate_star_incremental(spark: SparkSession, database: str, games: DataFrame, updates: DataFrame,
                               clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Refresh the surrogate star over games with the feed applied; return the new fact.

    Date and season keys are renumbered over the merged games, and the fact is
    published together with its dimensions after all keys are checked.
    """
    with temporary_work_dir(spark, "merged-games") as folder:
        merged, = pipelines.written_once(spark, folder, inputs.typed_games(merged_games(games, updates)))
        tables = surrogate_star.build(merged, clubs, competitions)
        sinks.publish_star(spark, database, tables, surrogate_star.SPECS, mode="recreate")
    return spark.table(sinks.qualified(database, "fact_match"))


def surrogate_star_incremental_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return surrogate_star_incremental(
        spark, sinks.fresh_database(spark, "surrogate_star"),
        read_table(spark, base_dir, "games"), read_table(spark, base_dir, "game_updates"),
        surrogate_star.load_clubs(spark, base_dir), surrogate_star.load_competitions(spark, base_dir),
    )


# ---- reference SQL over the raw tables --------------------------------------

_LATEST = """
(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS _rn FROM game_updates
  WHERE game_id IS NOT NULL) WHERE _rn = 1)
"""

GAME_UPDATES_LATEST_SQL = sql_text.typed_games(f"{_LATEST} WHERE op <> 'delete'", extra=("updated_at",))

_MERGED_GAMES = f"""
(SELECT game_id, competition_id, season, date, home_club_id, away_club_id, home_club_goals, away_club_goals
 FROM games WHERE game_id NOT IN (SELECT game_id FROM game_updates WHERE game_id IS NOT NULL)
 UNION ALL
 SELECT game_id, competition_id, season, date, home_club_id, away_club_id, home_club_goals, away_club_goals
 FROM {_LATEST} WHERE op <> 'delete')
"""

FACT_MATCHES_UPSERT_SQL = natural_star.fact_matches_sql(_MERGED_GAMES)

SURROGATE_STAR_INCREMENTAL_SQL = surrogate_star.fact_match_sql(_MERGED_GAMES)

RESULT_COUNTS_SQL = f"""
SELECT competition_id, season,
       CASE WHEN home_club_goals > away_club_goals THEN 'Home Win'
            WHEN home_club_goals < away_club_goals THEN 'Away Win' ELSE 'Draw' END AS result,
       count(*) AS games
FROM ({GAME_UPDATES_LATEST_SQL}) GROUP BY ALL
"""
