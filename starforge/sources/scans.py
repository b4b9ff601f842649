"""Typed scans of the raw exports: each input read into its declared schema.

These are the first step of every star job, exposed on their own so a team
can check what a load will see: missing tokens become NULL, ids keep every
digit, goals and dates are parsed strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.functions import sql_text
from starforge.sources import inputs
from starforge.sources.tables import read_table


def games_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_games(read_table(spark, base_dir, "games"))


def clubs_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_clubs(read_table(spark, base_dir, "clubs"))


def competitions_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_competitions(read_table(spark, base_dir, "competitions"))


def players_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.typed_players(read_table(spark, base_dir, "players"))


# ---- reference SQL over the raw tables --------------------------------------

GAMES_SCAN_SQL = sql_text.typed_games()

CLUBS_SCAN_SQL = f"""
SELECT club_id, {sql_text.text('name')} AS name, {sql_text.text('total_market_value')} AS total_market_value,
       squad_size
FROM clubs
"""

COMPETITIONS_SCAN_SQL = f"""
SELECT {sql_text.text('competition_id')} AS competition_id, {sql_text.text('name')} AS name,
       {sql_text.text('country_name')} AS country_name
FROM competitions
"""

PLAYERS_SCAN_SQL = f"""
SELECT player_id, {sql_text.text('name')} AS name, {sql_text.text('country_of_birth')} AS country_of_birth,
       {sql_text.text('country_of_citizenship')} AS country_of_citizenship
FROM players
"""
