"""Typed input schemas for the four raw football inputs.

The same conversion serves every source: a Parquet export whose text columns
still carry CSV-style values, a CSV file read as all-text columns, or the CSV
members of a landing archive. Columns are chosen by name, so extra columns are
ignored and a missing one is an error that names it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from starforge.functions import columns as C

GAMES_COLUMNS = (
    "game_id", "competition_id", "season", "date",
    "home_club_id", "away_club_id", "home_club_goals", "away_club_goals",
)
CLUBS_COLUMNS = ("club_id", "name", "total_market_value", "squad_size")
COMPETITIONS_COLUMNS = ("competition_id", "name", "country_name")
PLAYERS_COLUMNS = ("player_id", "name", "country_of_birth", "country_of_citizenship")


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


def require_columns(df: DataFrame, names: Sequence[str], what: str) -> None:
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"{what} input lacks required column(s): {', '.join(missing)}")


def _text(df: DataFrame, name: str, cleaned: bool = False) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return df[name] if cleaned else C.null_if_missing(name)
    return df[name].cast(T.StringType())


def _whole(df: DataFrame, name: str, dtype: T.DataType, cleaned: bool = False) -> Column:
    return C.to_whole(df.schema[name].dataType, name, dtype, name, cleaned=cleaned)


def _goals(df: DataFrame, name: str, cleaned: bool = False) -> Column:
    return C.goals_from(df.schema[name].dataType, name, name, cleaned=cleaned)


def _date(df: DataFrame, name: str, cleaned: bool = False) -> Column:
    return C.date_from(df.schema[name].dataType, name, name, cleaned=cleaned)


def _cleaned(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Text columns with missing tokens replaced by NULL, computed once.

    Later conversions refer to these columns several times; keeping the token
    test in its own projection lets Catalyst evaluate it once per value
    instead of inlining it into every reference.
    """
    cols = [df[k] for k in keep]
    for n in names:
        cols.append(C.null_if_missing(n).alias(n) if isinstance(df.schema[n].dataType, T.StringType) else df[n])
    return df.select(*cols)


def typed_games(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """games -> game_id, competition_id, season, date, club ids (bigint) and goals (int).

    ``keep`` names extra source columns to carry through unchanged (for
    example an archive path).
    """
    require_columns(df, GAMES_COLUMNS, "games")
    clean = _cleaned(df, GAMES_COLUMNS, keep)
    return clean.select(
        *[clean[k] for k in keep],
        _whole(clean, "game_id", T.LongType(), True).alias("game_id"),
        _text(clean, "competition_id", True).alias("competition_id"),
        _whole(clean, "season", T.IntegerType(), True).alias("season"),
        _date(clean, "date", True).alias("date"),
        _whole(clean, "home_club_id", T.LongType(), True).alias("home_club_id"),
        _whole(clean, "away_club_id", T.LongType(), True).alias("away_club_id"),
        _goals(clean, "home_club_goals", True).alias("home_club_goals"),
        _goals(clean, "away_club_goals", True).alias("away_club_goals"),
    )


def typed_clubs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """clubs -> club_id bigint, name and market value text as written, squad_size int."""
    require_columns(df, CLUBS_COLUMNS, "clubs")
    return df.select(
        *[df[k] for k in keep],
        _whole(df, "club_id", T.LongType()).alias("club_id"),
        _text(df, "name").alias("name"),
        _text(df, "total_market_value").alias("total_market_value"),
        _whole(df, "squad_size", T.IntegerType()).alias("squad_size"),
    )


def typed_competitions(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """competitions -> competition_id, name, country_name (text, padding kept)."""
    require_columns(df, COMPETITIONS_COLUMNS, "competitions")
    return df.select(
        *[df[k] for k in keep],
        _text(df, "competition_id").alias("competition_id"),
        _text(df, "name").alias("name"),
        _text(df, "country_name").alias("country_name"),
    )


def typed_players(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """players -> player_id bigint, name and both countries as text."""
    require_columns(df, PLAYERS_COLUMNS, "players")
    return df.select(
        *[df[k] for k in keep],
        _whole(df, "player_id", T.LongType()).alias("player_id"),
        _text(df, "name").alias("name"),
        _text(df, "country_of_birth").alias("country_of_birth"),
        _text(df, "country_of_citizenship").alias("country_of_citizenship"),
    )
