"""Shared SQL fragments for the reference queries written in portable SQL.

The reference SQL beside each builder states what the builder returns in
plain SQL over the raw tables (registered as views under their names), so a
second engine can check the Spark plans.
"""

from __future__ import annotations

from starforge.functions.columns import MISSING_TOKENS, UNICODE_WHITESPACE

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def text(col: str) -> str:
    """The column as text with missing tokens as NULL."""
    return f"(CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE {col} END)"


def goals(col: str) -> str:
    """Goals text as INTEGER: tokens are NULL, a '.0' fraction is dropped."""
    return (f"(CASE WHEN {col} IS NULL OR {col} IN ({TOKENS_SQL}) THEN NULL "
            f"ELSE CAST(regexp_replace({col}, '\\.0$', '') AS INTEGER) END)")


def iso_date(col: str) -> str:
    """ISO date text as DATE; a time of day is dropped."""
    return f"(CASE WHEN {col} IS NULL OR {col} IN ({TOKENS_SQL}) THEN NULL ELSE CAST(substr({col}, 1, 10) AS DATE) END)"


def typed_games(table: str = "games", extra: tuple[str, ...] = ()) -> str:
    """A SELECT giving the typed games input from ``table`` (a name or a subquery)."""
    more = "".join(f", {c}" for c in extra)
    return (
        f"SELECT game_id, {text('competition_id')} AS competition_id, season, "
        f"{iso_date('date')} AS date, home_club_id, away_club_id, "
        f"{goals('home_club_goals')} AS home_club_goals, {goals('away_club_goals')} AS away_club_goals{more} "
        f"FROM {table}"
    )


def stripped(col: str) -> str:
    """The text without leading or trailing Unicode whitespace; tokens are NULL."""
    ws = "[" + UNICODE_WHITESPACE + "]"
    return f"regexp_replace({text(col)}, '^{ws}+|{ws}+$', '', 'g')"
