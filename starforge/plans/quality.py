"""Data-quality reports: raw value profiles, reference checks and pre-load validation.

These jobs never fail on bad values; they count and classify them, so a team
can see what a load would reject before running it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.functions import sql_text
from starforge.operators.contracts import TableSpec, key_report, key_violations
from starforge.plans import natural_star, surrogate_star
from starforge.plans.surrogate_star import load_clubs, load_competitions, load_games, load_players
from starforge.session import new_work_dir, path_exists
from starforge.sources.tables import read_table

def goal_text_profile(raw_games: DataFrame) -> DataFrame:
    """Every distinct raw goals spelling of both columns, its kind, parsed value and count."""
    cells = raw_games.select(F.explode(F.array("home_club_goals", "away_club_goals")).alias("raw_text"))
    counts = cells.groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    t = F.col("raw_text")
    kind = (
        F.when(t.isNull(), "null")
        .when(C.is_missing_token(t), "token")
        .when(t.rlike(r"^[0-9]+\z"), "whole")
        .when(t.rlike(r"^[0-9]+\.0\z"), "whole_float")
        .otherwise("invalid")
    )
    parsed = F.when(kind.isin("whole", "whole_float"),
                    F.regexp_replace(t, r"\.0$", "").try_cast(T.IntegerType()))
    return counts.select("raw_text", kind.alias("kind"), parsed.alias("parsed"), "occurrences")


QUARANTINE_REASONS = ("missing_club", "unknown_club", "unknown_competition")


def unknown_references(used: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``used._ref`` that are absent from ``listed._ref``.

    Both sides are reduced to distinct ids before the anti join, so the fact
    rows themselves never meet the (possibly large) listing.
    """
    used = used.where(F.col("_ref").isNotNull()).distinct()
    listed = listed.where(F.col("_ref").isNotNull())
    return used.join(listed, "_ref", "left_anti")


def _flag(df: DataFrame, unknown: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` is one of the ``unknown`` ids.

    The unknown ids are few in a healthy export; Spark broadcasts them if their
    size allows it.
    """
    marked = unknown.withColumn(flag, F.lit(True))
    return df.join(marked, df[key] == marked["_ref"], "left").drop("_ref").fillna(False, subset=[flag])


def games_with_reason(games: DataFrame, clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """games plus ``reason``: the first failing reference check, NULL when all pass.

    Checks in order: a NULL club id, a club id not in clubs, a competition id
    not exactly in competitions.
    """
    used_clubs = games.select(F.explode(F.array("home_club_id", "away_club_id")).alias("_ref"))
    bad_clubs = unknown_references(used_clubs, clubs.select(F.col("club_id").alias("_ref")))
    bad_comps = unknown_references(games.select(F.col("competition_id").alias("_ref")),
                                   competitions.select(F.col("competition_id").alias("_ref")))
    g = _flag(games, bad_clubs, "home_club_id", "_home_unknown")
    g = _flag(g, bad_clubs, "away_club_id", "_away_unknown")
    g = _flag(g, bad_comps, "competition_id", "_comp_unknown")
    reason = (
        F.when(F.col("home_club_id").isNull() | F.col("away_club_id").isNull(), "missing_club")
        .when(F.col("_home_unknown") | F.col("_away_unknown"), "unknown_club")
        .when(F.col("competition_id").isNull() | F.col("_comp_unknown"), "unknown_competition")
    )
    return g.withColumn("reason", reason).drop("_home_unknown", "_away_unknown", "_comp_unknown")


def split_games(spark: SparkSession, games: DataFrame, clubs: DataFrame, competitions: DataFrame,
                target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined games under ``target_dir`` in one pass; return both read back.

    Rows are written once, partitioned by status, so the reference checks run
    a single time; ``clean`` and ``quarantine`` are the two partitions. The
    target folder must not exist yet.
    """
    checked = games_with_reason(games, clubs, competitions).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    checked.write.mode("errorifexists").partitionBy("status").parquet(target_dir)
    clean_dir = os.path.join(target_dir, "status=clean")
    quarantine_dir = os.path.join(target_dir, "status=quarantine")
    schema = checked.drop("status").schema
    clean = spark.read.schema(schema).parquet(clean_dir) if path_exists(spark, clean_dir) else spark.createDataFrame([], schema)
    quarantine = (spark.read.schema(schema).parquet(quarantine_dir) if path_exists(spark, quarantine_dir)
                  else spark.createDataFrame([], schema))
    return clean.drop("reason"), quarantine


def orphan_references(fact: DataFrame, clubs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Club and competition ids used by the fact that have no listing, with fact row counts.

    Per-id counts are aggregated first (one row per id), so the anti joins
    against the listings run over distinct ids, not fact rows.
    """
    club_refs = fact.select(F.explode(F.array("home_club_id", "away_club_id")).alias("ref")).where(
        F.col("ref").isNotNull()
    ).groupBy("ref").agg(F.count(F.lit(1)).alias("matches"))
    listed_clubs = clubs.select(F.col("club_id").alias("ref")).where(F.col("ref").isNotNull())
    orphan_clubs = club_refs.join(listed_clubs, "ref", "left_anti").select(
        F.lit("club").alias("kind"), F.col("ref").cast(T.StringType()).alias("ref_id"), "matches"
    )
    comp_refs = fact.where(F.col("competition_id").isNotNull()).groupBy(
        F.col("competition_id").alias("ref")
    ).agg(F.count(F.lit(1)).alias("matches"))
    listed_comps = competitions.select(F.col("competition_id").alias("ref")).where(F.col("ref").isNotNull())
    orphan_comps = comp_refs.join(listed_comps, "ref", "left_anti").select(
        F.lit("competition").alias("kind"), F.col("ref").alias("ref_id"), "matches"
    )
    return orphan_clubs.unionByName(orphan_comps)


def primary_key_check(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row lacks one."""
    return key_violations(df, key)


def _stars(games: DataFrame, clubs: DataFrame, competitions: DataFrame, players: DataFrame):
    surrogate = surrogate_star.build(games, clubs, competitions)
    natural = natural_star.build(games, players, clubs)
    for name, spec in surrogate_star.SPECS.items():
        yield "surrogate", name, surrogate[name], spec
    for name, spec in natural_star.SPECS.items():
        yield "natural", name, natural[name], spec


def star_row_counts(games: DataFrame, clubs: DataFrame, competitions: DataFrame,
                    players: DataFrame) -> DataFrame:
    """Row count of each table of both stars as built from the inputs."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(star).alias("star"), F.lit(name).alias("table_name"), "row_count"
        )
        for star, name, df, _ in _stars(games, clubs, competitions, players)
    ]
    return _union(parts)


def star_key_check(games: DataFrame, clubs: DataFrame, competitions: DataFrame,
                   players: DataFrame) -> DataFrame:
    """Duplicate and NULL primary-key counts for each table of both stars."""
    parts = []
    for star, name, df, spec in _stars(games, clubs, competitions, players):
        report = key_report(df, spec.key)
        parts.append(report.select(
            F.lit(star).alias("star"), F.lit(name).alias("table_name"), "duplicate_keys", "null_keys",
            ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
        ))
    return _union(parts)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- declared-type conformance ---------------------------------------------

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _bad_goals(raw: str) -> Column:
    t = C.null_if_missing(raw)
    whole = t.rlike(C.WHOLE_TEXT)
    as_int = F.regexp_replace(t, r"\.0$", "").try_cast(T.DecimalType(38, 0))
    return t.isNotNull() & (~whole | as_int.isNull() | (as_int > _INT_MAX))


def _bad_date(raw: str) -> Column:
    t = C.null_if_missing(raw)
    parsed = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    return t.isNotNull() & (~t.rlike(C.ISO_DATE_TEXT) | parsed.isNull())


def _too_long(value: Column, limit: int) -> Column:
    return value.isNotNull() & (F.length(value) > limit)


def _out_of_range(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """A whole-number source value that the declared integer type cannot hold."""
    src = df.schema[name].dataType
    if isinstance(src, (T.IntegerType, T.ShortType, T.ByteType)):
        return F.lit(False)
    if isinstance(src, T.LongType):
        if isinstance(dtype, T.LongType):
            return F.lit(False)
        return F.col(name).isNotNull() & ((F.col(name) > _INT_MAX) | (F.col(name) < _INT_MIN))
    t = C.null_if_missing(F.col(name).cast(T.StringType()))
    as_dec = F.regexp_replace(t, r"\.0+$", "").try_cast(T.DecimalType(38, 0))
    lo, hi = (_INT_MIN, _INT_MAX) if isinstance(dtype, T.IntegerType) else (-(2**63), 2**63 - 1)
    return t.isNotNull() & (as_dec.isNull() | (as_dec < lo) | (as_dec > hi))


def _source_text(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return C.null_if_missing(name)
    return F.col(name).cast(T.StringType())


def conformance_checks(raw: dict[str, DataFrame]) -> list[tuple[str, str, str, str, Column]]:
    """(star, table, column, source table, violation predicate) for every declared column."""
    g, c, p = raw["games"], raw["clubs"], raw["players"]
    none = F.lit(False)
    checks: list[tuple[str, str, str, str, Column]] = []

    def add(star, spec: TableSpec, source, predicates: dict[str, Column]):
        for col in spec.column_names:
            checks.append((star, spec.name, col, source, predicates.get(col, none)))

    add("surrogate", surrogate_star.FACT_MATCH, "games", {
        "match_id": _out_of_range(g, "game_id", T.LongType()),
        "home_goals": _bad_goals("home_club_goals"), "away_goals": _bad_goals("away_club_goals"),
        "home_club_id": _out_of_range(g, "home_club_id", T.LongType()),
        "away_club_id": _out_of_range(g, "away_club_id", T.LongType()),
        "date_id": _bad_date("date"),
    })
    add("surrogate", surrogate_star.DIM_SEASON, "games", {})
    add("surrogate", surrogate_star.DIM_CLUB, "clubs", {"club_id": _out_of_range(c, "club_id", T.LongType())})
    add("surrogate", surrogate_star.DIM_COMPETITION, "competitions", {})
    add("surrogate", surrogate_star.DIM_TIME, "games", {
        "match_date": _bad_date("date"), "year": _bad_date("date"), "month": _bad_date("date"),
        "day": _bad_date("date"), "day_of_week": _bad_date("date"),
    })
    add("natural", natural_star.FACT_MATCHES, "games", {
        "game_id": _too_long(_source_text(g, "game_id"), 50),
        "date": _bad_date("date"),
        "season": _too_long(_source_text(g, "season"), 20),
        "competition_id": _too_long(_source_text(g, "competition_id"), 50),
        "home_club_id": _too_long(_source_text(g, "home_club_id"), 50),
        "away_club_id": _too_long(_source_text(g, "away_club_id"), 50),
        "home_club_goals": _bad_goals("home_club_goals"), "away_club_goals": _bad_goals("away_club_goals"),
    })
    add("natural", natural_star.DIM_TIME, "games", {"date": _bad_date("date"), "time_id": _bad_date("date")})
    add("natural", natural_star.DIM_SEASON, "games", {
        "season": _too_long(_source_text(g, "season"), 20), "season_id": _too_long(_source_text(g, "season"), 20),
    })
    add("natural", natural_star.DIM_PLAYERS, "players", {"player_id": _too_long(_source_text(p, "player_id"), 50)})
    add("natural", natural_star.DIM_CLUBS, "clubs", {
        "club_id": _too_long(_source_text(c, "club_id"), 50),
        "squad_size": _out_of_range(c, "squad_size", T.IntegerType()),
    })
    add("natural", natural_star.DIM_COMPETITIONS, "games", {
        "competition_id": _too_long(_source_text(g, "competition_id"), 50),
    })
    return checks


def schema_conform_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared column of both stars, counted over the raw source rows.

    One aggregate per source table computes every column's count in a single
    scan; the counts are then unpivoted into one row per column.
    """
    checks = conformance_checks(raw)
    parts = []
    for source in sorted({check[3] for check in checks}):
        mine = [(i, ch) for i, ch in enumerate(checks) if ch[3] == source]
        sums = raw[source].agg(*[
            F.coalesce(F.sum(pred.cast("long")), F.lit(0)).alias(f"c{i}") for i, (_, _, _, _, pred) in mine
        ])
        rows = F.array(*[
            F.struct(F.lit(star).alias("star"), F.lit(table).alias("table_name"),
                     F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
            for i, (star, table, col, _, _) in mine
        ])
        parts.append(sums.select(F.inline(rows)))
    return _union(parts)


def update_lag_report(updates: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per feed source: rows, rows arriving more than ``late_after_hours`` late, worst lag in seconds."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return updates.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((lag_us > F.lit(late_after_hours * 3600 * 1_000_000)).cast("long")).alias("late_rows"),
        F.max(lag_us).alias("_max_us"),
    ).select("source", "rows", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
             F.expr("_max_us div 1000000").alias("max_lag_seconds"))


# ---- jobs over a folder of raw exports -------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in ("games", "clubs", "players", "competitions")}


def goal_text_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return goal_text_profile(read_table(spark, base_dir, "games"))


def games_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    target = new_work_dir(spark, "games-quarantine")
    _, quarantine = split_games(spark, load_games(spark, base_dir), load_clubs(spark, base_dir),
                                load_competitions(spark, base_dir), target)
    return quarantine.select("game_id", "reason")


def orphan_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    games = load_games(spark, base_dir)
    fact = surrogate_star.fact_match(games, surrogate_star.season_keys(games), surrogate_star.date_keys(games))
    return orphan_references(fact, load_clubs(spark, base_dir), load_competitions(spark, base_dir))


def primary_key_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return primary_key_check(read_table(spark, base_dir, "game_updates"), "game_id")


def star_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_row_counts(load_games(spark, base_dir), load_clubs(spark, base_dir),
                           load_competitions(spark, base_dir), load_players(spark, base_dir))


def star_key_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_key_check(load_games(spark, base_dir), load_clubs(spark, base_dir),
                          load_competitions(spark, base_dir), load_players(spark, base_dir))


def schema_conform_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_conform_report(_raw(spark, base_dir))


def update_lag_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return update_lag_report(read_table(spark, base_dir, "game_updates"))


# ---- reference SQL over the raw tables --------------------------------------

_G = sql_text.typed_games()

GOAL_TEXT_PROFILE_SQL = f"""
WITH cells AS (SELECT home_club_goals AS raw_text FROM games UNION ALL SELECT away_club_goals FROM games)
SELECT raw_text,
       CASE WHEN raw_text IS NULL THEN 'null' WHEN raw_text IN ({sql_text.TOKENS_SQL}) THEN 'token'
            WHEN regexp_matches(raw_text, '^[0-9]+$') THEN 'whole'
            WHEN regexp_matches(raw_text, '^[0-9]+\\.0$') THEN 'whole_float' ELSE 'invalid' END AS kind,
       CASE WHEN regexp_matches(raw_text, '^[0-9]+(\\.0)?$')
            THEN TRY_CAST(regexp_replace(raw_text, '\\.0$', '') AS INTEGER) END AS parsed,
       count(*) AS occurrences
FROM cells GROUP BY raw_text
"""

GAMES_QUARANTINE_SQL = f"""
WITH g AS ({_G})
SELECT game_id,
       CASE WHEN home_club_id IS NULL OR away_club_id IS NULL THEN 'missing_club'
            WHEN home_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)
              OR away_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL) THEN 'unknown_club'
            WHEN competition_id IS NULL
              OR competition_id NOT IN (SELECT competition_id FROM competitions WHERE competition_id IS NOT NULL)
              THEN 'unknown_competition' END AS reason
FROM g
WHERE home_club_id IS NULL OR away_club_id IS NULL
   OR home_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)
   OR away_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)
   OR competition_id IS NULL
   OR competition_id NOT IN (SELECT competition_id FROM competitions WHERE competition_id IS NOT NULL)
"""

ORPHAN_REFERENCES_SQL = f"""
WITH g AS ({_G}),
refs AS (SELECT home_club_id AS ref FROM g WHERE home_club_id IS NOT NULL
         UNION ALL SELECT away_club_id FROM g WHERE away_club_id IS NOT NULL)
SELECT 'club' AS kind, CAST(ref AS VARCHAR) AS ref_id, count(*) AS matches FROM refs
WHERE ref NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL) GROUP BY ref
UNION ALL
SELECT 'competition', competition_id, count(*) FROM g
WHERE competition_id IS NOT NULL
  AND competition_id NOT IN (SELECT competition_id FROM competitions WHERE competition_id IS NOT NULL)
GROUP BY competition_id
"""

PRIMARY_KEY_CHECK_SQL = """
SELECT game_id, count(*) AS copies FROM game_updates GROUP BY game_id HAVING count(*) > 1 OR game_id IS NULL
"""

UPDATE_LAG_REPORT_SQL = """
SELECT source, count(*) AS rows,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(updated_at) > 86400000000 THEN 1 ELSE 0 END) AS late_rows,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM game_updates GROUP BY source
"""

HOURLY_UPDATE_VOLUME_SQL = """
SELECT CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS window_start, source, count(*) AS rows
FROM game_updates GROUP BY ALL
"""
