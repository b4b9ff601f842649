"""Everything that a landing folder's exports have held, not only the latest: typed tables, a star and histories.

Every archive is unzipped once per run. Its records are stored as they are, and all that follows reads
them from there. The order of the archives and of their rows plays no part.

* ``stage_typed`` turns the members of one name into one table, with a type for each column that fits the
  values of all exports.
* ``history_star`` builds the surrogate-key star from the newest exported version of every row.
* ``dimension_history`` keeps every version of clubs and competitions with its period.

All tables are written anew by each run, so running again on the same archives gives the same tables.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.operators import sinks
from starforge.operators.contracts import ContractViolation, TableSpec, key_report
from starforge.plans import surrogate_star
from starforge.plans.pipelines import written_once
from starforge.session import temporary_work_dir
from starforge.sources import archives as A
from starforge.sources import inputs
from starforge.sources.tables import read_table

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXTS = ("true", "True", "TRUE", "false", "False", "FALSE")
#: How the text of each type is recognised; of those that fit all values, the first is taken.
TYPE_TESTS = {
    "bigint": lambda text: text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(),
    "double": lambda text: text.rlike(DECIMAL_TEXT),
    "boolean": lambda text: text.isin(*BOOLEAN_TEXTS),
}

DIM_CLUB_HISTORY, DIM_COMPETITION_HISTORY = (
    TableSpec(name, (("member_id", "STRING"), ("version", "INT"), ("name", "STRING"), ("country", "STRING"),
                     ("valid_from", "TIMESTAMP"), ("valid_to", "TIMESTAMP"), ("is_current", "BOOLEAN")), ("member_id", "version"))
    for name in ("dim_club_history", "dim_competition_history"))


def stored_records(spark: SparkSession, archives: DataFrame, folder: str, only: tuple[str, ...] | None = None) -> DataFrame:
    """The archives' records, each archive unzipped once; rows numbered 0 hold the members' column names."""
    contents = archives.select("path", "content").repartition("path")  # one file may hold many archives
    found = A.records(contents, only=only, with_entries=True).where(F.col("member").isNotNull())
    return written_once(spark, os.path.join(folder, "records"), found)[0]


# ---- typed tables without a declared schema ---------------------------------

def infer_types(records: DataFrame) -> DataFrame:
    """(member, column_name, inferred_type, row_count, missing_count) over all archives.

    One aggregate, combined before the shuffle: a type fits a column if it fits in every part of the rows.
    """
    fields = records.select("member", F.explode("record").alias("column_name", "text"))
    text = F.col("text")
    fields = fields.select("member", "column_name", C.null_if_missing("text").alias("text"))
    found = fields.groupBy("member", "column_name").agg(
        F.count("text").alias("values"), *[F.bool_and(F.when(text.isNotNull(), fits(text))).alias(name) for name, fits in TYPE_TESTS.items()])
    kind = F.lit("string")
    for name in reversed(TYPE_TESTS):
        kind = F.when(F.col(name), name).otherwise(kind)  # null, as for a column without values, doesn't fit
    rows = records.groupBy("member").agg(F.count_if(F.col("row_number") > 0).alias("row_count"))
    return found.join(rows, "member").select(
        "member", "column_name", kind.alias("inferred_type"), "row_count", (F.col("row_count") - F.col("values")).alias("missing_count"))


def unique_names(names: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """The names, numbered where one differs from an earlier one by case alone, as Spark doesn't tell these apart."""
    seen, out = {t.lower() for t in taken}, []
    for name in names:
        label, n = name, 2
        while label.lower() in seen:
            label, n = f"{name}_{n}", n + 1
        seen.add(label.lower())
        out.append(label)
    return out


def stage_typed(spark: SparkSession, archives: DataFrame, database: str) -> DataFrame:
    """Write one table per member name into ``database`` and return the types of all columns.

    A table has the rows of all archives, with ``archive_path`` first. Earlier tables of these names are replaced.
    """
    sinks.ensure_database(spark, database)
    folder = sinks.version_folder(spark, database, "typed-staging")
    with temporary_work_dir(spark, "archive-records") as scratch:
        records = stored_records(spark, archives, scratch)
        types, = written_once(spark, os.path.join(folder, "types"), infer_types(records))
        by_member: dict[str, list] = {}
        for row in types.orderBy("member", "column_name").collect():  # as many rows as the headers have names
            by_member.setdefault(row["member"], []).append(row)
        tables = unique_names([re.sub(r"\W", "_", member.removesuffix(".csv")) for member in by_member])
        for table, (member, columns) in zip(tables, by_member.items()):
            labels = unique_names([c["column_name"] for c in columns], taken=("archive_path",))
            values = [C.null_if_missing(F.col("record")[c["column_name"]]).cast(c["inferred_type"]).alias(label)
                      for c, label in zip(columns, labels)]
            rows = records.where((F.col("member") == member) & (F.col("row_number") > 0))
            rows.select(F.col("path").alias("archive_path"), *values).write.parquet(os.path.join(folder, table))
        for table in tables:  # only once all are written
            target = sinks.qualified(database, table)
            spark.sql(f"DROP TABLE IF EXISTS {target}")
            spark.catalog.createTable(f"{database}.{table}", os.path.join(folder, table), "parquet")
    return types


# ---- the star over all exports ------------------------------------------------

def check_members(tables: dict[str, DataFrame], keys: dict[str, str]) -> None:
    """Fail if an export lists a row without an id, or one id twice."""
    for name, rows in tables.items():
        report = key_report(rows, ("path", keys[name])).first()
        if report["duplicate_keys"] or report["null_keys"]:
            raise ContractViolation(f"{name}: {report['duplicate_keys']} ids repeated in one export, {report['null_keys']} rows without an id")


def newest_rows(rows: DataFrame, exports: DataFrame, key: str) -> DataFrame:
    """For each ``key`` its whole row from the latest export that has it, with that export's ``path``."""
    rest = [c for c in rows.columns if c not in (key, "path")]
    newest = F.max(F.struct("modification_time", "path", *rest)).alias("v")
    return rows.join(exports, "path").groupBy(key).agg(newest).select(key, "v.path", *[f"v.{c}" for c in rest])


def history_star(spark: SparkSession, archives: DataFrame, database: str) -> DataFrame:
    """Load the surrogate-key star in ``database`` from all exports; return its fact with the path of each row's archive.

    The typed rows of all exports stay in ``database`` as ``staged_games``, ``staged_clubs`` and ``staged_competitions``.
    """
    members = {"games": (inputs.GAMES_COLUMNS, inputs.typed_games, "game_id"),
               "clubs": (inputs.CLUBS_COLUMNS, inputs.typed_clubs, "club_id"),
               "competitions": (inputs.COMPETITIONS_COLUMNS, inputs.typed_competitions, "competition_id")}
    exports = archives.select("path", "modification_time")
    sinks.ensure_database(spark, database)
    folder = sinks.version_folder(spark, database, "staged-exports")
    with temporary_work_dir(spark, "archive-records") as scratch:
        records = stored_records(spark, archives, scratch, tuple(f"{name}.csv" for name in members))
        staged = {}
        for name, (columns, typed, _) in members.items():
            own = records.where((F.col("member") == f"{name}.csv") & (F.col("row_number") > 0))
            rows = typed(A.columns_from_records(own, columns, f"{name}.csv"), keep=("path",))
            staged[name], = written_once(spark, os.path.join(folder, name), rows)
        check_members(staged, {name: key for name, (*_, key) in members.items()})
        newest = {name: newest_rows(staged[name], exports, key) for name, (*_, key) in members.items()}
        games, = written_once(spark, os.path.join(scratch, "newest"), newest["games"])
        tables = surrogate_star.build(games, newest["clubs"], newest["competitions"])
        sinks.publish_star(spark, database, tables, surrogate_star.SPECS, mode="recreate")
        for name in members:
            spark.sql(f"DROP TABLE IF EXISTS {sinks.qualified(database, f'staged_{name}')}")
            spark.catalog.createTable(f"{database}.staged_{name}", os.path.join(folder, f"{name}/0"), "parquet")
    sources = newest_rows(spark.table(f"{database}.staged_games").select("path", "game_id"), exports, "game_id")
    fact = spark.table(sinks.qualified(database, "fact_match"))
    return fact.join(sources.withColumnRenamed("game_id", "match_id"), "match_id").select(*fact.columns, "path")


# ---- dimensions with all their versions ---------------------------------------

def versions(listed: DataFrame) -> DataFrame:
    """Periods of unchanged values, from (member_id, name, country, path, modification_time) of every export.

    A member has one row per export at most, so the windows stay small.
    """
    in_order = Window.partitionBy("member_id").orderBy("modification_time", "path")
    value = F.struct("name", "country")
    begun = listed.withColumn("before", F.lag(value).over(in_order)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(value))
    until = F.lead("modification_time").over(in_order)
    return begun.select("member_id", F.row_number().over(in_order).alias("version"), "name", "country",
                        F.col("modification_time").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def dimension_history(spark: SparkSession, archives: DataFrame, database: str) -> DataFrame:
    """Write both versioned dimensions into ``database`` and return their rows, with ``dimension`` first."""
    exports = archives.select("path", "modification_time")
    with temporary_work_dir(spark, "archive-records") as scratch:
        records = stored_records(spark, archives, scratch, ("clubs.csv", "competitions.csv")).where("row_number > 0")
        clubs = A.columns_from_records(records.where("member = 'clubs.csv'"), inputs.CLUBS_COLUMNS, "clubs.csv")
        competitions = A.columns_from_records(records.where("member = 'competitions.csv'"), inputs.COMPETITIONS_COLUMNS, "competitions.csv")
        typed = dict(zip(("clubs", "competitions"), written_once(
            spark, os.path.join(scratch, "typed"), inputs.typed_clubs(clubs, keep=("path",)),
            inputs.typed_competitions(competitions, keep=("path",)))))
        check_members(typed, {"clubs": "club_id", "competitions": "competition_id"})
        club = typed["clubs"].select("path", C.id_text("club_id").alias("member_id"), C.strip_whitespace("name").alias("name"),
                                     F.lit(None).cast("string").alias("country"))
        competition = typed["competitions"].select("path", F.col("competition_id").alias("member_id"), "name",
                                                   F.col("country_name").alias("country"))
        specs = {spec.name: spec for spec in (DIM_CLUB_HISTORY, DIM_COMPETITION_HISTORY)}
        tables = {name: versions(rows.join(exports, "path")) for name, rows in zip(specs, (club, competition))}
        sinks.publish_star(spark, database, tables, specs, mode="recreate")
    labels = {"club": DIM_CLUB_HISTORY, "competition": DIM_COMPETITION_HISTORY}
    club, competition = (spark.table(sinks.qualified(database, spec.name)).select(F.lit(label).alias("dimension"), "*")
                         for label, spec in labels.items())
    return club.unionByName(competition)


# ---- jobs over a folder of raw exports -------------------------------------

def archive_typed_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_typed(spark, read_table(spark, base_dir, "landing_archives"), sinks.fresh_database(spark, "typed_staging"))


def archive_history_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_star(spark, read_table(spark, base_dir, "landing_archives"), sinks.fresh_database(spark, "surrogate_star"))


def club_competition_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimension_history(spark, read_table(spark, base_dir, "landing_archives"), sinks.fresh_database(spark, "dimensions"))
