"""Landing-folder ingestion: stage new zip exports, record them, feed the star.

An archive counts as done once its path is in the ingest manifest; done
archives are dropped by an anti join on the path before any content is
opened, so a rerun adds nothing. Staged records are written per archive
with dynamic partition overwrite: ingesting an archive again replaces
its earlier staging instead of adding to it, so a run stopped after staging
but before the manifest append is safe to repeat. The manifest is appended
only after staging succeeded.

Layout of a staging folder::

    <stage>/archive=<sha1 of path>/part-*.parquet
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import sinks
from starforge.plans import pipelines
from starforge.session import new_work_dir, path_exists
from starforge.sources import archives as A
from starforge.sources import inputs
from starforge.sources.tables import read_table

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("member_count", T.IntegerType()),
])
REPORT_SCHEMA = "path string, member string, row_count bigint"
STAGED_SCHEMA = T.StructType([*A.RECORD_SCHEMA.fields, T.StructField("archive", T.StringType())])


def archive_key(path_col: str = "path"):
    return F.sha1(F.col(path_col))


def pending_archives(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archives whose path is not in the manifest (exact match): path, modification_time, length."""
    done = manifest.select("path").where(F.col("path").isNotNull())
    return listing.select("path", "modification_time", "length").join(done, "path", "left_anti")


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """The manifest folder's (path, ingested_at, member_count) rows; empty if it does not exist yet."""
    if not path_exists(spark, manifest_dir):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.parquet(manifest_dir).select(*MANIFEST_SCHEMA.fieldNames())


def stage_archives(spark: SparkSession, contents: DataFrame, stage_dir: str) -> None:
    """Write the records of every top-level CSV member, replacing all of each archive's earlier staging.

    Every archive has at least the row that stands for itself, so its folder is replaced even if
    its members are now empty or gone.
    """
    recs = A.records(contents, with_entries=True).withColumn("archive", archive_key())
    (
        recs.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive")
        .parquet(stage_dir)
    )


def staged_rows(spark: SparkSession, stage_dir: str) -> DataFrame:
    """All staged rows, with those numbered 0 that stand for archives and members."""
    return spark.read.schema(STAGED_SCHEMA).parquet(stage_dir)


def staged_records(spark: SparkSession, stage_dir: str) -> DataFrame:
    """The staged data records: path, member, row_number, record and archive."""
    return staged_rows(spark, stage_dir).where("row_number > 0")


def ingest_folder(spark: SparkSession, folder: str, manifest_dir: str, stage_dir: str,
                  work_dir: str | None = None) -> DataFrame:
    """``ingest`` for the zip files under a landing folder; files already done are listed but never opened."""
    archives = A.zip_files(spark, folder)

    def open_pending(pending: DataFrame) -> DataFrame:
        # Spark keeps the paths it lists on the driver in any case; special characters must not act as patterns
        paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", row["path"]) for row in pending.select("path").collect()]
        return A.zip_files(spark, *paths) if paths else archives.limit(0)

    return ingest(spark, archives, manifest_dir, stage_dir, work_dir, open_pending)


def ingest(spark: SparkSession, archives: DataFrame, manifest_dir: str, stage_dir: str,
           work_dir: str | None = None, open_pending: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Ingest archives not yet in the manifest; return (path, member, row_count) per staged member.

    ``archives`` has path, modification_time, length and content. The content
    is taken from there, or from what ``open_pending`` returns for the pending
    archives' (path, modification_time, length, archive) rows. Every step
    can be repeated: the pending set is fixed in ``work_dir`` the first time,
    staging overwrites each archive's partitions, the report is overwritten,
    and the manifest rows of this run go to their own partition, also by
    overwrite. Running again with the same ``work_dir`` after a stop
    therefore finishes the same run without staging or recording anything
    twice; a new run skips everything the manifest already holds.
    """
    work_dir = work_dir or new_work_dir(spark, "ingest")
    pending_dir = os.path.join(work_dir, "pending")
    if not path_exists(spark, os.path.join(pending_dir, "_SUCCESS")):
        listing = pending_archives(archives, read_manifest(spark, manifest_dir)).withColumn("archive", archive_key())
        listing.write.mode("overwrite").parquet(pending_dir)
    pending = spark.read.parquet(pending_dir)
    if open_pending:
        contents = open_pending(pending)
    else:  # a table may hold many archives in one file: deal them out before they are unzipped
        contents = archives.select("path", "content").join(pending.select("path"), "path", "left_semi").repartition("path")
    stage_archives(spark, contents, stage_dir)

    staged = staged_rows(spark, stage_dir).join(pending.select("archive"), "archive", "left_semi")
    report = staged.where(F.col("member").isNotNull()).groupBy("path", "member").agg(
        F.count_if(F.col("row_number") > 0).alias("row_count"))
    report_dir = os.path.join(work_dir, "report")
    report.write.mode("overwrite").parquet(report_dir)
    report = spark.read.schema(REPORT_SCHEMA).parquet(report_dir)

    done = report.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("member_count"))
    processed = pending.select("path").join(done, "path", "left").select(
        "path", F.current_timestamp().alias("ingested_at"),
        F.coalesce("member_count", F.lit(0)).cast("int").alias("member_count"),
        F.lit(_run_id(work_dir)).alias("run"),
    )
    (processed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(manifest_dir))
    return report


def _run_id(work_dir: str) -> str:
    return hashlib.sha1(work_dir.encode("utf-8")).hexdigest()[:16]


def copy_manifest(spark: SparkSession, manifest: DataFrame, manifest_dir: str) -> None:
    """Start a new manifest folder from an existing manifest table (its own run partition).

    The folder must not exist yet.
    """
    manifest.select(
        "path", F.col("ingested_at").cast(T.TimestampType()), F.col("member_count").cast("int"),
        F.lit("initial").alias("run"),
    ).write.mode("errorifexists").partitionBy("run").parquet(manifest_dir)


def newest_staged(spark: SparkSession, archives: DataFrame, stage_dir: str, names: tuple[str, ...]) -> dict[str, Row]:
    """For each member name, the staged archive holding it with the greatest (modification_time, path)."""
    held = staged_rows(spark, stage_dir).where((F.col("row_number") == 0) & F.col("member").isin(*names))
    newest = F.max(F.struct("modification_time", "path", "archive")).alias("newest")
    found = held.select("member", "path", "archive").join(archives.select("path", "modification_time"), "path")
    return {row["member"]: row["newest"] for row in found.groupBy("member").agg(newest).collect()}  # a row per name


def latest_inputs(spark: SparkSession, archives: DataFrame, stage_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Text columns of each named member, taken from the newest archive that holds it.

    They come from the staged rows. Archives that were ingested elsewhere are staged first, if
    they could be the newest.
    """
    staged = newest_staged(spark, archives, stage_dir, names)
    known = staged_rows(spark, stage_dir).where("member IS NULL").select("path")
    missing = archives.join(known, "path", "left_anti")
    if len(staged) == len(names):
        missing = missing.where(F.col("modification_time") >= F.lit(min(s["modification_time"] for s in staged.values())))
    if not missing.select("path").isEmpty():
        missing.select("path").write.parquet(listed := new_work_dir(spark, "unstaged"))
        wanted = archives.select("path", "content").join(spark.read.parquet(listed), "path", "left_semi")
        stage_archives(spark, wanted.repartition("path"), stage_dir)
        staged = newest_staged(spark, archives, stage_dir, names)
    rows = staged_records(spark, stage_dir)
    return {name: rows.where((F.col("archive") == F.lit(staged[name]["archive"] if name in staged else None))
                             & (F.col("path") == F.lit(staged[name]["path"] if name in staged else None))
                             & (F.col("member") == name)) for name in names}


def ingest_then_surrogate_star(spark: SparkSession, archives: DataFrame, manifest_dir: str, stage_dir: str,
                               database: str) -> DataFrame:
    """Ingest new archives, then (only if that succeeded) refresh the surrogate star.

    The star's games, clubs and competitions come from the newest archive
    holding each file; rows are never combined across archives.
    """
    ingest(spark, archives, manifest_dir, stage_dir)
    wanted = {"games.csv": inputs.GAMES_COLUMNS, "clubs.csv": inputs.CLUBS_COLUMNS,
              "competitions.csv": inputs.COMPETITIONS_COLUMNS}
    recs = latest_inputs(spark, archives, stage_dir, tuple(wanted))
    tables = {name: A.columns_from_records(recs[name], cols, name) for name, cols in wanted.items()}
    return pipelines.surrogate_star_etl(
        spark, database, tables["games.csv"], tables["clubs.csv"], tables["competitions.csv"]
    )


# ---- typed scans of archive members ----------------------------------------

def archive_games(archives: DataFrame) -> DataFrame:
    """Typed games rows of every archive's top-level games.csv, with the archive path."""
    recs = A.records(archives, only=("games.csv",))
    return inputs.typed_games(A.columns_from_records(recs, inputs.GAMES_COLUMNS, "games.csv"), keep=("path",))


def archive_clubs(archives: DataFrame) -> DataFrame:
    """Typed clubs rows of every archive's top-level clubs.csv, with the archive path."""
    recs = A.records(archives, only=("clubs.csv",))
    return inputs.typed_clubs(A.columns_from_records(recs, inputs.CLUBS_COLUMNS, "clubs.csv"), keep=("path",))


# ---- jobs over a folder of raw exports -------------------------------------

def zip_csv_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.members(read_table(spark, base_dir, "landing_archives"))


def ingest_skip_done_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_archives(read_table(spark, base_dir, "landing_archives"),
                            read_table(spark, base_dir, "ingest_manifest"))


def archive_games_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_games(read_table(spark, base_dir, "landing_archives"))


def archive_clubs_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_clubs(read_table(spark, base_dir, "landing_archives"))


def _working_copy(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """A fresh manifest (copied from the export) and staging folder for one run."""
    run = new_work_dir(spark, name)
    manifest_dir = os.path.join(run, "manifest")
    copy_manifest(spark, read_table(spark, base_dir, "ingest_manifest"), manifest_dir)
    return manifest_dir, os.path.join(run, "stage")


def archive_csv_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    manifest_dir, stage_dir = _working_copy(spark, base_dir, "archive-ingest")
    return ingest(spark, read_table(spark, base_dir, "landing_archives"), manifest_dir, stage_dir)


def ingest_then_surrogate_star_job(spark: SparkSession, base_dir: str) -> DataFrame:
    manifest_dir, stage_dir = _working_copy(spark, base_dir, "scheduled-run")
    return ingest_then_surrogate_star(
        spark, read_table(spark, base_dir, "landing_archives"), manifest_dir, stage_dir,
        sinks.fresh_database(spark, "surrogate_star"),
    )



# ---- reference SQL over the raw tables --------------------------------------

INGEST_SKIP_DONE_SQL = """
SELECT path, modification_time, length FROM landing_archives
WHERE path NOT IN (SELECT path FROM ingest_manifest WHERE path IS NOT NULL)
"""
