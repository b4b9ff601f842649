"""Ingest zip archives as they land, each one once, as a Structured Streaming job.

New files in a landing folder (``binaryFile``) or new rows of an archive
table arrive as micro-batches; each batch runs the batch ingest
(``starforge.plans.ingest.ingest``) with a working folder fixed by the batch
id, so a batch that runs again after a restart finishes the same run rather
than starting another. The manifest keeps an archive from being staged twice
even when the source lists it again. Each batch's report of staged members lies
in its working folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import ingest
from starforge.session import new_work_dir
from starforge.sources.tables import read_table
from starforge.streaming.feed import run_available


def landing_folder_stream(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Zip files appearing under ``folder`` as rows of path, modification_time, length, content."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True).load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def archive_table_stream(spark: SparkSession, folder: str, name: str = "landing_archives") -> DataFrame:
    """Rows of an archive table exported as ``<name>*.parquet``, files or folders of part files, as a stream."""
    path = f"{folder}/{name}*.parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def run_archive_ingest(spark: SparkSession, archives: DataFrame, manifest_dir: str, stage_dir: str,
                       root: str) -> DataFrame:
    """Stage every new archive of the stream; return the reports of all batches so far."""
    def sink(batch: DataFrame, epoch: int) -> None:
        ingest.ingest(spark, batch, manifest_dir, stage_dir, os.path.join(root, "runs", str(epoch)))

    run_available(archives, "append", sink, root)
    return spark.read.schema(ingest.REPORT_SCHEMA).parquet(os.path.join(root, "runs", "*", "report"))


def staged_members(reports: DataFrame) -> DataFrame:
    """(path, member, row_count) of every member that the reported batches staged."""
    return reports.select("path", "member", "row_count")


def stream_archive_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-ingest")
    manifest_dir = os.path.join(root, "manifest")
    ingest.copy_manifest(spark, read_table(spark, base_dir, "ingest_manifest"), manifest_dir)
    return staged_members(run_archive_ingest(
        spark, archive_table_stream(spark, base_dir), manifest_dir, os.path.join(root, "stage"), root))
