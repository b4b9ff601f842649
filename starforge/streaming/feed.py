"""Structured Streaming over the match change feed.

The feed is read as a stream of Parquet files. What a job must remember is in
Spark's state store: ``max(struct(updated_at, ...))`` grouped by game keeps the
newest version of each game, so a late or repeated row never replaces a newer
one and the order or batching of arrival does not matter. Progress and state
are kept in the query's checkpoint; a restart continues where it stopped.

Results are ordinary Parquet tables. Where they hold a row per game, each
micro-batch writes the games it changed to its own partition, ``batch=<id>``, so
a batch that runs again after a stop overwrites its own rows and nothing else;
``newest_rows`` takes a game's last one. Small tallies are replaced whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import columns as C
from starforge.plans import natural_star
from starforge.plans.changefeed import DELETE_OP, GAME_COLUMNS
from starforge.session import new_work_dir
from starforge.sources import inputs
from starforge.sources.tables import read_table

def feed_stream(spark: SparkSession, folder: str, pattern: str = "game_updates*.parquet",
                files_per_batch: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Change-feed exports in ``folder`` that match ``pattern``, files or folders of part files, as a stream."""
    path = os.path.join(folder, pattern)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def newest_versions(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest version of each game seen so far (state store)."""
    values = [c for c in GAME_COLUMNS if c != "game_id"]
    return (
        feed.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.max(F.struct("updated_at", "op", *values)).alias("v"))
        .select("game_id", "v.*")
    )


def typed_versions(versions: DataFrame) -> DataFrame:
    """Raw newest versions to typed rows with ``updated_at`` and a ``deleted`` flag."""
    typed = inputs.typed_games(versions, keep=("updated_at", "op"))
    return typed.select(*GAME_COLUMNS, "updated_at", (F.col("op") == DELETE_OP).alias("deleted"))


def run_available(rows: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], root: str) -> None:
    """Give all rows that have arrived to ``sink`` and stop; ``root`` holds the progress."""
    (rows.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", os.path.join(root, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def batch_partition(table: str, rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A sink that writes ``rows`` of each micro-batch to the batch's own partition of ``table``."""
    def sink(batch: DataFrame, epoch: int) -> None:
        rows(batch).write.mode("overwrite").parquet(os.path.join(table, f"batch={epoch}"))
    return sink


def newest_rows(table: DataFrame, order: str) -> DataFrame:
    """The row of each game that is greatest in ``order``, without deleted games."""
    rest = [c for c in table.columns if c not in ("game_id", "batch")]
    newest = table.groupBy("game_id").agg(F.max_by(F.struct(*rest), order).alias("v")).select("game_id", "v.*")
    return newest.where(~F.col("deleted")).drop("deleted")


# ---- latest state of every game -------------------------------------------

def run_latest_state(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Process what has arrived of the feed; return the current version of every game."""
    table = os.path.join(root, "latest")
    run_available(newest_versions(feed), "update", batch_partition(table, typed_versions), root)
    return newest_rows(spark.read.parquet(table), "updated_at")


def stream_game_updates_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_latest_state(spark, feed_stream(spark, base_dir), new_work_dir(spark, "stream-latest"))


# ---- natural fact kept current from the stream ----------------------------

def fact_sink(games: DataFrame, table: str) -> Callable[[DataFrame, int], None]:
    """A sink that writes the fact rows of changed games; the first batch adds all other games."""
    def changed_facts(batch: DataFrame) -> DataFrame:
        return natural_star.fact_matches(typed_versions(batch), keep=("deleted",))

    def all_facts(batch: DataFrame) -> DataFrame:
        changed = changed_facts(batch)
        start = natural_star.fact_matches(inputs.typed_games(games)).withColumn("deleted", F.lit(False))
        return changed.unionByName(start.join(changed.select("game_id"), "game_id", "left_anti"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch_partition(table, all_facts if epoch == 0 else changed_facts)(batch, epoch)
    return sink


def run_fact_upsert(spark: SparkSession, games: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Merge what has arrived of the feed into the match fact that starts from ``games``; return the fact."""
    table = os.path.join(root, "fact_matches")
    run_available(newest_versions(feed), "update", fact_sink(games, table), root)
    return newest_rows(spark.read.parquet(table), "batch")


def stream_fact_matches_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_fact_upsert(spark, read_table(spark, base_dir, "games"), feed_stream(spark, base_dir),
                           new_work_dir(spark, "stream-fact"))


# ---- tallies, replaced whole by every batch ---------------------------------

def run_tally(spark: SparkSession, rows: DataFrame, tally: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """After each batch, store ``tally`` of the streaming aggregate ``rows`` as it then stands."""
    table = os.path.join(root, "tally")

    def sink(state: DataFrame, epoch: int) -> None:
        tally(state).write.mode("overwrite").parquet(table)

    run_available(rows, "complete", sink, root)
    return spark.read.parquet(table)


def result_counts(versions: DataFrame) -> DataFrame:
    """Games per competition, season and result, deleted ones left out."""
    live = typed_versions(versions).where(~F.col("deleted"))
    result = C.match_result("home_club_goals", "away_club_goals").alias("result")
    return live.groupBy("competition_id", "season", result).agg(F.count(F.lit(1)).alias("games"))


def run_result_counts(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Results over the current version of every game: a corrected game moves to its new group."""
    return run_tally(spark, newest_versions(feed), result_counts, root)


def stream_result_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_result_counts(spark, feed_stream(spark, base_dir), new_work_dir(spark, "stream-counts"))


def hourly_volume(feed: DataFrame) -> DataFrame:
    """Streaming count of all feed rows per arrival hour and source, however late or unordered.

    There is no watermark, which would drop rows: the state is one row per hour and source.
    """
    return (
        feed.groupBy(F.window("received_at", "1 hour").alias("w"), "source")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), "source", "rows")
    )


def run_hourly_volume(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    return run_tally(spark, hourly_volume(feed), lambda volume: volume, root)


def hourly_update_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_hourly_volume(spark, feed_stream(spark, base_dir), new_work_dir(spark, "stream-volume"))


# ---- latest state with an event-time watermark -----------------------------

_VERSION_FIELDS = ["game_id", "updated_at", "op", *[c for c in GAME_COLUMNS if c != "game_id"]]


def within_watermark(feed: DataFrame, delay: str = "3 days") -> DataFrame:
    """Feed rows minus repeats and minus rows older than the event-time watermark.

    The watermark trails the newest ``updated_at`` seen by ``delay``. Spark
    drops a row whose ``updated_at`` is already behind it as too late, and
    forgets the (game_id, updated_at) pairs it used to drop repeats once the
    watermark passes them, so the operator's state stays bounded.
    """
    return (
        feed.where(F.col("game_id").isNotNull())
        .select(*_VERSION_FIELDS)
        .withWatermark("updated_at", delay)
        .dropDuplicatesWithinWatermark(["game_id", "updated_at"])
    )


def newest_in_batch(batch: DataFrame) -> DataFrame:
    """The newest version of each game among a batch's rows, typed."""
    return typed_versions(newest_versions(batch))


def run_latest_with_watermark(spark: SparkSession, feed: DataFrame, root: str, delay: str = "3 days") -> DataFrame:
    """Like ``run_latest_state``, but without rows that arrive behind the watermark."""
    table = os.path.join(root, "latest")
    run_available(within_watermark(feed, delay), "append", batch_partition(table, newest_in_batch), root)
    return newest_rows(spark.read.parquet(table), "updated_at")


def run_deliveries(spark: SparkSession, feed: DataFrame, root: str, days: int = 14, deliveries: int = 6) -> DataFrame:
    """``run_latest_with_watermark`` over a stored feed, in the order in which its rows arrived.

    The last ``deliveries`` periods of ``days`` days are processed one after another, all rows
    before them at once. A watermark moves between batches only, so in a single batch no row would
    be late.
    """
    landing = os.path.join(root, "landing")
    end = feed.agg(F.max("received_at")).first()[0]
    edges = [None, *(end - timedelta(days=days * i) for i in reversed(range(deliveries + 1)))] if end else [None, None]
    for i, (after, until) in enumerate(zip(edges, edges[1:])):
        rows = feed if until is None else feed.where(F.col("received_at") <= F.lit(until))
        rows = rows if after is None else rows.where(F.col("received_at") > F.lit(after))
        rows.write.mode("overwrite").parquet(os.path.join(landing, f"game_updates-{i:03d}.parquet"))
        latest = run_latest_with_watermark(spark, feed_stream(spark, landing, schema=feed.schema), root)
    return latest


def stream_late_updates_watermark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_deliveries(spark, read_table(spark, base_dir, "game_updates"), new_work_dir(spark, "stream-watermark"))
