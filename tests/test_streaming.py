"""Streaming jobs end equal to their batch counterparts, whatever the batching,
and a restart or a replayed batch neither loses nor repeats anything."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import assert_same_rows
from starforge.plans import changefeed, ingest, natural_star
from starforge.plans import quality
from starforge.sources import inputs
from starforge.sources.tables import read_table
from starforge.streaming import archives, feed, lateness


def split_feed(spark, base, folder, parts=6, seed=3):
    """Write the feed as ``parts`` files whose rows are shuffled across files (late rows included)."""
    rows = read_table(spark, base, "game_updates").withColumn("_part", (F.rand(seed) * parts).cast("int"))
    names = list(range(parts))
    random.Random(seed).shuffle(names)
    for i, p in enumerate(names):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
    files = []
    for i in range(parts):
        src = os.path.join(folder, f"tmp{i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        files.append((os.path.join(src, part), f"game_updates_{i:03d}.parquet"))
    return files, read_table(spark, base, "game_updates").schema


def land(files, landing):
    """Hard-link the split files into the landing folder under feed file names."""
    os.makedirs(landing, exist_ok=True)
    for src, name in files:
        os.link(src, os.path.join(landing, name))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_state_equals_batch_over_shuffled_batches_and_a_restart(spark, odd, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    files, schema = split_feed(spark, odd, os.path.join(tmp_dir, "split"))
    root = os.path.join(tmp_dir, "job")
    for part in (files[:3], files[3:]):
        land(part, landing)
        latest = feed.run_latest_state(spark, feed.feed_stream(spark, landing, files_per_batch=1, schema=schema), root)
    assert len([f for f in os.listdir(os.path.join(root, "latest")) if f.startswith("batch=")]) == len(files)
    assert bag(latest) == bag(changefeed.current_games(read_table(spark, odd, "game_updates")))


def test_a_batch_that_runs_again_changes_nothing(spark, sf001, tmp_dir):
    versions = changefeed.latest_versions(read_table(spark, sf001, "game_updates"))
    table = os.path.join(tmp_dir, "latest")
    sink = feed.batch_partition(table, feed.typed_versions)
    sink(versions, 0)
    first = bag(feed.newest_rows(spark.read.parquet(table), "updated_at"))
    sink(versions.limit(1), 1)  # stopped after some of its rows
    for epoch in (0, 1, 1):
        sink(versions, epoch)
        assert bag(feed.newest_rows(spark.read.parquet(table), "updated_at")) == first
    assert spark.read.parquet(table).count() == 2 * versions.count()


def test_first_batch_of_the_fact_runs_again(spark, sf001, tmp_dir):
    games, updates = (read_table(spark, sf001, name) for name in ("games", "game_updates"))
    table = os.path.join(tmp_dir, "fact")
    sink = feed.fact_sink(games, table)
    for _ in range(2):
        sink(changefeed.latest_versions(updates), 0)
    merged = natural_star.fact_matches(inputs.typed_games(changefeed.merged_games(games, updates)))
    assert bag(feed.newest_rows(spark.read.parquet(table), "batch")) == bag(merged)


def test_fact_upsert_and_result_counts_streams_equal_batch(spark, sf001, tmp_dir):
    files, schema = split_feed(spark, sf001, os.path.join(tmp_dir, "split"), parts=4)
    landing = os.path.join(tmp_dir, "landing")
    land(files, landing)
    games = read_table(spark, sf001, "games")
    fact = feed.run_fact_upsert(spark, games, feed.feed_stream(spark, landing, files_per_batch=1, schema=schema),
                                os.path.join(tmp_dir, "fact"))
    updates = read_table(spark, sf001, "game_updates")
    merged = natural_star.fact_matches(inputs.typed_games(changefeed.merged_games(games, updates)))
    assert bag(fact) == bag(merged)
    counts = feed.run_result_counts(spark, feed.feed_stream(spark, landing, files_per_batch=1, schema=schema),
                                    os.path.join(tmp_dir, "counts"))
    latest = changefeed.current_games(updates)
    want = natural_star.fact_matches(latest).groupBy(
        "competition_id", F.col("season").cast("int").alias("season"), "result").agg(F.count(F.lit(1)).alias("games"))
    assert bag(counts) == bag(want)


def test_hourly_volume_stream_counts_every_row(spark, sf001, tmp_dir):
    files, schema = split_feed(spark, sf001, os.path.join(tmp_dir, "split"), parts=3)
    landing = os.path.join(tmp_dir, "landing")
    land(files, landing)
    volume = feed.run_hourly_volume(spark, feed.feed_stream(spark, landing, files_per_batch=1, schema=schema),
                                    os.path.join(tmp_dir, "vol"))
    updates = read_table(spark, sf001, "game_updates")
    want = updates.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "source").agg(
        F.count(F.lit(1)).alias("rows"))
    assert bag(volume) == bag(want)
    assert quality.update_lag_report(updates).agg(F.sum("rows")).first()[0] == updates.count()


def test_watermark_drops_only_rows_older_than_it(spark, tmp_dir):
    # Made-up feed in two files: the second holds a version far older than the watermark.
    schema = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "game_updates").schema
    landing = os.path.join(tmp_dir, "landing")
    first = [(1, "A", 2020, "2020-01-01", 1, 2, "1", "0", "upsert", "live"),
             (2, "A", 2020, "2020-03-01", 3, 4, "2", "2", "upsert", "live")]
    second = [(1, "A", 2020, "2020-01-01", 1, 2, "5", "5", "upsert", "manual"),
              (2, "A", 2020, "2020-03-01", 3, 4, "3", "2", "upsert", "official")]
    stamps = {0: ["2020-01-01 12:00:00", "2020-03-01 12:00:00"], 1: ["2019-12-01 12:00:00", "2020-03-02 12:00:00"]}
    for i, rows in enumerate((first, second)):
        df = spark.createDataFrame([r + (stamps[i][j], stamps[i][j]) for j, r in enumerate(rows)],
                                   "game_id long, competition_id string, season int, date string, home_club_id long, "
                                   "away_club_id long, home_club_goals string, away_club_goals string, op string, "
                                   "source string, u string, r string")
        df = df.select(*df.columns[:10], F.to_timestamp("u").alias("updated_at"), F.to_timestamp("r").alias("received_at"))
        df.select(*schema.fieldNames()).coalesce(1).write.parquet(os.path.join(landing, f"batch{i}"))
        part = [f for f in os.listdir(os.path.join(landing, f"batch{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(landing, f"batch{i}", part), os.path.join(landing, f"game_updates_{i}.parquet"))
    stream = feed.feed_stream(spark, landing, files_per_batch=1, schema=schema)
    state = feed.run_latest_with_watermark(spark, stream, os.path.join(tmp_dir, "job"), delay="1 day")
    got = {r["game_id"]: (r["home_club_goals"], r["away_club_goals"]) for r in state.collect()}
    assert got == {1: (1, 0), 2: (3, 2)}


def test_archive_stream_stages_each_archive_once(spark, sf001, tmp_dir):
    manifest_dir = os.path.join(tmp_dir, "manifest")
    ingest.copy_manifest(spark, read_table(spark, sf001, "ingest_manifest"), manifest_dir)
    stage_dir = os.path.join(tmp_dir, "stage")
    root = os.path.join(tmp_dir, "job")
    report = archives.run_archive_ingest(spark, archives.archive_table_stream(spark, sf001), manifest_dir, stage_dir, root)
    batch = ingest.ingest(spark, read_table(spark, sf001, "landing_archives"),
                          _fresh_manifest(spark, sf001, tmp_dir),
                          os.path.join(tmp_dir, "stage2"), os.path.join(tmp_dir, "w2"))
    assert bag(report) == bag(batch)
    again = archives.run_archive_ingest(spark, archives.archive_table_stream(spark, sf001), manifest_dir, stage_dir, root)
    assert bag(again) == bag(batch)
    assert ingest.staged_records(spark, stage_dir).count() == sum(r["row_count"] for r in batch.collect())


def _fresh_manifest(spark, base, tmp_dir):
    folder = os.path.join(tmp_dir, "m2")
    ingest.copy_manifest(spark, read_table(spark, base, "ingest_manifest"), folder)
    return folder


def test_late_rows_are_lost_behind_the_watermark(spark, sf001, tmp_dir):
    updates = read_table(spark, sf001, "game_updates")
    # Made-up correction of a game that arrives long after it was written, followed by one in time.
    row = updates.where("op = 'upsert'").orderBy(F.desc("received_at")).limit(1)
    end = updates.agg(F.max("received_at")).first()[0]
    made = [row.withColumns({"game_id": F.lit(-n).cast("long"), "updated_at": F.lit(end - timedelta(days=age)),
                             "received_at": F.lit(end - timedelta(hours=1))}) for n, age in ((1, 200), (2, 1))]
    fed = updates.unionByName(made[0]).unionByName(made[1])
    found = bag(feed.run_deliveries(spark, fed, os.path.join(tmp_dir, "job"), deliveries=3))
    ids = {r[0] for r in found}
    assert -2 in ids and -1 not in ids
    assert ids <= {r[0] for r in bag(changefeed.current_games(fed))}


def test_late_volume_ignores_the_order_of_files(spark, sf001, tmp_dir):
    files, schema = split_feed(spark, sf001, os.path.join(tmp_dir, "split"), parts=3)
    landing = os.path.join(tmp_dir, "landing")
    for part in (files[:1], files[1:]):
        land(part, landing)
        stream = feed.feed_stream(spark, landing, files_per_batch=1, schema=schema)
        volume = lateness.run_late_volume(spark, stream, os.path.join(tmp_dir, "job"))
    assert volume.where("late_rows > 0").count() > 0
    assert_same_rows(volume, sf001, lateness.LATE_VOLUME_SQL)


def test_late_volume_equals_a_plain_scan(spark):
    # Made-up arrivals, many within a second or an hour and some at the same instant.
    rng = random.Random(5)
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = []
    for _ in range(400):
        at = start + timedelta(hours=rng.choice([0, 0, 1, 30, 60]), seconds=rng.randrange(3), microseconds=rng.randrange(4))
        rows.append((at, rng.choice(["live", None]), at - timedelta(hours=rng.choice([0, 1, 23, 24, 25, 50]))))
    want = Counter()
    for at, source, changed in rows:
        earlier = [c for a, _, c in rows if a < at]
        late = bool(earlier) and changed < max(earlier) - timedelta(hours=24)
        hour = at.replace(minute=0, second=0, microsecond=0).timestamp()
        want[hour, source, "rows"] += 1
        want[hour, source, "late"] += late
    table = spark.createDataFrame(rows, "received_at timestamp, source string, updated_at timestamp")
    found = lateness.late_volume(lateness.same_times(table)).withColumn("at", F.unix_seconds("window_start")).collect()
    got = Counter({(r["at"], r["source"], kind): r[column] for r in found for kind, column in (("rows", "rows"), ("late", "late_rows"))})
    assert got == want and len(found) == len({key[:2] for key in want})
    assert lateness.late_volume(lateness.same_times(table.limit(0))).count() == 0
