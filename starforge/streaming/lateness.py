"""How many change rows arrive late, hour by hour.

A row is late if, before it arrived, the feed already held a change made more than a day
after the row's own. That compares each row with all that arrived earlier, so it can't be
settled while files may still come in any order. The stream therefore stores how many rows
share their times and source, each micro-batch in its own partition, and ``late_volume``
reads that table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import new_work_dir
from starforge.streaming.feed import batch_partition, feed_stream, run_available


def same_times(feed: DataFrame) -> DataFrame:
    return feed.groupBy("received_at", "source", "updated_at").agg(F.count(F.lit(1)).alias("rows"))


def whole(column: str, seconds: int) -> Column:
    """The time cut to a multiple of ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / seconds) * seconds)


def newest_before(received: DataFrame) -> DataFrame:
    """(received_at, before): for each time of arrival, the greatest ``updated_at`` that arrived earlier.

    The running maximum is taken over hours, over the seconds of an hour and over the instants of
    a second, so no window holds more rows than the calendar allows, however many rows arrive.
    """
    instants = received.groupBy("received_at").agg(F.max("updated_at").alias("newest")).withColumns(
        {"hour": whole("received_at", 3600), "second": whole("received_at", 1)})
    seconds = instants.groupBy("hour", "second").agg(F.max("newest").alias("newest"))
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest"))

    def earlier(window) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    hours = hours.select("hour", earlier(Window.orderBy("hour")).alias("before_hour"))
    seconds = seconds.withColumn("in_hour", earlier(Window.partitionBy("hour").orderBy("second"))).join(hours, "hour").select(
        "second", F.greatest("before_hour", "in_hour").alias("before_second"))
    return instants.withColumn("in_second", earlier(Window.partitionBy("second").orderBy("received_at"))).join(
        seconds, "second").select("received_at", F.greatest("before_second", "in_second").alias("before"))


def late_volume(received: DataFrame) -> DataFrame:
    """(window_start, source, rows, late_rows) from rows of ``same_times``."""
    late = F.when(F.col("updated_at") < F.col("before") - F.expr("INTERVAL 24 HOURS"), F.col("rows")).otherwise(0)
    return received.join(newest_before(received), "received_at").groupBy(
        whole("received_at", 3600).alias("window_start"), "source",
    ).agg(F.sum("rows").alias("rows"), F.sum(late).alias("late_rows"))


def run_late_volume(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Process what has arrived of the feed; return the volume of every hour so far."""
    table = os.path.join(root, "received")
    run_available(feed.select("received_at", "source", "updated_at"), "append", batch_partition(table, same_times), root)
    return late_volume(spark.read.parquet(table))


def stream_hourly_volume_late_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_late_volume(spark, feed_stream(spark, base_dir), new_work_dir(spark, "stream-late-volume"))


LATE_VOLUME_SQL = """
WITH dated AS (
  SELECT *, max(updated_at) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING
                                  AND INTERVAL 1 MICROSECOND PRECEDING) AS before
  FROM game_updates
)
SELECT date_trunc('hour', received_at) AS window_start, source, count(*) AS rows,
       count(*) FILTER (WHERE updated_at < before - INTERVAL 24 HOUR) AS late_rows
FROM dated GROUP BY ALL
"""
