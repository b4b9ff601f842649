"""Dimension members, dense surrogate keys and key lookups.

Two ways to number members 1..N in key order without gaps:

* ``number_members`` for sets with a known small bound (calendar dates,
  seasons). After the distinct, Spark numbers them with one global window; the
  set is at most a few thousand rows, so the single task is cheap.
* ``dense_keys`` for key sets that grow with the data (club ids, player ids).
  Keys are split into ordered buckets at approximate quantile cut points,
  counted per bucket, and numbered inside each bucket plus the running total
  of the buckets before it. Every step is a distributed aggregate or a window
  partitioned by bucket, and the result does not depend on partitioning or
  row order because the cut points are a fixed function of the key values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def distinct_members(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct values of ``cols``; NULL counts as one member."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def number_members(df: DataFrame, key: str, id_name: str) -> DataFrame:
    """Number the rows of a small distinct set 1..N by ``key``, NULL last.

    Use only for sets whose size has a fixed bound (dates, seasons); the
    numbering runs in one task.
    """
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return df.withColumn(id_name, F.row_number().over(w).cast(T.LongType()))


def _cut_points(keys: DataFrame, key: str, rows_per_bucket: int, max_buckets: int) -> tuple[int, list]:
    """Count the keys and pick ordered bucket cut points in one pass."""
    grid = [i / max_buckets for i in range(1, max_buckets)]
    row = keys.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(key).cast(T.DoubleType()), grid, 10 * max_buckets).alias("q"),
    ).first()
    n = int(row["n"])
    if n == 0 or not row["q"]:
        return n, []
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    step = max_buckets / buckets
    chosen = [row["q"][int(round(i * step)) - 1] for i in range(1, buckets)]
    return n, sorted(set(float(c) for c in chosen))


def dense_keys(df: DataFrame, key: str, id_name: str, *, rows_per_bucket: int = 2_000_000,
               max_buckets: int = 4096) -> DataFrame:
    """Distinct non-NULL ``key`` values numbered 1..N in ascending key order.

    Scales with the key set: the numbering is spread over ordered buckets, and
    only the cut points (at most ``max_buckets`` numbers) and per-bucket counts
    reach the driver. Keys are compared as the original type; the bucket of a
    key is a non-decreasing function of its value, so the order is exact even
    for 64-bit ids that doubles cannot hold.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    _, cuts = _cut_points(keys, key, rows_per_bucket, max_buckets)
    if not cuts:
        return keys.withColumn(id_name, F.row_number().over(Window.orderBy(key)).cast(T.LongType()))
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="_key_double", outputCol="_bucket",
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(keys.withColumn("_key_double", F.col(key).cast(T.DoubleType())))
    bucketed = bucketed.select(key, F.col("_bucket").cast(T.IntegerType()).alias("_bucket"))
    # Per-bucket counts: at most max_buckets rows, so the running total is cheap
    # and the offsets table is safe to broadcast.
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_bucket").orderBy(key)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .select(key, (F.row_number().over(within) + F.col("_offset")).cast(T.LongType()).alias(id_name))
    )


def lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, attrs: Sequence[str],
           *, null_matches_null: bool = False, prefix: str = "", bounded_by_calendar: bool = False) -> DataFrame:
    """Left lookup of ``attrs`` from ``dim`` by key; unmatched rows get NULLs.

    A dimension keyed by calendar date or season (``bounded_by_calendar``) has
    a fixed bound (at most 3,652,059 dates in the years 1 to 9999) and is
    broadcast, so the fact side isn't shuffled for it. For others Spark chooses
    by their size in bytes. ``dim_key`` must be unique in ``dim`` (dimensions
    pass their key check), so the lookup never adds rows.
    """
    renamed = dim.select(
        F.col(dim_key).alias("_lk"), *[F.col(a).alias(prefix + a) for a in attrs]
    )
    small = F.broadcast(renamed) if bounded_by_calendar else renamed
    cond = left[left_key].eqNullSafe(small["_lk"]) if null_matches_null else left[left_key] == small["_lk"]
    return left.join(small, cond, "left").drop("_lk")
