"""Longest runs of consecutive qualifying events, computed without gathering a sequence.

A stretch of a sequence is summarised by five numbers: its length, whether
every event in it qualifies, the qualifying run at its start, the one at its
end, and the longest one inside. Two adjacent summaries combine into the
summary of their concatenation, and that combination is associative, so a
long sequence can be cut into pieces, summarised piece by piece in parallel
and folded in order.

``longest_runs`` cuts each entity's sequence at a coarse key (for match
histories, the calendar year): summaries are built per (entity, piece) with
a window and grouped counts, then the pieces of each entity (at most one per
year) are folded in order. No entity's whole history is ever collected into
one row or one task, and tasks become more, not larger, as events do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Events that one task sorts: some 50 MB.
EVENTS_PER_TASK = 500_000


def empty() -> Column:
    """Summary of an empty stretch (the identity of ``combine``)."""
    return F.struct(
        F.lit(0).cast("long").alias("n"), F.lit(True).alias("all_ok"), F.lit(0).cast("long").alias("head"),
        F.lit(0).cast("long").alias("tail"), F.lit(0).cast("long").alias("best"),
    )


def single(ok: Column) -> Column:
    """Summary of one event."""
    one = F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return F.struct(F.lit(1).cast("long").alias("n"), ok.alias("all_ok"), one.alias("head"),
                    one.alias("tail"), one.alias("best"))


def combine(a: Column, b: Column) -> Column:
    """Summary of stretch ``a`` followed by stretch ``b``."""
    return F.struct(
        (a["n"] + b["n"]).alias("n"),
        (a["all_ok"] & b["all_ok"]).alias("all_ok"),
        F.when(a["all_ok"], a["n"] + b["head"]).otherwise(a["head"]).alias("head"),
        F.when(b["all_ok"], b["n"] + a["tail"]).otherwise(b["tail"]).alias("tail"),
        F.greatest(a["best"], b["best"], a["tail"] + b["head"]).alias("best"),
    )


def _fold(ordered: Column, field: str) -> Column:
    return F.aggregate(ordered, empty(), lambda acc, x: combine(acc, x[field]))


def tasks_for(spark: SparkSession, events: int) -> int:
    """How many tasks share so many events."""
    return max(spark.sparkContext.defaultParallelism, -(-events // EVENTS_PER_TASK))


def piece_summaries(events: DataFrame, entity: str, piece: str, order: list[str], ok: Column, tasks: int) -> DataFrame:
    """Summary of each (entity, piece) stretch, computed with one window and two aggregates.

    Within a piece, events are numbered by how many failures precede or are
    them (a running count ordered by ``order``); each count value starts a run
    of qualifying events, so the run lengths, the first and last runs and the
    longest one follow from grouped counts. The events are dealt out once by
    (entity, piece); the window and both aggregates reuse that partitioning.
    """
    upto = Window.partitionBy(entity, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = events.select(entity, piece, *order, ok.cast("long").alias("_ok")).repartition(tasks, entity, piece).select(
        entity, piece, "_ok", F.sum(1 - F.col("_ok")).over(upto).alias("_k")
    )
    stretches = numbered.groupBy(entity, piece, "_k").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_ok").alias("_run"))
    return stretches.groupBy(entity, piece).agg(
        F.struct(
            F.sum("_rows").cast("long").alias("n"),
            (F.max("_k") == 0).alias("all_ok"),
            F.sum(F.when(F.col("_k") == 0, F.col("_run")).otherwise(0)).cast("long").alias("head"),
            F.max_by("_run", "_k").cast("long").alias("tail"),
            F.max("_run").cast("long").alias("best"),
        ).alias("s")
    )


def longest_runs(events: DataFrame, entity: str, piece: str, order: str | list[str], ok: Column,
                 tasks: int | None = None) -> DataFrame:
    """Per entity: number of events and the longest run of consecutive ``ok`` events.

    Events are ordered by (``piece``, ``order``) within each entity; ``piece``
    is a coarse ordered key whose groups stay small (for match histories, a
    club's calendar year). Piece summaries are folded per entity in piece
    order; an entity has at most one piece per year, so the fold's input is
    bounded by the calendar. ``tasks`` share the events; without it, the
    events are counted first to find how many are needed.
    """
    order = [order] if isinstance(order, str) else list(order)
    tasks = tasks or tasks_for(events.sparkSession, events.count())
    per_piece = piece_summaries(events, entity, piece, order, ok, tasks)
    per_entity = (
        per_piece.repartition(tasks, entity).groupBy(entity)
        .agg(F.array_sort(F.collect_list(F.struct(piece, "s"))).alias("xs"))
        .select(entity, _fold(F.col("xs"), "s").alias("s"))
    )
    return per_entity.select(entity, F.col("s.n").alias("events"), F.col("s.best").alias("longest"))
