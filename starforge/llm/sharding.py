"""Documents dealt into shards of nearly equal bytes, by ranges of a sorted key.

The key is a hash of the text followed by a hash of the id, so equal texts are neighbours
in key order, yet even a text that a third of all rows share can be cut by id. A sample
drawn in proportion to size gives splitters at its quantiles; ranges that turn out overfull
are sampled again and subdivided. The exact bytes and rows of all ranges then place every row:
shard k holds the rows that begin in the k-th part of all bytes in key order, so sizes differ
by about one document. Slots number a shard's rows in that order.

Only ids, sizes and hashes move between tasks, a range at a time. A null text has no bytes and
counts like an empty one. Repeated rows stay, each with a slot of its own; an empty table gives
an empty result. Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

#: Rows that one task sorts at once, about, and keys sampled for each range.
RANGE_ROWS, SAMPLES = 500_000, 100
#: A range over this many times the mean size is subdivided, in at most so many passes.
OVERFULL, PASSES = 2.0, 4


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Keys that cut ``rows``, of ``total`` bytes, into about ``ranges`` parts of equal bytes."""
    expected = F.col("size") * (SAMPLES * ranges / total)
    chance = F.pmod(F.xxhash64("key", "id", F.lit(ranges)), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(chance < expected).select("key", F.greatest(expected, F.lit(1.0)).alias("weight")).collect()
    drawn.sort()
    sums = np.cumsum([r["weight"] for r in drawn])
    return [drawn[i]["key"] for i in np.searchsorted(sums, sums[-1] * np.arange(1, ranges) / ranges)] if drawn else []


def in_ranges(rows: DataFrame, splitters: list[float]) -> DataFrame:
    """Add ``range``, the number of splitters up to the key."""
    edges = [-float("inf"), *sorted(set(splitters)), float("inf")]
    if len(edges) == 2:
        return rows.withColumn("range", F.lit(0.0))
    return Bucketizer(splits=edges, inputCol="key", outputCol="range").transform(rows)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; size is the text's UTF-8 bytes plus 1."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64(text), 32) * (1 << 20) + F.shiftrightunsigned(F.xxhash64(id_col), 44)
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), key.cast("double").alias("key")).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(4 * shards, count // RANGE_ROWS)
    splitters = sampled_splitters(rows, total, ranges) if count else []
    for _ in range(PASSES):
        placed = in_ranges(rows, splitters)
        held = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range").collect()
        overfull = [r for r in held if r["bytes"] > OVERFULL * total / ranges and r["rows"] > RANGE_ROWS / 10]
        more = [] if not overfull else sampled_splitters(
            placed.where(F.col("range").isin([r["range"] for r in overfull])), sum(r["bytes"] for r in overfull),
            round(sum(r["bytes"] for r in overfull) * ranges / total) + len(overfull))
        if not set(more) - set(splitters):
            break
        splitters += more
    before, starts = [0, 0], []
    for r in held:
        starts.append((r["range"], *before))
        before = [before[0] + r["bytes"], before[1] + r["rows"]]
    offsets = docs.sparkSession.createDataFrame(starts, "range double, bytes_before long, rows_before long")
    in_order = Window.partitionBy("range").orderBy("key", "id", "size")
    position = F.col("rows_before") + F.row_number().over(in_order) - 1
    begins = F.col("bytes_before") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = placed.join(F.broadcast(offsets), "range").select(  # one row for each range
        "id", "size", "text_crc32", position.alias("position"),
        F.floor(begins * shards / max(1, total)).cast("int").alias("shard")).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row for each shard
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Store the documents, whose ids must be unique, with one folder per shard."""
    docs.join(placed.select(id_col, "shard", "slot"), id_col).write.partitionBy("shard").parquet(path)
