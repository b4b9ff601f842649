"""Groups of near-duplicate texts, by bottom-k sketches from one hash function.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at least
``SIMILARITY``; a group is all that links reach. The work is done on one text per distinct set:

1. A set's ``SKETCH`` smallest hashes are its sketch. A set whose sketch has few values in common
   with all other sketches together has no partner and goes.
2. Inverted lists of the ``LISTED`` smallest values bring partners together. Of a similar pair, at
   least one of these values is in both sets, but for a chance of 0.2 ** 8 at most.
3. In each list, every set is first compared with one leader only. That settles the lists of ordinary
   groups of copies, however large, in linear time.
4. In lists that aren't settled yet, sets with too many shingles of their own go. The rest are compared
   with each other exactly, block by block of a bounded number of sets, and each block returns only
   the links that join groups.

A text that is null or has no words has no shingles and no links, and stays. A text with fewer
words than a shingle has its whole sequence as its only one. Repeated texts form one group;
the smallest id of a group is its ``component_id``. An empty table gives an empty result. Only the id and text columns
are read, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.shingles import shingle_sets
from starforge.operators import graph
from starforge.session import ensure_checkpoint_dir

SIMILARITY = 0.8
SKETCH, LISTED = 48, 8
#: A pair at the limit of similarity has less than this share of a sketch in common once in a million times.
SURE = 0.45
#: Sets of one list that meet in a task, at most about twice as many; and shingles compared at a time.
BLOCK, COLUMNS = 1_000, 4_096
#: Sets of short lists that a task looks at together, about.
SHARED = 100


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_key, sketch); texts with equal sets have equal keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, least = [], [], []
            for found in shingle_sets(batch.column(1), words):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least.append(found[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(least, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_key binary, sketch array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) with every distinct shingle's hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(shingle_sets(batch.column(1), words)), pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(hashed, "id long, shingles array<long>")


def with_company(sets: DataFrame, values: str, share: Column) -> DataFrame:
    """The rows of which at least this share of ``values`` is in other rows too."""
    each = sets.select("id", F.explode(values).alias("value"))
    shared = each.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    found = each.join(shared, "value").groupBy("id").agg(F.count("*").alias("n_shared"))
    return sets.join(found, "id").where(F.col("n_shared") >= share * F.size(values)).drop("n_shared")


def similar(a: str, b: str) -> Column:
    """Whether the sets of two sides of a join are similar: by size, by sketch, then exactly."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    in_both = F.array_intersect(f"{a}.sketch", f"{b}.sketch")
    union = F.slice(F.array_sort(F.array_union(f"{a}.sketch", f"{b}.sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
    return ((F.least(n_a, n_b) >= SIMILARITY * F.greatest(n_a, n_b))
            & (F.size(F.array_intersect(union, in_both)) >= SURE * F.size(union))
            & (100 * shared >= round(100 * SIMILARITY) * (n_a + n_b - shared)))


def in_common(sets: list[np.ndarray]) -> np.ndarray:
    """For each pair of sets, the number of values in both."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seen = times[column] > 1
    row, column = row[seen], (np.cumsum(times > 1) - 1)[column[seen]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[here], column[here] - start] = 1
        found += holds @ holds.T
    return found.astype(np.int64)


def joining_links(ids: list[int], groups: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, as many as it takes to join their groups."""
    shared, sizes = in_common(sets), np.array([len(s) for s in sets])
    union = sizes[:, None] + sizes - shared
    group = np.array(groups)
    found = []
    for x, y in zip(*np.nonzero(np.triu((100 * shared >= round(100 * SIMILARITY) * union) & (group[:, None] != group), 1))):
        if group[x] != group[y]:
            found.append((ids[x], ids[y]))
            group[group == group[y]] = group[x]
    return found


def links_in_lists(listed: DataFrame) -> DataFrame:
    """Links between the groups of each list, from rows (value, id, group, shingles)."""
    lengths = listed.groupBy("value").agg(F.count("*").alias("length"))
    parts = F.ceil(F.col("length") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = listed.join(lengths, "value").withColumn("parts", parts).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # short lists share tasks' calls, which grow in number with the rows; a long one has a call for each pair of its parts
    calls = 1 + listed.count() // SHARED
    call = F.when(F.col("parts") > 1, F.col("value")).otherwise(F.pmod("value", F.lit(calls)))
    placed = placed.select("value", "id", "group", "shingles", call.alias("call"),
                           F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, some in rows.groupby("value", sort=False):
            if some["group"].nunique() > 1:
                found += joining_links(some["id"].tolist(), some["group"].tolist(), some["shingles"].tolist())
        return pd.DataFrame(found, columns=["x", "y"])

    return placed.groupBy("call", "a", "b").applyInPandas(link, "x long, y long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row; ``kept`` marks the smallest id of each group."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = sketches(texts, words).checkpoint()
    distinct = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    whole = F.col("n_shingles") <= SIMILARITY * SKETCH  # its partners' sketches are whole sets as well
    candidates = with_company(distinct, "sketch", F.when(whole, SIMILARITY).otherwise(SURE))
    sets = candidates.join(full_sets(texts.join(candidates.select("id").hint("shuffle_hash"), "id", "left_semi"), words), "id").checkpoint()

    listed = sets.select("id", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    leaders = listed.groupBy("value").agg(F.min("id").alias("leader"))
    led = listed.join(leaders, "value").where("id != leader").groupBy("id", "leader").agg(F.count("*").alias("n"))
    led = led.groupBy("id").agg(F.max(F.struct("n", -F.col("leader"))).alias("best")).select("id", (-F.col("best.col2")).alias("leader"))
    first = led.join(sets.alias("a"), "id").join(sets.alias("b"), F.col("leader") == F.col("b.id")).where(similar("a", "b"))
    links = graph.undirected_edges(first.select(F.col("a.id").alias("x"), "leader"), "x", "leader").checkpoint()

    further = links.select(F.col("src").alias("dst"), F.col("dst").alias("further"))  # a leader may have one itself
    groups = links.join(further, "dst", "left").select(F.col("src").alias("vertex"), F.coalesce("further", "dst").alias("component"))
    labelled = listed.join(groups, listed["id"] == groups["vertex"], "left").select(
        "id", "value", F.coalesce("component", "id").alias("group"))
    open_lists = labelled.groupBy("value").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    labelled = labelled.join(open_lists.select("value"), "value").checkpoint()
    unsettled = sets.join(labelled.select("id").distinct(), "id")
    unsettled = with_company(unsettled, "shingles", F.lit(SIMILARITY))
    more = links_in_lists(labelled.join(unsettled.select("id", "shingles"), "id"))
    links = links.unionAll(graph.undirected_edges(more, "x", "y"))

    groups = graph.component_roots(links)
    by_set = distinct.join(groups, distinct["id"] == groups["vertex"], "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    found = rows.join(by_set, "set_key", "left").withColumn("component_id", F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group."""
    gone = near_duplicate_groups(docs, words, id_col, text_col).where("not kept").select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
