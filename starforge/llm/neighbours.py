"""Nearest neighbours by cosine, through a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, by a plane between two
random ones, until its leaves are small. Every vector of the table is put into its leaf of
every tree. A query walks all trees with one shared priority queue, always going on at the
branch whose planes it is closest to, until it has visited ``probes`` leaves. All vectors in
those leaves are compared with the query exactly, in double precision.

The share of the table that a query visits doesn't depend on the table's size, nor does
recall. Leaves are dealt to tasks in blocks of a bounded number of vectors and queries.

Vectors that are null, zero or hold a null, NaN or infinite component take no part. Equal
vectors are as near as each other, so of each distinct vector only the ``k + 1`` smallest ids
can be among anyone's ``k`` nearest, and only those are indexed; equal queries are searched
once. Ties go to the smaller id. Extra columns aren't read.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on, at most.
SAMPLE = 20_000
TREES, LEAF = 10, 80
#: Leaves of all trees that a query visits: 7 % of them when the sample is full.
PROBES = 190
#: Vectors or queries of a leaf that meet in one task.
BLOCK_ROWS = 20_000


class Tree(NamedTuple):
    planes: np.ndarray
    offsets: np.ndarray
    below: np.ndarray  # children of each plane; -1 - n stands for leaf n


def grow(sample: np.ndarray, rng: np.random.Generator, leaf: int = LEAF) -> Tree:
    planes, offsets, below, leaves = [], [], [], [0]

    def split(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            plane = (a - b) / (np.linalg.norm(a - b) or 1.0)
            along = sample[rows] @ plane
            offset = float(np.median(along))
            left = along <= offset
            if 0 < left.sum() < len(rows):
                at = len(planes)
                planes.append(plane)
                offsets.append(offset)
                below.append([0, 0])
                below[at] = [split(rows[left]), split(rows[~left])]
                return at
        leaves[0] += 1
        return -leaves[0]

    split(np.arange(len(sample)))
    return Tree(np.array(planes).reshape(-1, sample.shape[1]), np.array(offsets), np.array(below, int).reshape(-1, 2))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    at = np.full(len(vectors), 0 if len(tree.planes) else -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.planes[node]) > tree.offsets[node]
        at[inner] = tree.below[node, right.astype(int)]
    return -1 - at


def search(forest: list[Tree], vector: np.ndarray, probes: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs closest to the vector, nearest first."""
    sides = [tree.planes @ vector - tree.offsets for tree in forest]
    queue = [(0.0, t, 0 if len(tree.planes) else -1) for t, tree in enumerate(forest)]
    found: list[tuple[int, int]] = []
    while queue and len(found) < probes:
        far, t, at = heapq.heappop(queue)
        while at >= 0:
            side = sides[t][at]
            near, other = forest[t].below[at][:: -1 if side > 0 else 1]
            heapq.heappush(queue, (far + side * side, t, other))
            at = near
        found.append((t, -1 - at))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(float)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", probes: int = PROBES) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest found for each row that ``is_query`` marks."""
    spark = table.sparkSession
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                        is_query.alias("asks")).where(usable(F.col("v")))
    same = Window.partitionBy("v").orderBy("id")
    indexed = rows.select("id", "v").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "v")
    asked = queries.groupBy("v").agg(F.min("query_id").alias("point"))

    count, asked_count = rows.agg(F.count("*"), F.count_if("asks")).first()
    share = F.lit(SAMPLE / max(1, count) * 1_000_003)
    sample = [r["v"] for r in indexed.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share).limit(SAMPLE).select("v").collect()]
    rng = np.random.default_rng(0)
    points = unit(pd.Series(sample)) if sample else np.zeros((0, 1))
    forest = [grow(points, rng) for _ in range(TREES)]
    leaves = sum(len(t.planes) + 1 for t in forest)
    blocks = 1 + TREES * count // (leaves * BLOCK_ROWS)
    query_blocks = 1 + probes * asked_count // (leaves * BLOCK_ROWS)
    shared = spark.sparkContext.broadcast([tuple(t) for t in forest])

    @F.pandas_udf("array<int>")
    def homes(vectors: pd.Series) -> pd.Series:
        found = unit(vectors)
        return pd.Series(list(np.stack([leaves_of(Tree(*t), found) * TREES + n for n, t in enumerate(shared.value)], 1)))

    @F.pandas_udf("array<int>")
    def visits(vectors: pd.Series) -> pd.Series:
        trees = [Tree(*t) for t in shared.value]
        return pd.Series([[leaf * TREES + t for t, leaf in search(trees, v, probes)] for v in unit(vectors)])

    def dealt(rows: DataFrame, leaf: Column, key: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own side, and in all blocks of the other."""
        return rows.select("*", F.explode(leaf).alias("leaf"), F.pmod(F.xxhash64(key), F.lit(own_blocks)).alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asking):
            ids, vectors = held["id"].to_numpy(), unit(held["v"])
            for i in range(0, len(asking), 256):
                some = unit(asking["v"][i : i + 256])
                close = some @ vectors.T
                least = np.partition(close, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))] - 1e-12
                for point, v, row, low in zip(asking["point"][i : i + 256], some, close, least):
                    near = np.flatnonzero(row >= low)
                    score = (vectors[near] * v).sum(axis=1)  # the same for equal vectors, wherever they stand
                    out += [(point, ids[near[j]], score[j]) for j in np.lexsort((ids[near], -score))[: k + 1]]
        return pd.DataFrame(out, columns=["point", "id", "score"])

    key = ["leaf", "block", "query_block"]
    held = dealt(indexed, homes("v"), "id", "block", blocks, "query_block", query_blocks)
    asking = dealt(asked, visits("v"), "point", "query_block", query_blocks, "block", blocks)
    found = held.groupBy(key).cogroup(asking.groupBy(key)).applyInPandas(compare, "point long, id long, score double")
    best = Window.partitionBy("point").orderBy(F.desc("score"), "id")
    found = found.groupBy("point", "id").agg(F.max("score").alias("score"))
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return queries.distinct().join(asked, "v").join(found, "point").where(F.col("id") != F.col("query_id")).withColumn(
        "rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
