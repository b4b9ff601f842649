"""Connected components of an undirected graph held as an edge DataFrame.

Two steps alternate. In the first, every vertex links its larger neighbours to the smallest
vertex around it; in the second, it links its smaller neighbours and itself to the smallest of
them. Either step keeps the components as they are and never adds edges, and the graph ends as
stars around each component's smallest vertex, after a number of rounds that grows with the
square of the logarithm of the graph's size at most (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), however long its chains are. Minima are combined before the
shuffle, and every round's edges are checkpointed to the cluster's shared folder, so lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (src, dst), src > dst, from pairs of non-NULL, different vertex ids."""
    return pairs.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("src") != F.col("dst"))
    ).distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select("dst", "src"))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return both.where(F.col("dst") > F.col("src")).join(smallest, "src").select(
        F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(smallest, "src").where(F.col("dst") != F.col("least")).select("dst", "least")
    return smallest.unionAll(others).toDF("src", "dst").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex that isn't the smallest of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
        before = state
        edges = _link_smaller(_link_larger(edges)).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id in its component.

    ``vertices`` has column ``vertex``; ``edges`` is the result of ``undirected_edges``.
    """
    return vertices.select("vertex").distinct().join(component_roots(edges), "vertex", "left").withColumn(
        "component", F.coalesce("component", "vertex"))


def component_sizes(components: DataFrame) -> DataFrame:
    """(vertex, component, component_size)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
