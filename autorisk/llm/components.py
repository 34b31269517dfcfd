"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from autorisk.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest one (the large-star step)."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_root(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (the small-star step)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected graph; root is the smallest node reachable.

    `edges` has two columns of one orderable type.  Self-loops and edges with a
    null end are ignored, as are repeats.  The two alternating star steps keep the
    number of edges from growing and end after about log(n) rounds; no node's
    neighbours are ever gathered in one place.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("a > b"))
    edges = stored(edges.distinct(), "links")
    while True:
        after = stored(_to_root(_to_smallest(edges)), "links")
        # A forest of stars stays as it is: every node has one edge, and no root has one.
        tangled = after.select(F.col("b").alias("a")).distinct().join(after, "a", "left_semi")
        if after.groupBy("a").count().where("count > 1").isEmpty() and tangled.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(after.select("b", "b").distinct())
        edges = after
