"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of the undirected ``edges`` (a, b): columns id and component, its smallest node.

    Each round links the larger neighbours of a node to its smallest one, then the
    smaller ones likewise, until each node hangs on its component's smallest node.
    Rounds grow with the logarithm of the component size. Nodes are aggregated
    before they are joined, so a node with very many neighbours is no hot task.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, both["a"] == least["c"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), "m")
        small = large.join(small_least, large["a"] == small_least["c"])
        edges = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("m").alias("b")).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
