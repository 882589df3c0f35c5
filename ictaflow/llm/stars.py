"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ictaflow.llm.skew import spread_join
from ictaflow.llm.steps import saved


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one (or the node)."""
    both = edges.union(edges.select("other", "node")).toDF("node", "other")
    near = both.groupBy("node").agg(F.min("other").alias("low"), F.count(F.lit(1)).alias("n"))
    near = saved(near.select("node", F.least("node", "low").alias("low"), "n"))
    moved = spread_join(both, near, "node").where(F.col("other") > F.col("node"))
    return moved.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    near = saved(edges.groupBy("node").agg(F.min("other").alias("low"), F.count(F.lit(1)).alias("n")))
    moved = spread_join(edges, near, "node").where(F.col("other") > F.col("low"))
    return moved.select(F.col("other").alias("node"), F.col("low").alias("other")).union(near.select("node", "low")).distinct()


def are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node without edges of its own."""
    n, nodes = edges.agg(F.count(F.lit(1)), F.count_distinct("node")).first()
    return n == nodes and edges.join(edges.select(F.col("node").alias("other")), "other", "left_semi").isEmpty()


def star_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every node
    of ``pairs`` (a, b) that can reach a smaller one. Ids may have any type with an order.

    The steps keep components and turn each into a star around its smallest node.
    Edges only move between tasks, never to the driver.
    """
    edges = saved(pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    while not are_stars(edges):
        edges = saved(small_star(saved(large_star(edges))))
    return edges.select("node", F.col("other").alias("component"))
