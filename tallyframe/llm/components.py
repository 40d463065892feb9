"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.frames import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("high", "least"))
    return both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return moved.unionByName(least).withColumnRenamed("least", "low")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges ``high``, ``low``; the root is the smallest node it reaches.

    Nodes are never gathered in one place: each step is an aggregation and a join
    over the edges, stored in the shared folder, until the edges stop changing.
    """

    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()

    edges = edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    edges = stored(edges.where("high != low").distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
