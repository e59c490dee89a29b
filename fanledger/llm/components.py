"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanledger.llm.storage import keep


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has a single edge, to a node that has none itself."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("leaves")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("leaves")))))
    return ends.groupBy("node").agg(F.sum("leaves").alias("n"), F.min("leaves").alias("least")).where(
        "n > 1 or n > least").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Alternates two steps until every node has one edge, to its smallest: every node passes the
    smallest node it sees to its larger neighbours, then to its smaller ones.  Long chains shrink by
    half or more each time, and no node's neighbours are ever collected in one row.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # The node itself moves to its smallest neighbour with the row that names that neighbour.
        edges = keep(large.join(least, "a")
                     .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
                     .distinct())
        if _all_stars(edges):
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
