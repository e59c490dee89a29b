"""Groups of nodes that links join, directly or through other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanledger.session import storage_root

# A key that holds more than this share of all rows is hot; there are at most as many as its inverse.
HOT_SHARE = 1 / 1000


def join_group_values(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per key and the key's number of
    rows as ``n``.  Rows of hot keys stay where they are and meet their few groups by broadcast, so
    no task gets a whole hot group; the others are shuffled by key."""
    limit = int(rows.count() * HOT_SHARE)
    hot = F.broadcast(groups.where(F.col("n") > limit).drop("n"))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(F.col("n") <= limit).drop("n"), key)
    return rows.join(hot, key).unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links (a, b).

    In each round every node tells its larger neighbours the smallest node it knows, and then its
    smaller ones.  Distances shrink by half or more, so a chain of n nodes takes about log2(n)
    rounds.  Each round is checkpointed."""
    storage_root(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"), F.count_if(F.expr("b > a")).alias("n")).checkpoint()
        told = (join_group_values(both.where("b > a"), known.where("n > 0"), "a")
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint())
        # Every link now leads from a larger node to a smaller one.
        known = told.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n")).checkpoint()
        moved = join_group_values(told, known, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.unionByName(known.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    smallest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
