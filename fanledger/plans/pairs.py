"""Counting pairs of items that share groups (creators sharing subscribers,
tags sharing posts), with hot groups spread over many tasks.

Pairs are formed inside each group by a self-join on the group key.  A
group with more than ``hot_group_size`` members would put all of its pairs
on one task, so its members are hashed into ``spread`` buckets and the join
key becomes (group, bucket of a, bucket of b): each pair still meets exactly
once, and the group's pairs are shared by spread² tasks.  Small groups keep
one bucket and are not replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_group_counts(members: DataFrame, group: str, item: str,
                        hot_group_size: int = 1000, spread: int = 16) -> DataFrame:
    """item_a, item_b (item_a < item_b), shared = distinct groups holding
    both."""
    m = members.select(group, item).filter(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    salted = (m.join(sizes, group)
              .withColumn("_s", F.when(F.col("_size") > hot_group_size, F.lit(spread)).otherwise(F.lit(1)))
              .withColumn("_b", F.pmod(F.xxhash64(item), F.col("_s"))))
    fan = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = salted.select(group, F.col(item).alias("item_a"), F.col("_b").alias("_ba"), fan.alias("_bb"))
    right = salted.select(group, F.col(item).alias("item_b"), F.col("_b").alias("_bb"), fan.alias("_ba"))
    return (left.join(right, [group, "_ba", "_bb"])
            .filter(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared")))
