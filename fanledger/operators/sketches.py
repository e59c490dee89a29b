"""Approximate and heavy-hitter summaries over the whole feeds.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
summary Spark ships; both merge partial sketches map-side, so memory per
group is fixed however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.plans.components import HOT_SHARE
from fanledger.plans.marts import invoice_creators
from fanledger.sources.tables import Tables

REACTIONS_PER_TASK = 50_000


def approx_distinct_reactors_per_post(spark: SparkSession, source: str | Tables,
                                      rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reacting users per post (relative standard
    deviation ``rsd``); the set of posts is exact.  At 2% a post's sketch is
    4,096 registers, whatever its audience, and about 99% of estimates fall
    within 5% of the true count.

    Posts are dealt to as many tasks as keep the sketches of each few.  Only the
    posts with the most reactions, whose number is bounded, are sketched where
    their rows are and merged."""
    reactions = Tables.of(spark, source).reactions.select("post_id", "user_id")
    total = reactions.count()
    hot = F.broadcast(reactions.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > total * HOT_SHARE).select("post_id"))
    rest = reactions.join(hot, "post_id", "left_anti").repartition(1 + total // REACTIONS_PER_TASK, "post_id")
    reactors = F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reactors")
    return (reactions.join(hot, "post_id", "left_semi").groupBy("post_id").agg(reactors)
            .unionByName(rest.groupBy("post_id").agg(reactors)))


def approx_invoice_total_quantiles(spark: SparkSession, source: str | Tables,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct invoices'
    totals per creator category (rank error about 1/accuracy); the invoice
    count is exact."""
    t = Tables.of(spark, source)
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "category_id")
    cats = F.broadcast(t.categories.select(F.col("id").alias("category_id")))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (invoice_creators(t).join(creators, "creator_id").join(cats, "category_id")
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
            .select("category_id", "invoices",
                    F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(10,2)").alias("p99")))


def approx_heavy_hitter_posts(spark: SparkSession, source: str | Tables,
                              phi: float = 0.001) -> DataFrame:
    """Posts drawing more than ``phi`` of all reaction rows.

    Per-post row counts are partial aggregates (one counter per post per map
    task, spilled when large), so the estimate is the exact count: it meets
    the heavy-hitter bounds with no error.  The feed total is a one-row
    aggregate broadcast to the counts."""
    t = Tables.of(spark, source)
    r = t.reactions.select("post_id")
    counts = r.groupBy("post_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    n = r.agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(F.broadcast(n))
            .filter(F.col("rows_estimate") > F.col("n") * F.lit(phi))
            .select("post_id", "rows_estimate"))
