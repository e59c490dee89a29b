"""The creator dashboard, computed for every creator at once.

Each result set is keyed by creator_id; pass ``creator_id`` for one creator
(the filter is pushed below the aggregates).  Date
bounds are dates, so a timestamp on the end day after midnight is outside
the range.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import lit_date, lit_ts
from fanledger.plans.marts import (
    invoice_creators, post_comment_counts, post_reaction_counts, subscription_tiers,
    user_activity_counts,
)
from fanledger.sources.tables import Tables

RANGE_START = _dt.date(2026, 1, 1)
RANGE_END = _dt.date(2026, 6, 30)


def _for_creator(df: DataFrame, creator_id: int | None) -> DataFrame:
    return df if creator_id is None else df.filter(F.col("creator_id") == creator_id)


def _midnight(d: _dt.date | str) -> _dt.datetime:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return _dt.datetime(d.year, d.month, d.day)


def dashboard_kpis(spark: SparkSession, source: str | Tables,
                   start: _dt.date | str = RANGE_START,
                   end: _dt.date | str = RANGE_END,
                   creator_id: int | None = None) -> DataFrame:
    """Per creator: invoice totals issued in the range (0 if none) and
    distinct users whose subscription started in it, any status."""
    t = Tables.of(spark, source)
    lo, hi = _midnight(start), _midnight(end)
    inv = (invoice_creators(t, since=lo)
           .filter(F.col("issued_at") <= lit_ts(hi))
           .groupBy("creator_id").agg(F.sum("total").alias("earned")))
    new = (subscription_tiers(t)
           .filter(F.col("start_date").between(lit_date(lo), lit_date(hi)))
           .groupBy("creator_id").agg(F.countDistinct("user_id").alias("new_subscribers")))
    creators = _for_creator(t.creators.select(F.col("user_id").alias("creator_id")), creator_id)
    return (creators.join(inv, "creator_id", "left").join(new, "creator_id", "left")
            .select("creator_id",
                    F.coalesce("earned", F.lit(Decimal(0))).cast("decimal(20,2)").alias("earned"),
                    F.coalesce("new_subscribers", F.lit(0)).cast("bigint").alias("new_subscribers")))


def dashboard_top_fans(spark: SparkSession, source: str | Tables, k: int = 5,
                       creator_id: int | None = None) -> DataFrame:
    """Each creator's ``k`` most interactive active subscribers, by
    platform-wide all-time comments plus posts reacted to; ties by user id.

    ``row_number() <= k`` lets Spark apply a per-partition group limit
    before the window's shuffle, so a creator with a huge audience sends
    only ``k`` candidates per map task."""
    t = Tables.of(spark, source)
    fans = _for_creator(subscription_tiers(t).filter("active").select("creator_id", "user_id"),
                        creator_id).distinct()
    users = t.users.select(F.col("id").alias("user_id"), "nickname")
    scored = (fans.join(users, "user_id")
              .join(user_activity_counts(t), "user_id", "left")
              .select("creator_id", "user_id", "nickname",
                      F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
                      F.coalesce("reactions", F.lit(0)).cast("bigint").alias("reactions"))
              .withColumn("interactions", F.col("comments") + F.col("reactions")))
    w = Window.partitionBy("creator_id").orderBy(F.desc("interactions"), "user_id")
    return (scored.withColumn("fan_rank", F.row_number().over(w))
            .filter(F.col("fan_rank") <= k)
            .select("creator_id", "fan_rank", "user_id", "nickname", "comments",
                    "reactions", "interactions"))


def dashboard_best_post(spark: SparkSession, source: str | Tables,
                        start: _dt.date | str = RANGE_START,
                        end: _dt.date | str = RANGE_END,
                        creator_id: int | None = None) -> DataFrame:
    """Each creator's post published in the range with the most all-time
    comments plus reacting users (unweighted); ties to the smallest post id.

    The pick is a max over a struct per creator, a partial aggregate, so no
    window sort over a creator's posts is needed."""
    t = Tables.of(spark, source)
    lo, hi = _midnight(start), _midnight(end)
    posts = (t.posts.filter((F.col("published_at") >= lit_ts(lo)) & (F.col("published_at") <= lit_ts(hi)))
             .select(F.col("id").alias("post_id"), "creator_id", "title", "published_at", "content_type"))
    posts = _for_creator(posts, creator_id)
    scored = (posts.join(post_comment_counts(t), "post_id", "left")
              .join(post_reaction_counts(t), "post_id", "left")
              .withColumn("comments", F.coalesce("comments", F.lit(0)).cast("bigint"))
              .withColumn("reactions", F.coalesce("reactions", F.lit(0)).cast("bigint"))
              .withColumn("interactions", F.col("comments") + F.col("reactions")))
    best = F.max(F.struct(F.col("interactions"), (-F.col("post_id")).alias("neg_id"),
                          "post_id", "title", "published_at", "content_type", "comments", "reactions"))
    return (scored.groupBy("creator_id").agg(best.alias("b"))
            .select("creator_id", "b.post_id", "b.title", "b.published_at", "b.content_type",
                    "b.comments", "b.reactions", "b.interactions"))


def creator_dashboard(spark: SparkSession, source: str | Tables, creator_id: int,
                      start: _dt.date | str = RANGE_START, end: _dt.date | str = RANGE_END,
                      k: int = 5) -> dict[str, DataFrame]:
    """The three dashboard result sets for one creator: headline figures,
    top fans and best post."""
    return {
        "kpis": dashboard_kpis(spark, source, start, end, creator_id=creator_id),
        "top_fans": dashboard_top_fans(spark, source, k, creator_id=creator_id),
        "best_post": dashboard_best_post(spark, source, start, end, creator_id=creator_id),
    }
