"""Engagement marts and community reports over comments and reactions.

Comments count once per id and reactions once per (user, post) unless a job
says otherwise.  All per-post and per-user counts are partial aggregates, so
a post drawing a tenth of the feed is combined on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, lit_ts
from fanledger.plans.marts import (
    creator_active_audience, current_reactions, subscription_tiers, unique_invoices,
)
from fanledger.plans.pairs import shared_group_counts
from fanledger.plans.tagging import canonical_post_tags, canonical_tag_map
from fanledger.sources.tables import Tables


def _zero(*cols: str) -> list[F.Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def post_engagement(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per post: comments, replies, distinct commenters, reacting users and
    the last activity time (latest comment or current reaction)."""
    t = Tables.of(spark, source)
    # Copies of a comment share its id and post: collapse them first (a
    # partial aggregate), then one distinct count is left per post.
    comments = (t.comments.select("post_id", "id", "user_id", "parent_id", "created_at")
                .dropDuplicates(["post_id", "id"])
                .groupBy("post_id")
                .agg(F.count("id").alias("comments"),
                     F.count_if(F.col("parent_id").isNotNull()).alias("replies"),
                     F.countDistinct("user_id").alias("commenters"),
                     F.max("created_at").alias("last_comment")))
    # The latest reaction of a post is the latest current reaction of it.
    reactions = (t.reactions.select("post_id", "user_id", "reacted_at").groupBy("post_id")
                 .agg(F.countDistinct("user_id").alias("reactions"),
                      F.max("reacted_at").alias("last_reaction")))
    return (t.posts.select(F.col("id").alias("post_id"), "creator_id")
            .join(comments, "post_id", "left").join(reactions, "post_id", "left")
            .select("post_id", "creator_id", *_zero("comments", "replies", "commenters", "reactions"),
                    F.greatest("last_comment", "last_reaction").alias("last_activity_at")))


def user_engagement(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per user: comments written, posts commented on, posts reacted to and
    distinct reaction types among the user's current reactions."""
    t = Tables.of(spark, source)
    comments = (t.comments.select("user_id", "id", "post_id").dropDuplicates(["user_id", "id"])
                .groupBy("user_id")
                .agg(F.count("id").alias("comments"),
                     F.countDistinct("post_id").alias("posts_commented")))
    reactions = (current_reactions(t).groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("reactions"),
                      F.countDistinct("reaction_type_id").alias("reaction_types")))
    return (t.users.select(F.col("id").alias("user_id"))
            .join(comments, "user_id", "left").join(reactions, "user_id", "left")
            .select("user_id", *_zero("comments", "posts_commented", "reactions", "reaction_types")))


def creator_engagement_daily(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Comments and current reactions received per creator and calendar day."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    c = (t.comments.select("id", "post_id", "created_at").dropDuplicates(["id"])
         .select("post_id", F.to_date("created_at").alias("day"),
                 F.lit(1).alias("comments"), F.lit(0).alias("reactions")))
    r = current_reactions(t).select("post_id", F.to_date("reacted_at").alias("day"),
                                    F.lit(0).alias("comments"), F.lit(1).alias("reactions"))
    return (c.unionByName(r).join(posts, "post_id")
            .groupBy("creator_id", "day")
            .agg(F.sum("comments").cast("bigint").alias("comments"),
                 F.sum("reactions").cast("bigint").alias("reactions")))


def reaction_type_mix_by_creator(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Share of each reaction type among the current reactions on a
    creator's posts (shares of a creator sum to 1)."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    counts = (current_reactions(t).join(posts, "post_id")
              .groupBy("creator_id", "reaction_type_id").agg(F.count(F.lit(1)).alias("reactions")))
    # At most one row per reaction type per creator in this window.
    total = F.sum("reactions").over(Window.partitionBy("creator_id"))
    return counts.withColumn("share", F.col("reactions") / total)


def comment_reply_rate_by_creator(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per creator with comments: comments, replies (parent set, dangling
    included), reply rate and distinct commenters."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    return (t.comments.select("id", "post_id", "user_id", "parent_id").dropDuplicates(["id"])
            .join(posts, "post_id")
            .groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.col("parent_id").isNotNull()).alias("replies"),
                 F.countDistinct("user_id").alias("commenters"))
            .select("creator_id", "comments", "replies",
                    (F.col("replies") / F.col("comments")).alias("reply_rate"), "commenters"))


def user_activity_sessions(spark: SparkSession, source: str | Tables,
                           gap_minutes: int = 30) -> DataFrame:
    """Sessions of user activity (comments by id, distinct reaction rows),
    a new one starting after more than ``gap_minutes`` of inactivity.

    Two passes keep any one user's history off a single task: events are
    first cut into segments inside (user, hour) buckets, then segments are
    stitched per user.  A user has at most a few segments per hour, so the
    per-user pass is bounded by the time span, not by the user's volume."""
    t = Tables.of(spark, source)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    events = (t.comments.select("id", "user_id", "created_at").dropDuplicates(["id"])
              .select("user_id", F.col("created_at").alias("ts"), F.lit(1).alias("c"), F.lit(0).alias("r"))
              .unionByName(t.reactions.distinct()
                           .select("user_id", F.col("reacted_at").alias("ts"),
                                   F.lit(0).alias("c"), F.lit(1).alias("r")))
              .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("bucket", F.date_trunc("hour", "ts")))
    bw = Window.partitionBy("user_id", "bucket").orderBy("ts")
    prev = F.lag("ts").over(bw)
    segments = (events.withColumn("new", F.when(prev.isNull() | (F.col("ts") > prev + gap), 1).otherwise(0))
                .withColumn("seg", F.sum("new").over(bw.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_id", "bucket", "seg")
                .agg(F.min("ts").alias("s"), F.max("ts").alias("e"),
                     F.sum("c").alias("c"), F.sum("r").alias("r")))
    uw = Window.partitionBy("user_id").orderBy("s", "e")
    prev_end = F.max("e").over(uw.rowsBetween(Window.unboundedPreceding, -1))
    return (segments.withColumn("new", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap), 1).otherwise(0))
            .withColumn("session", F.sum("new").over(uw.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                 F.sum("c").cast("bigint").alias("comments"),
                 F.sum("r").cast("bigint").alias("reactions"))
            .drop("session"))


def misdated_activity(spark: SparkSession, source: str | Tables,
                      as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Comments (once per id) and reactions (once per distinct row) on
    existing posts dated before their post or after ``as_of``; all four
    (source, problem) rows, zeros included."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "published_at")
    items = (t.comments.select("id", "post_id", "created_at").dropDuplicates(["id"])
             .select(F.lit("comment").alias("source"), "post_id", F.col("created_at").alias("ts"))
             .unionByName(t.reactions.distinct()
                          .select(F.lit("reaction").alias("source"), "post_id", F.col("reacted_at").alias("ts")))
             .join(posts, "post_id"))
    counts = items.agg(*[
        F.count_if((F.col("source") == s) & cond).alias(f"{s}_{p}")
        for s in ["comment", "reaction"]
        for p, cond in [("before_post", F.col("ts") < F.col("published_at")),
                        ("after_as_of", F.col("ts") > lit_ts(as_of))]])
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.lit(p).alias("problem"),
                 F.col(f"{s}_{p}").cast("bigint").alias("rows"))
        for s in ["comment", "reaction"] for p in ["before_post", "after_as_of"]]))
    return counts.select(rows.alias("x")).select("x.source", "x.problem", "x.rows")


def tag_cooccurrence(spark: SparkSession, source: str | Tables, min_posts: int = 2,
                     hot_group_size: int = 1000) -> DataFrame:
    """Pairs of canonical tags used together on at least ``min_posts`` posts.

    Pairs are formed per post on the de-duplicated canonical bridge; a post
    with very many tags is spread over many tasks (see ``plans.pairs``)."""
    t = Tables.of(spark, source)
    pairs = shared_group_counts(canonical_post_tags(t), "post_id", "tag_id", hot_group_size)
    return (pairs.filter(F.col("shared") >= min_posts)
            .select(F.col("item_a").alias("tag_a"), F.col("item_b").alias("tag_b"),
                    F.col("shared").alias("posts")))


def audience_overlap(spark: SparkSession, source: str | Tables,
                     hot_group_size: int = 1000) -> DataFrame:
    """Pairs of creators sharing active subscribers: shared users and the
    Jaccard similarity of their audiences.  Pairs are formed per user; a
    user following very many creators is spread over many tasks."""
    t = Tables.of(spark, source)
    aud = creator_active_audience(t)
    sizes = aud.groupBy("creator_id").agg(F.count(F.lit(1)).alias("n"))
    shared = (shared_group_counts(aud, "user_id", "creator_id", hot_group_size)
              .select(F.col("item_a").alias("creator_a"), F.col("item_b").alias("creator_b"), "shared"))
    sa = sizes.select(F.col("creator_id").alias("creator_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("creator_id").alias("creator_b"), F.col("n").alias("nb"))
    return (shared.join(sa, "creator_a").join(sb, "creator_b")
            .select("creator_a", "creator_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")))


def category_engagement_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per category: creators, their posts, distinct comments and current
    reactions on those posts, and active subscriptions to their tiers."""
    t = Tables.of(spark, source)
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "category_id")
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    per_post_c = t.comments.select("post_id", "id").groupBy("post_id").agg(F.countDistinct("id").alias("comments"))
    per_post_r = t.reactions.select("post_id", "user_id").groupBy("post_id").agg(F.countDistinct("user_id").alias("reactions"))
    per_creator = (posts.join(per_post_c, "post_id", "left").join(per_post_r, "post_id", "left")
                   .groupBy("creator_id")
                   .agg(F.count(F.lit(1)).alias("posts"), F.sum("comments").alias("comments"),
                        F.sum("reactions").alias("reactions")))
    subs = (subscription_tiers(t).filter("active").groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("active_subscriptions")))
    by_cat = (creators.join(per_creator, "creator_id", "left").join(subs, "creator_id", "left")
              .groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("creators"), F.sum("posts").alias("posts"),
                   F.sum("comments").alias("comments"), F.sum("reactions").alias("reactions"),
                   F.sum("active_subscriptions").alias("active_subscriptions")))
    return (t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
            .join(by_cat, "category_id", "left")
            .select("category_id", "category",
                    *_zero("creators", "posts", "comments", "reactions", "active_subscriptions")))


def fan_reactivation_candidates(spark: SparkSession, source: str | Tables,
                                as_of: _dt.datetime = AS_OF, within_days: int = 90) -> DataFrame:
    """Former subscribers worth winning back: users with no active
    subscription whose last subscription ended in the ``within_days`` days
    up to ``as_of``, and who still commented or reacted after it ended.
    Returns their last end date, activity since (distinct comments and
    distinct reaction rows) and all-time spend.  Spend descending."""
    t = Tables.of(spark, source)
    day = F.to_date(lit_ts(as_of))
    lapsed = (t.subscriptions.groupBy("user_id")
              .agg(F.count_if(F.lower(F.rtrim("status")) == "activa").alias("active"),
                   F.max("end_date").alias("last_end"))
              .filter((F.col("active") == 0) & (F.col("last_end") <= day)
                      & (F.col("last_end") >= F.date_sub(day, within_days)))
              .select("user_id", "last_end"))
    comments = (t.comments.select("id", "user_id", F.col("created_at").alias("ts"))
                .join(lapsed, "user_id").filter(F.to_date("ts") > F.col("last_end")).dropDuplicates(["id"])
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("comments_since")))
    reactions = (t.reactions.join(lapsed, "user_id").filter(F.to_date("reacted_at") > F.col("last_end")).distinct()
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("reactions_since")))
    subs = t.subscriptions.select(F.col("id").alias("subscription_id"), "user_id")
    spend = (unique_invoices(t, ["total"]).join(subs, "subscription_id")
             .join(lapsed.select("user_id"), "user_id", "left_semi")
             .groupBy("user_id").agg(F.sum("total").alias("spent")))
    users = t.users.select(F.col("id").alias("user_id"), "nickname")
    return (lapsed.join(comments, "user_id", "left").join(reactions, "user_id", "left")
            .join(spend, "user_id", "left").join(users, "user_id", "left")
            .select("user_id", "nickname", "last_end",
                    F.coalesce("comments_since", F.lit(0)).cast("bigint").alias("comments_since"),
                    F.coalesce("reactions_since", F.lit(0)).cast("bigint").alias("reactions_since"),
                    F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("spent"))
            .filter((F.col("comments_since") + F.col("reactions_since")) > 0)
            .orderBy(F.desc("spent"), "user_id"))


def tag_trend_by_month(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Posts per canonical tag and calendar month of publication, with the
    change from the previous calendar month, to follow topics over time.  A
    month without posts is listed when the month before had some, up to the
    last month in which anything was published."""
    t = Tables.of(spark, source)
    posts = t.posts.where("published_at is not null").select(
        F.col("id").alias("post_id"), (F.year("published_at") * 12 + F.month("published_at") - 1).alias("m"))
    counts = (canonical_post_tags(t).join(posts, "post_id")
              .groupBy("tag_id", "m").agg(F.count(F.lit(1)).alias("n")))
    # Every count also stands as the previous month's count in the month after.
    none = F.lit(0).cast("bigint")
    both = F.array(*[F.struct(m.alias("m"), now.alias("posts"), before.alias("before")) for m, now, before in (
        (F.col("m"), F.col("n"), none), (F.col("m") + 1, none, F.col("n")))])
    months = (counts.select("tag_id", F.inline(both)).groupBy("tag_id", "m")
              .agg(F.sum("posts").alias("posts"), F.sum("before").alias("before")))
    last = posts.agg(F.max("m").alias("last"))
    names = canonical_tag_map(t).select("tag_id", "name_key")
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return (months.join(F.broadcast(last), F.col("m") <= F.col("last")).join(names, "tag_id")
            .select("tag_id", "name_key", label.alias("month"), "posts", (F.col("posts") - F.col("before")).alias("change")))


def post_reach_by_tier(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per post: distinct reacting users by the highest tier rank at which they actively subscribe
    to its creator, or 'none', to see what paying fans engage with."""
    t = Tables.of(spark, source)
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id", "tier_rank")
    ranks = (t.subscriptions.filter(F.lower(F.rtrim("status")) == "activa").select("user_id", "tier_id")
             .join(tiers, "tier_id").groupBy("user_id", "creator_id").agg(F.max("tier_rank").alias("rank")))
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    return (t.reactions.select("post_id", "user_id").distinct().join(posts, "post_id")
            .join(ranks, ["user_id", "creator_id"], "left")
            .groupBy("post_id", F.coalesce(F.col("rank").cast("string"), F.lit("none")).alias("audience"))
            .agg(F.count(F.lit(1)).alias("reactors")))
