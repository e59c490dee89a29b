"""What subscribers see and what won them: home feeds, recommendations and attribution."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, lit_date, lit_ts
from fanledger.plans.marts import creator_active_audience
from fanledger.plans.pairs import shared_group_counts
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables


# --- which posts win subscribers ---------------------------------------------

def last_touches(subs: DataFrame, touches: DataFrame) -> DataFrame:
    """``subs`` (subscription_id, user_id, creator_id, start_date) with the post touched last
    before the start, its time, and the number of posts touched until then.

    An as-of join that never pairs a touch with all later subscriptions.  The start dates of a user
    at a creator cut time into stretches.  Each touch falls into one stretch, the touches of a
    stretch are reduced to their last while still spread over the tasks, and only these few rows
    are put in order."""
    pair = ["user_id", "creator_id"]
    starts = subs.groupBy(*pair).agg(F.collect_set("start_date").alias("starts"))
    later = F.filter("starts", lambda s: s.cast("timestamp_ntz") > F.col("at"))
    per_post = (touches.join(starts, pair).withColumn("start_date", F.array_min(later)).where("start_date is not null")
                .groupBy(*pair, "start_date", "post_id").agg(F.max("at").alias("at")))
    first_seen = F.min("start_date").over(Window.partitionBy(*pair, "post_id"))
    stretches = (per_post.withColumn("new", (F.col("start_date") == first_seen).cast("long"))
                 .groupBy(*pair, "start_date")
                 .agg(F.max(F.struct("at", (-F.col("post_id")).alias("minus_post"))).alias("last"), F.sum("new").alias("new")))
    so_far = Window.partitionBy(*pair).orderBy("start_date")
    upto = (subs.select(*pair, "start_date").distinct().join(stretches, [*pair, "start_date"], "left")
            .select(*pair, "start_date", F.max("last").over(so_far).alias("last"), F.sum("new").over(so_far).alias("posts")))
    return subs.join(upto, [*pair, "start_date"], "left").select(
        "subscription_id", "creator_id", (-F.col("last.minus_post")).alias("post_id"), F.col("last.at").alias("touched_at"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts_touched"))


def subscription_attribution(spark: SparkSession, source: str | Tables, out: str | None = None) -> DataFrame:
    """Credit each subscription to the creator's post that the subscriber last commented on or
    reacted to before the start date.  Also writes the subscriptions won per post."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "subscription_attribution")
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id")
    subs = (t.subscriptions.select(F.col("id").alias("subscription_id"), "user_id", "tier_id", "start_date")
            .join(tiers, "tier_id").drop("tier_id"))
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    touches = (t.comments.select("user_id", "post_id", F.col("created_at").alias("at"))
               .unionByName(t.reactions.select("user_id", "post_id", F.col("reacted_at").alias("at")))
               .join(posts, "post_id"))
    write_replace(last_touches(subs, touches), f"{out}/subscriptions")
    credited = read_back(spark, f"{out}/subscriptions")
    write_replace(credited.where("post_id is not null").groupBy("creator_id", "post_id")
                  .agg(F.count(F.lit(1)).alias("subscriptions_won")), f"{out}/won_per_post")
    return credited


# --- recommendations -----------------------------------------------------------

CANDIDATES_PER_TASK = 250_000


def creator_neighbours(t: Tables, audience: DataFrame, most: int) -> DataFrame:
    """creator_id, candidate, jaccard and is_nsfw: the ``most`` creators whose audiences are most
    like a creator's.  is_nsfw is null for a candidate without a creators row."""
    sizes = audience.groupBy("creator_id").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("size"))
    pairs = shared_group_counts(audience, "user_id", "creator_id")
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("creator_id").alias(f"item_{side}"), F.col("size").alias(f"size_{side}")), f"item_{side}")
    like = F.round(F.col("shared").cast("decimal(19,0)") / (F.col("size_a") + F.col("size_b") - F.col("shared")).cast("decimal(19,0)"), 6)
    pairs = pairs.select("item_a", "item_b", like.cast("decimal(20,6)").alias("jaccard"))
    both = pairs.toDF("creator_id", "candidate", "jaccard").unionByName(pairs.toDF("candidate", "creator_id", "jaccard"))
    rank = F.row_number().over(Window.partitionBy("creator_id").orderBy(F.desc("jaccard"), "candidate"))
    flags = t.creators.select(F.col("user_id").alias("candidate"), F.coalesce("is_nsfw", F.lit(False)).alias("is_nsfw"))
    return both.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank").join(flags, "candidate", "left")


def recommend_creators(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF, most: int = 5,
                       neighbours: int = 50, out: str | None = None) -> DataFrame:
    """Up to ``most`` further creators for every subscriber, by how much their audiences are like
    those of the creators the user follows.  Users under 18 get no adult creators.

    Each creator's ``neighbours`` are written once; a user's candidates come from these bounded
    lists only.  They are dealt by user to as many tasks as keep each one's share small."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "recommend_creators")
    audience = creator_active_audience(t)
    write_replace(creator_neighbours(t, audience, neighbours), f"{out}/neighbours")
    near = read_back(spark, f"{out}/neighbours").where("is_nsfw is not null")
    users = t.users.select(F.col("id").alias("user_id"),
                           F.coalesce(F.col("birth_date") > F.add_months(lit_date(as_of), -12 * 18), F.lit(False)).alias("minor"))
    fans = audience.join(users, "user_id")
    offered = (fans.join(near, "creator_id").where("candidate != user_id and not (minor and is_nsfw)")
               .select("user_id", "candidate", F.col("jaccard").cast("decimal(7,6)").alias("jaccard"), F.lit(False).alias("own")))
    own = fans.select("user_id", F.col("creator_id").alias("candidate"), F.lit(0).cast("decimal(7,6)").alias("jaccard"),
                      F.lit(True).alias("own"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "candidate"))
    tasks = 1 + t.subscriptions.count() * neighbours // CANDIDATES_PER_TASK
    return (offered.unionByName(own).repartition(tasks, "user_id").groupBy("user_id", "candidate")
            .agg(F.sum("jaccard").cast("decimal(20,6)").alias("score"), F.max("own").alias("own")).where("not own")
            .withColumn("position", position).where(F.col("position") <= most)
            .select("user_id", "position", F.col("candidate").alias("creator_id"), "score"))


# --- home feeds ------------------------------------------------------------------

def home_feed_rows(t: Tables, as_of: _dt.datetime, most: int) -> DataFrame:
    """The ``most`` newest posts published by ``as_of`` of the creators each user follows.  No feed
    can hold more than ``most`` posts of one creator, so posts are cut to that before followers join."""
    newest = [F.desc("published_at"), F.desc("post_id")]
    posts = t.posts.where(F.col("published_at") <= lit_ts(as_of)).select(F.col("id").alias("post_id"), "creator_id", "published_at")
    latest = (posts.withColumn("n", F.row_number().over(Window.partitionBy("creator_id").orderBy(*newest)))
              .where(F.col("n") <= most).drop("n"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))
    return (creator_active_audience(t).join(latest, "creator_id").withColumn("position", position)
            .where(F.col("position") <= most).select("user_id", "position", "post_id", "creator_id", "published_at"))


def build_home_feeds(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF, most: int = 20,
                     out: str | None = None) -> DataFrame:
    """Write every subscriber's home feed: the newest posts of the creators they actively follow."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "build_home_feeds")
    write_replace(home_feed_rows(t, as_of, most), out)
    return read_back(spark, out)
