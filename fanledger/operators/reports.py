"""The fourteen business reports.

Each report is declared with DataFrame operations only; correlated lookups
of the original SQL become aggregate-then-join plans so that every fact
table is reduced to one row per key before it meets a dimension.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import (
    AS_OF, FEE_RATE, is_active_status, lit_ts, minus_calendar_months, revenue_band,
    status_is, storage_rate, text_key,
)
from fanledger.operators.scores import reputation_scores
from fanledger.plans.marts import (
    current_reactions, invoice_creators, post_comment_counts, post_reaction_counts,
    subscription_tiers, unique_invoices,
)
from fanledger.sources.tables import Tables


def _creator_names(t: Tables) -> DataFrame:
    """Creators that have a users row: creator_id, nickname + creator columns."""
    users = t.users.select(F.col("id").alias("creator_id"), "nickname")
    return t.creators.withColumnRenamed("user_id", "creator_id").join(users, "creator_id")


def creator_earnings(spark: SparkSession, source: str | Tables,
                     as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per creator: active subscriptions, the last month's billing and its
    revenue band.

    active_subs counts active subscriptions (not users) to the creator's
    tiers; billed sums invoice totals issued since ``as_of`` minus one
    calendar month (no upper bound), any status.  Billed descending.
    """
    t = Tables.of(spark, source)
    since = minus_calendar_months(as_of, 1)
    active = (subscription_tiers(t).filter("active")
              .groupBy("creator_id").agg(F.count(F.lit(1)).alias("active_subs")))
    billed = (invoice_creators(t, since=since)
              .groupBy("creator_id").agg(F.sum("total").alias("billed")))
    cats = F.broadcast(t.categories.select(F.col("id").alias("category_id"),
                                           F.col("name").alias("category")))
    out = (_creator_names(t).join(cats, "category_id")
           .join(active, "creator_id", "left")
           .join(billed, "creator_id", "left")
           .select("creator_id", "nickname", "category",
                   F.coalesce("active_subs", F.lit(0)).cast("bigint").alias("active_subs"),
                   F.coalesce("billed", F.lit(Decimal("0"))).cast("decimal(20,2)").alias("billed")))
    return (out.withColumn("band", revenue_band("billed"))
            .orderBy(F.desc("billed"), "creator_id"))


def top_viral_post_per_category(spark: SparkSession, source: str | Tables) -> DataFrame:
    """The post or posts with the highest virality score in each creator
    category, ties kept (even at 0).

    score = 1.5 x distinct reacting users + 3 x distinct comments, all-time.
    The per-category maximum is a grouped aggregate (partially combined, so a
    dominant category does not land on one task) joined back on
    (category, score); the maximum table has one row per category.
    """
    t = Tables.of(spark, source)
    cats = F.broadcast(t.categories.select(F.col("id").alias("category_id"),
                                           F.col("name").alias("category")))
    creators = (_creator_names(t).join(cats, "category_id")
                .select("creator_id", F.col("nickname").alias("creator"), "category_id", "category"))
    scored = (t.posts.select(F.col("id").alias("post_id"), "creator_id", "title")
              .join(creators, "creator_id")
              .join(post_reaction_counts(t), "post_id", "left")
              .join(post_comment_counts(t), "post_id", "left")
              .withColumn("score", (
                  F.coalesce("reactions", F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal("1.5"))
                  + F.coalesce("comments", F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal("3")))
                  .cast("decimal(22,1)")))
    best = scored.groupBy("category_id").agg(F.max("score").alias("score"))
    # One row per category of the fixed catalogue.
    return (scored.join(F.broadcast(best), ["category_id", "score"])
            .select("category", "post_id", "title", "creator_id", "creator", "score")
            .orderBy("category", "post_id"))


def email_domains(spark: SparkSession, source: str | Tables, min_users: int = 10) -> DataFrame:
    """Email domains used by more than ``min_users`` users.

    The domain is the text after the first '@' (the whole address when there
    is none), lower-cased with trailing spaces removed.  Count descending.
    """
    t = Tables.of(spark, source)
    domain = F.lower(F.rtrim(F.expr("substr(email, instr(email, '@') + 1)")))
    return (t.users.select(domain.alias("domain"))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("users"))
            .filter(F.col("users") > min_users)
            .orderBy(F.desc("users"), "domain"))


def churn_retention_days(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Mean days a cancelled subscription lasted, per creator and tier.

    The mean is the sum of days divided by the count, truncated toward zero
    (integer average).  Sorted by tier rank.
    """
    t = Tables.of(spark, source)
    subs = (t.subscriptions.filter(status_is("status", "Cancelada"))
            .select("tier_id", F.datediff("end_date", "start_date").alias("days")))
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id",
                           F.col("name").alias("tier_name"), "tier_rank")
    names = _creator_names(t).select("creator_id", "nickname")
    return (subs.join(tiers, "tier_id").join(names, "creator_id")
            .groupBy("creator_id", "nickname", "tier_name", "tier_rank")
            .agg(F.sum("days").alias("total_days"), F.count(F.lit(1)).alias("n"))
            .select("creator_id", "nickname", "tier_name", "tier_rank",
                    F.expr("total_days div n").cast("int").alias("avg_days"))
            .orderBy("tier_rank", "creator_id", "tier_name"))


def video_time_and_size(spark: SparkSession, source: str | Tables,
                        category: str = "Gaming") -> DataFrame:
    """Total video time (``"{h}h {m}m"``) and estimated storage in GB per
    creator of one category, driven by the video table whatever the post's
    type.  GB per minute: 4K 0.5, 1080p 0.1, otherwise 0.05; rounded to two
    places at the end.  GB descending."""
    t = Tables.of(spark, source)
    cats = F.broadcast(t.categories.filter(F.col("name") == category)
                       .select(F.col("id").alias("category_id")))
    creators = _creator_names(t).join(cats, "category_id").select("creator_id", "nickname")
    vids = (t.videos.select("post_id", "duration_s", "resolution")
            .join(t.posts.select(F.col("id").alias("post_id"), "creator_id"), "post_id")
            .join(creators, "creator_id"))
    agg = (vids.groupBy("creator_id", "nickname")
           .agg(F.sum("duration_s").alias("s"),
                F.sum(F.col("duration_s").cast("decimal(20,0)") * storage_rate("resolution"))
                .alias("gb_minutes")))
    duration = F.concat(F.expr("s div 3600").cast("string"), F.lit("h "),
                        F.expr("(s % 3600) div 60").cast("string"), F.lit("m"))
    return (agg.select("creator_id", "nickname", duration.alias("duration"),
                       F.round(F.col("gb_minutes") / F.lit(60), 2)
                       .cast("decimal(20,2)").alias("est_gb"))
            .orderBy(F.desc("est_gb"), "creator_id"))


def revenue_share_by_country(spark: SparkSession, source: str | Tables) -> DataFrame:
    """All-time billing by subscriber country and its share of all billing.

    Countries group ignoring case and trailing spaces, but not accents.  The
    share is against every distinct invoice, attributed or not; the grand
    total is computed first, as one scalar.  Billed descending.
    """
    t = Tables.of(spark, source)
    inv = unique_invoices(t, ["total"])
    subs = t.subscriptions.select(F.col("id").alias("subscription_id"), "user_id")
    users = t.users.select(F.col("id").alias("user_id"),
                           text_key("country").alias("country_key"))
    by_country = (inv.join(subs, "subscription_id").join(users, "user_id")
                  .groupBy("country_key").agg(F.sum("total").alias("billed")))
    grand = inv.agg(F.sum("total")).first()[0]
    grand_total = F.lit(grand).cast("decimal(20,2)")
    share = F.round(F.try_divide(F.col("billed") * F.lit(100), grand_total), 1)
    return (by_country
            .select("country_key", F.col("billed").cast("decimal(20,2)").alias("billed"),
                    share.cast("decimal(5,1)").alias("share_pct"))
            .withColumn("share_label", F.concat(F.col("share_pct").cast("string"), F.lit("%")))
            .orderBy(F.desc("billed"), "country_key"))


def cross_category_spenders(spark: SparkSession, source: str | Tables,
                            a: str = "Tecnología", b: str = "Fitness",
                            min_spend: int | Decimal = 140) -> DataFrame:
    """Users who paid creators in both categories ``a`` and ``b`` and spent
    more than ``min_spend`` on those two categories.  Spend descending."""
    t = Tables.of(spark, source)
    cats = F.broadcast(t.categories.filter(F.col("name").isin(a, b))
                       .select(F.col("id").alias("category_id"), F.col("name").alias("cat")))
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "category_id").join(cats, "category_id")
    spend = (invoice_creators(t).join(creators, "creator_id")
             .groupBy("user_id")
             .agg(F.sum("total").alias("spend"),
                  F.count_if(F.col("cat") == a).alias("n_a"),
                  F.count_if(F.col("cat") == b).alias("n_b"))
             .filter((F.col("n_a") > 0) & (F.col("n_b") > 0) & (F.col("spend") > F.lit(min_spend))))
    users = t.users.select(F.col("id").alias("user_id"), "nickname")
    return (spend.join(users, "user_id", "left")
            .select("user_id", "nickname", F.col("spend").cast("decimal(20,2)").alias("spend"))
            .orderBy(F.desc("spend"), "user_id"))


def generation_cohorts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Active subscribers and mean agreed price per generation of birth year:
    after 2000 Gen Z, 1981-2000 Millennials, otherwise Gen X.  The mean is
    per subscription."""
    t = Tables.of(spark, source)
    users = t.users.select(F.col("id").alias("user_id"), F.year("birth_date").alias("y"))
    gen = (F.when(F.col("y") > 2000, F.lit("Gen Z"))
           .when(F.col("y") >= 1981, F.lit("Millennials"))
           .otherwise(F.lit("Gen X")))
    return (t.subscriptions.filter(is_active_status("status"))
            .select("user_id", "agreed_price")
            .join(users, "user_id")
            .groupBy(gen.alias("generation"))
            .agg(F.countDistinct("user_id").alias("active_users"),
                 F.round(F.avg("agreed_price"), 6).cast("decimal(14,6)").alias("avg_price")))


def controversial_creators(spark: SparkSession, source: str | Tables,
                           min_ratio: float = 2.0) -> DataFrame:
    """Creators whose posts draw many more comments than reactions.

    avg_ratio is the mean of per-post comments / reactions over posts with
    reactions (not a ratio of sums); posts counts every post.  Ratio
    descending."""
    t = Tables.of(spark, source)
    per_post = (t.posts.select(F.col("id").alias("post_id"), "creator_id")
                .join(post_comment_counts(t), "post_id", "left")
                .join(post_reaction_counts(t), "post_id", "left")
                .withColumn("ratio", F.try_divide(F.coalesce("comments", F.lit(0)).cast("double"),
                                                  F.col("reactions").cast("double"))))
    names = _creator_names(t).select("creator_id", "nickname")
    return (per_post.groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("ratio").alias("avg_ratio"))
            .filter(F.col("avg_ratio") > min_ratio)
            .join(names, "creator_id")
            .select("creator_id", "nickname", "posts", "avg_ratio")
            .orderBy(F.desc("avg_ratio"), "creator_id"))


def creator_reputation_ranking(spark: SparkSession, source: str | Tables,
                               as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Reputation and distinct active subscribers of safe-for-work creators
    with at least one video or image post.  Reputation descending."""
    t = Tables.of(spark, source)
    visual = (t.posts.filter(text_key("content_type", upper=True).isin("VIDEO", "IMAGEN"))
              .select(F.col("creator_id")))
    creators = (_creator_names(t).filter(F.col("is_nsfw") == F.lit(False))
                .join(visual, "creator_id", "left_semi")
                .select("creator_id", "nickname"))
    rep = reputation_scores(t, as_of).select("creator_id", "subscribers", "reputation")
    return (creators.join(rep, "creator_id")
            .orderBy(F.desc("reputation"), "creator_id"))


def lurkers(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Paying users with an active subscription who never commented or
    reacted, with their latest active subscription date and its spend.

    last_subscription is the latest renewal of their active subscriptions, or
    the latest start when no renewal is set.  Spend descending."""
    t = Tables.of(spark, source)
    active = (t.subscriptions.filter(is_active_status("status"))
              .select(F.col("id").alias("subscription_id"), "user_id", "start_date", "renewal_date"))
    silent = (active
              .join(t.comments.select("user_id").distinct(), "user_id", "left_anti")
              .join(t.reactions.select("user_id").distinct(), "user_id", "left_anti"))
    per_user = (silent.groupBy("user_id")
                .agg(F.coalesce(F.max("renewal_date"), F.max("start_date")).alias("last_subscription")))
    spent = (unique_invoices(t, ["total"])
             .join(silent.select("subscription_id", "user_id"), "subscription_id")
             .groupBy("user_id").agg(F.sum("total").alias("spent")))
    users = t.users.select(F.col("id").alias("user_id"), "nickname")
    return (per_user.join(users, "user_id")
            .join(spent, "user_id", "left")
            .select("user_id", "nickname", "last_subscription",
                    F.coalesce("spent", F.lit(Decimal("0"))).cast("decimal(20,2)").alias("spent"))
            .orderBy(F.desc("spent"), "user_id"))


def trending_tags(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                  k: int = 3) -> DataFrame:
    """The ``k`` tag names on the most posts published since ``as_of`` minus
    one calendar month (no upper bound).  Names group ignoring case and
    trailing spaces; ties by name."""
    t = Tables.of(spark, source)
    since = minus_calendar_months(as_of, 1)
    posts = t.posts.filter(F.col("published_at") >= lit_ts(since)).select(F.col("id").alias("post_id"))
    tags = t.tags.select(F.col("id").alias("tag_id"), text_key("name").alias("name_key"))
    pairs = t.post_tags.select("post_id", "tag_id").distinct()
    return (pairs.join(posts, "post_id").join(tags, "tag_id")
            .groupBy("name_key").agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.desc("posts"), "name_key").limit(k))


def full_reaction_coverage(spark: SparkSession, source: str | Tables,
                           catalogue: list[int] | None = None) -> DataFrame:
    """Users whose current reactions include every type of the catalogue
    (relational division), with their total current reactions.  Count
    descending."""
    t = Tables.of(spark, source)
    types = catalogue or list(range(1, 8))
    per_user = (current_reactions(t).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("reactions"),
                     F.countDistinct(F.when(F.col("reaction_type_id").isin(types),
                                            F.col("reaction_type_id"))).alias("types"))
                .filter(F.col("types") == len(set(types))))
    users = t.users.select(F.col("id").alias("user_id"), "nickname")
    return (per_user.join(users, "user_id")
            .select("user_id", "nickname", "reactions")
            .orderBy(F.desc("reactions"), "user_id"))


def creator_payouts(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                    fee_rate: Decimal | str = FEE_RATE) -> DataFrame:
    """This calendar month's payout per creator: billing on active
    subscriptions, the platform fee and the net transfer, exact to the
    cent fraction (fee + net = billed).  Net descending.

    The month is a half-open range on issued_at, so the filter reaches the
    Parquet scan (and month folders, when invoices are stored by month)."""
    t = Tables.of(spark, source)
    start = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    end = minus_calendar_months(start, -1)
    rate = Decimal(str(fee_rate))
    inv = unique_invoices(t, ["total"], since=start, until=end)
    subs = (t.subscriptions.filter(is_active_status("status"))
            .select(F.col("id").alias("subscription_id"), "tier_id"))
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id")
    billed = (inv.join(subs, "subscription_id").join(tiers, "tier_id")
              .groupBy("creator_id").agg(F.sum("total").alias("billed")))
    names = _creator_names(t).select("creator_id", "bank_name", "bank_account",
                                     F.col("nickname").alias("payee"))
    b = F.col("billed").cast("decimal(20,2)")
    fee = (b * F.lit(rate).cast("decimal(5,4)")).cast("decimal(23,4)")
    return (billed.join(names, "creator_id")
            .select("creator_id", "bank_name", "bank_account", "payee", b.alias("billed"),
                    fee.alias("fee"),
                    (b - fee).cast("decimal(23,4)").alias("net"))
            .orderBy(F.desc("net"), "creator_id"))


def video_catalog_by_resolution(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Video library per creator and resolution: videos, seconds and
    estimated storage (GB per minute: 4K 0.5, 1080p 0.1, otherwise 0.05).
    Resolutions are trimmed and matched ignoring case; unknown ones are shown
    upper-cased."""
    t = Tables.of(spark, source)
    key = F.upper(F.trim("resolution"))
    shown = (F.when(key == "720P", F.lit("720p")).when(key == "1080P", F.lit("1080p"))
             .when(key == "4K", F.lit("4K")).otherwise(key))
    rate = storage_rate(F.trim("resolution"))
    return (t.videos.select("post_id", "duration_s", "resolution")
            .join(t.posts.select(F.col("id").alias("post_id"), "creator_id"), "post_id")
            .groupBy("creator_id", shown.alias("resolution_key"))
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.sum("duration_s").cast("bigint").alias("seconds"),
                 F.sum(F.col("duration_s").cast("decimal(20,0)") * rate).alias("gb_minutes"))
            .select("creator_id", "resolution_key", "videos", "seconds",
                    F.round(F.col("gb_minutes") / F.lit(60), 2).cast("decimal(20,2)").alias("est_gb")))
