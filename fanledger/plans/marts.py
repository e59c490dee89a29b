"""Shared intermediate plans.

Each mart is a lazy DataFrame, aggregated as early as possible so the wide
fact tables (invoices, comments, reactions) shrink to one row per key before
any join.  Grouped aggregates use Spark's partial (map-side) aggregation, so a
hot post or creator never lands whole on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanledger.functions.rules import is_active_status, lit_ts
from fanledger.sources.tables import Tables


def unique_invoices(t: Tables, columns: list[str] | None = None,
                    since: _dt.datetime | None = None,
                    until: _dt.datetime | None = None) -> DataFrame:
    """Invoices once per id, optionally limited to ``since <= issued_at < until``.

    Copies of an invoice are identical rows, so de-duplicating on
    (subscription_id, id) is the same as on id.  The de-duplication is a
    partial aggregate: copies collapse inside each map task before any
    shuffle, however many there are.  The time bounds are pushed into the
    Parquet scan.
    """
    cols = list(dict.fromkeys(["id", "subscription_id", *(columns or ["issued_at", "total"])]))
    source = t.invoices
    if "month" in source.columns:
        # Invoices stored by issue month: bound the month folders too, so
        # the scan reads only the months in range.
        if since is not None:
            source = source.filter(F.col("month") >= F.lit(since.strftime("%Y-%m")))
        if until is not None:
            last = until - _dt.timedelta(microseconds=1)
            source = source.filter(F.col("month") <= F.lit(last.strftime("%Y-%m")))
    inv = source.select(*cols)
    if since is not None:
        inv = inv.filter(F.col("issued_at") >= lit_ts(since))
    if until is not None:
        inv = inv.filter(F.col("issued_at") < lit_ts(until))
    return inv.dropDuplicates(["subscription_id", "id"])


def billed_per_subscription(t: Tables, since: _dt.datetime | None = None,
                            until: _dt.datetime | None = None) -> DataFrame:
    """subscription_id, billed (sum of total), invoices (distinct ids)."""
    return (unique_invoices(t, since=since, until=until)
            .groupBy("subscription_id")
            .agg(F.sum("total").alias("billed"), F.count("id").alias("invoices")))


def subscription_tiers(t: Tables) -> DataFrame:
    """Subscriptions whose tier exists, with the tier's creator:
    subscription_id, user_id, tier_id, creator_id, status, start_date,
    end_date, renewal_date, agreed_price, active."""
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id")
    return (t.subscriptions
            .select(F.col("id").alias("subscription_id"), "user_id", "tier_id", "status",
                    "start_date", "end_date", "renewal_date", "agreed_price")
            .join(tiers, "tier_id")
            .withColumn("active", is_active_status("status")))


def invoice_creators(t: Tables, since: _dt.datetime | None = None,
                     until: _dt.datetime | None = None,
                     extra: list[str] | None = None) -> DataFrame:
    """Unique invoices tied through subscription and tier to a creator:
    id, subscription_id, user_id, tier_id, creator_id, issued_at, total
    (+ ``extra`` invoice columns).  Unresolvable invoices are left out."""
    cols = ["issued_at", "total", *(extra or [])]
    # Resolve subscription -> creator on the dimension side first, so the
    # invoice rows take part in one join (on subscription_id) instead of two.
    subs = (t.subscriptions.select(F.col("id").alias("subscription_id"), "user_id", "tier_id")
            .join(t.tiers.select(F.col("id").alias("tier_id"), "creator_id"), "tier_id"))
    return unique_invoices(t, cols, since, until).join(subs, "subscription_id")


def current_reactions(t: Tables) -> DataFrame:
    """The platform's one reaction per (user, post): the latest by
    reacted_at, ties to the larger reaction type.  raw_rows counts the feed
    rows of the pair.  A max over a struct is an ordinary partial aggregate,
    so no window sort is needed and a hot post is combined map-side."""
    latest = F.max(F.struct("reacted_at", "reaction_type_id"))
    return (t.reactions
            .groupBy("user_id", "post_id")
            .agg(latest.alias("m"), F.count(F.lit(1)).alias("raw_rows"))
            .select("user_id", "post_id",
                    F.col("m.reaction_type_id").alias("reaction_type_id"),
                    F.col("m.reacted_at").alias("reacted_at"), "raw_rows"))


def post_comment_counts(t: Tables) -> DataFrame:
    """post_id, comments (distinct comment ids)."""
    return (t.comments.select("post_id", "id")
            .groupBy("post_id").agg(F.countDistinct("id").alias("comments")))


def post_reaction_counts(t: Tables) -> DataFrame:
    """post_id, reactions (distinct reacting users = distinct (user, post)
    pairs)."""
    return (t.reactions.select("post_id", "user_id")
            .groupBy("post_id").agg(F.countDistinct("user_id").alias("reactions")))


def user_activity_counts(t: Tables) -> DataFrame:
    """user_id, comments (distinct ids written), reactions (distinct posts
    reacted to) for every user with any activity."""
    c = (t.comments.select("user_id", "id").groupBy("user_id")
         .agg(F.countDistinct("id").alias("comments")))
    r = (t.reactions.select("user_id", "post_id").groupBy("user_id")
         .agg(F.countDistinct("post_id").alias("reactions")))
    return (c.join(r, "user_id", "full")
            .select("user_id", F.coalesce("comments", F.lit(0)).alias("comments"),
                    F.coalesce("reactions", F.lit(0)).alias("reactions")))


def creator_active_audience(t: Tables) -> DataFrame:
    """Distinct (creator_id, user_id) pairs with an active subscription to
    one of the creator's tiers."""
    return (subscription_tiers(t).filter("active")
            .select("creator_id", "user_id").distinct())
