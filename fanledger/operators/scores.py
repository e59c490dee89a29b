"""The platform's scalar business functions, applied to whole tables.

Tax, revenue band and creator reputation are column expressions or
set-based aggregates; none calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import (
    AS_OF, TAX_RATE, lit_ts, month_boundaries, revenue_band, with_tax,
)
from fanledger.plans.marts import invoice_creators, subscription_tiers
from fanledger.sources.tables import Tables


def apply_tax(spark: SparkSession, source: str | Tables,
              rate: Decimal | str = TAX_RATE) -> DataFrame:
    """Recompute tax (rounded to cents, halves away from zero) and total for
    every distinct invoice, flagging invoices whose stored tax or total
    disagree."""
    t = Tables.of(spark, source)
    inv = t.invoices.select("id", "subtotal", F.col("tax").alias("stored_tax"),
                            F.col("total").alias("stored_total")).dropDuplicates(["id"])
    tax, total = with_tax("subtotal", rate)
    out = inv.select("id", "subtotal", tax.alias("tax"), total.alias("total"),
                     "stored_tax", "stored_total")
    matches = F.coalesce((F.col("stored_tax") == F.col("tax"))
                         & (F.col("stored_total") == F.col("total")), F.lit(False))
    return out.select("id", "subtotal", "tax", "total", matches.alias("matches"))


def classify_revenue(spark: SparkSession, source: str | Tables) -> DataFrame:
    """All-time billing per creator and its revenue band."""
    t = Tables.of(spark, source)
    billed = invoice_creators(t).groupBy("creator_id").agg(F.sum("total").alias("billed"))
    return (t.creators.select(F.col("user_id").alias("creator_id"))
            .join(billed, "creator_id", "left")
            .select("creator_id",
                    F.coalesce("billed", F.lit(Decimal(0))).cast("decimal(20,2)").alias("billed"))
            .withColumn("band", revenue_band("billed")))


def reputation_scores(t: Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Reputation per creator, as a plan (see :func:`creator_reputation`)."""
    subs = (subscription_tiers(t).filter("active")
            .groupBy("creator_id").agg(F.countDistinct("user_id").alias("subscribers")))
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id", "published_at")
    since = as_of - _dt.timedelta(days=30)
    # A pair's current reaction is its latest row, so the pair is recent
    # exactly when any of its rows is: the time filter reaches the scan.
    recent = (t.reactions.filter(F.col("reacted_at") >= lit_ts(since))
              .select("user_id", "post_id").distinct()
              .join(posts.select("post_id", "creator_id"), "post_id")
              .groupBy("creator_id").agg(F.count(F.lit(1)).alias("recent_reactions")))
    first = posts.groupBy("creator_id").agg(F.min("published_at").alias("first_post"))
    tenure = F.greatest(F.coalesce(month_boundaries(lit_ts(as_of), F.col("first_post")), F.lit(0)),
                        F.lit(0))
    base = (t.creators.select(F.col("user_id").alias("creator_id"))
            .join(subs, "creator_id", "left").join(recent, "creator_id", "left")
            .join(first, "creator_id", "left")
            .select("creator_id",
                    F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"),
                    F.coalesce("recent_reactions", F.lit(0)).cast("bigint").alias("recent_reactions"),
                    tenure.cast("int").alias("tenure_months")))
    raw = (F.col("subscribers").cast("decimal(20,0)") * F.lit(Decimal("0.5"))
           + F.col("recent_reactions").cast("decimal(20,0)") * F.lit(Decimal("0.1"))
           + F.col("tenure_months").cast("decimal(20,0)") * F.lit(Decimal("2")))
    return base.withColumn("reputation", F.least(raw, F.lit(Decimal("100"))).cast("decimal(5,2)"))


def creator_reputation(spark: SparkSession, source: str | Tables,
                       as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Reputation per creator: min(100, 0.5 x distinct active subscribers +
    0.1 x current reactions since ``as_of`` minus 30 days + 2 x month
    boundaries since the first post)."""
    return reputation_scores(Tables.of(spark, source), as_of)
