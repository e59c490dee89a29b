"""Age and pricing gates, applied to whole batches.

Each gate splits its input into accepted rows and rejected rows with a
reason, writes both to its store in one pass (partitioned by outcome), and
returns the per-row decisions read back from the store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, lit_date
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables


def apply_mode(decided: DataFrame, mode: str = "quarantine") -> DataFrame:
    """In ``quarantine`` mode each row stands alone.  In ``reject_batch``
    mode one rejected row rejects the whole batch, as a statement-level
    check would: the other rows get reason 'batch_rejected'."""
    if mode == "quarantine":
        return decided
    if mode != "reject_batch":
        raise ValueError(f"unknown mode {mode!r}")
    if decided.filter(~F.col("accepted")).limit(1).count() == 0:
        return decided
    return (decided.withColumn("reason", F.coalesce(F.col("reason"), F.lit("batch_rejected")))
            .withColumn("accepted", F.lit(False)))


def _write_outcomes(spark: SparkSession, decided: DataFrame, out: str) -> DataFrame:
    """Write decided rows under ``out/outcome=accepted|rejected`` and return
    them read back."""
    staged = decided.withColumn(
        "outcome", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
    write_replace(staged, out, partition_by=["outcome"])
    return read_back(spark, out)


def adult_content_decisions(t: Tables, subscriptions: DataFrame, min_age: int = 18) -> DataFrame:
    """Subscriptions with accepted/reason under the adult-content gate.

    Unknown tier, creator or user rejects ('unknown_reference'); a user
    younger than ``min_age`` at the start date subscribing to an adult
    creator is rejected ('underage').  Age is counted in calendar years from
    the birth date, so 29 February births come of age on 28 February."""
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id")
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "is_nsfw",
                                 F.lit(True).alias("has_creator"))
    users = t.users.select(F.col("id").alias("user_id"), "birth_date",
                           F.lit(True).alias("has_user"))
    joined = (subscriptions.join(tiers, "tier_id", "left")
              .join(creators, "creator_id", "left")
              .join(users, "user_id", "left"))
    unknown = (F.col("creator_id").isNull() | F.col("has_creator").isNull()
               | F.col("has_user").isNull())
    underage = (F.coalesce(F.col("is_nsfw"), F.lit(False))
                & (F.add_months("birth_date", 12 * min_age) > F.col("start_date")))
    reason = (F.when(unknown, F.lit("unknown_reference"))
              .when(F.coalesce(underage, F.lit(False)), F.lit("underage")))
    return (joined.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("creator_id", "is_nsfw", "has_creator", "birth_date", "has_user"))


def guard_adult_content(spark: SparkSession, source: str | Tables, min_age: int = 18,
                        out: str | None = None, subscriptions: DataFrame | None = None,
                        mode: str = "quarantine") -> DataFrame:
    """Apply the adult-content age gate to subscriptions (the stored ones, or
    a batch of new ones) at their start date; write accepted and rejected
    rows; return (subscription_id, accepted, reason)."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "guard_adult_content")
    batch = t.subscriptions if subscriptions is None else subscriptions
    decided = apply_mode(adult_content_decisions(t, batch, min_age), mode)
    stored = _write_outcomes(spark, decided, out)
    return stored.select(F.col("id").alias("subscription_id"), "accepted", "reason")


def signup_age_decisions(users: DataFrame, as_of: _dt.datetime | _dt.date = AS_OF,
                         min_age: int = 13) -> DataFrame:
    """Users with accepted/reason under the minimum signup age.

    The signup day is the date of registered_at, or ``as_of`` when unset.  A
    birth date after the signup day minus ``min_age`` calendar years rejects
    ('under_13'); exactly ``min_age`` passes."""
    day = F.coalesce(F.to_date("registered_at"), lit_date(as_of))
    young = F.col("birth_date") > F.add_months(day, -12 * min_age)
    reason = F.when(F.coalesce(young, F.lit(False)), F.lit(f"under_{min_age}"))
    return users.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def guard_signup_age(spark: SparkSession, source: str | Tables, min_age: int = 13,
                     as_of: _dt.datetime | _dt.date = AS_OF, out: str | None = None,
                     users: DataFrame | None = None, mode: str = "quarantine") -> DataFrame:
    """Apply the minimum signup age to users (the stored ones, or a batch of
    new ones) at registration; write accepted and rejected rows; return
    (user_id, accepted, reason)."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "guard_signup_age")
    batch = t.users if users is None else users
    stored = _write_outcomes(spark, apply_mode(signup_age_decisions(batch, as_of, min_age), mode), out)
    return stored.select(F.col("id").alias("user_id"), "accepted", "reason")


def price_change_decisions(tiers: DataFrame, changes: DataFrame, max_pct: float = 50) -> DataFrame:
    """Price change requests (request_id, tier_id, new_price) with the old
    price, the rise in percent rounded to two places, and accepted/reason.

    A rise above ``max_pct`` is rejected ('rise_above_limit'); an old price
    of 0 is exempt and cuts always pass; an unknown tier is rejected
    ('unknown_tier')."""
    old = tiers.select(F.col("id").alias("tier_id"), F.col("price").alias("old_price"))
    pct = F.round(F.try_divide((F.col("new_price") - F.col("old_price")) * F.lit(100),
                               F.col("old_price")), 2)
    reason = (F.when(F.col("old_price").isNull(), F.lit("unknown_tier"))
              .when((F.col("old_price") != 0) & (F.col("pct_change") > max_pct),
                    F.lit("rise_above_limit")))
    return (changes.join(old, "tier_id", "left")
            .withColumn("pct_change", pct.cast("decimal(12,2)"))
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def guard_price_changes(spark: SparkSession, source: str | Tables, changes: DataFrame,
                        max_pct: float = 50, out: str | None = None,
                        mode: str = "quarantine") -> DataFrame:
    """Gate a batch of tier price changes and apply the accepted ones.

    Writes the decisions (accepted and rejected, with reasons) and a new
    tiers snapshot where accepted changes replace the price.  When one tier
    has several accepted changes, the one with the highest request_id is
    applied.  Returns the decisions."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "guard_price_changes")
    decided = apply_mode(price_change_decisions(t.tiers, changes, max_pct), mode)
    stored = _write_outcomes(spark, decided, f"{out}/decisions")
    latest = (stored.filter("accepted").groupBy("tier_id")
              .agg(F.max_by("new_price", "request_id").alias("new_price")))
    tiers = (t.tiers.join(latest, t.tiers["id"] == latest["tier_id"], "left")
             .withColumn("price", F.coalesce("new_price", "price").cast("decimal(10,2)"))
             .select(*t.tiers.columns))
    write_replace(tiers, f"{out}/tiers")
    return stored.select("request_id", "tier_id", "old_price", "new_price", "pct_change",
                         "accepted", "reason")
