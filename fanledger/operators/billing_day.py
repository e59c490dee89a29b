"""The platform's billing day: new subscriptions, requested invoices, and each creator's month.

Accepted rows join the stored tables (:class:`fanledger.sources.store.BatchStore`): later batches
see them, ids continue over all batches, and running a finished batch again adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, FEE_RATE, lit_date, lit_ts, with_tax
from fanledger.plans.ids import assign_ids
from fanledger.sources.store import BatchStore, store_folder
from fanledger.sources.tables import Tables


def _last_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _is_active(status: str = "status") -> F.Column:
    return F.lower(F.rtrim(status)) == "activa"


def invoice_rows(subscriptions: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Invoices issued at ``as_of`` for rows with id, subscription_id, user_id, tier_id, creator_id and
    agreed_price: 16% tax, and a code of the day and the four ids."""
    tax, total = with_tax("agreed_price")
    code = F.concat_ws("-", F.lit(as_of.strftime("%Y%m%d")), *[
        F.col(c).cast("string") for c in ("user_id", "subscription_id", "tier_id", "creator_id")])
    return subscriptions.select("id", "subscription_id", code.alias("transaction_code"), lit_ts(as_of).alias("issued_at"),
                                F.col("agreed_price").alias("subtotal"), tax.alias("tax"), total.alias("total"))


def create_subscriptions(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                         out: str | None = None, batch: str | None = None) -> DataFrame:
    """Serve the requests to subscribe (those without a subscription_id) by ascending request_id.

    The first failing check is the reason: 'unknown_tier' (no tier or no creator), 'already_subscribed'
    (an active subscription to any tier of the creator, one accepted earlier in the batch included),
    'card_not_owned', 'unknown_user', 'underage' (under 18 at an adult creator).  An accepted request
    creates an active subscription for a month at the tier's price, and its first invoice."""
    t = Tables.of(spark, source)
    store = BatchStore(spark, out or store_folder(spark, source, "create_subscriptions"), batch or f"{as_of:%Y%m%d}")
    if store.finished():
        return store.outcomes()
    known, invoices = store.extended(t.subscriptions, "subscriptions"), store.extended(t.invoices, "invoices")
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "is_nsfw").dropDuplicates(["creator_id"])
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id", "price").join(creators, "creator_id")
    held = (known.where(_is_active()).join(tiers, "tier_id").select("user_id", "creator_id").distinct()
            .withColumn("held", F.lit(True)))
    cards = (t.payment_methods.select(F.col("id").alias("payment_method_id"), "user_id").distinct()
             .withColumn("card", F.lit(True)))
    users = t.users.select(F.col("id").alias("user_id"), "birth_date").withColumn("user", F.lit(True))
    asked = (t.requests.where("subscription_id is null").join(tiers, "tier_id", "left")
             .join(held, ["user_id", "creator_id"], "left").join(cards, ["payment_method_id", "user_id"], "left")
             .join(users, "user_id", "left"))
    later = (F.when(F.col("card").isNull(), "card_not_owned").when(F.col("user").isNull(), "unknown_user")
             .when(F.col("is_nsfw") & (F.col("birth_date") > F.add_months(lit_date(as_of), -216)), "underage"))
    # The first request of a user that nothing speaks against makes the user a subscriber of the creator.
    first = F.min(F.when(F.col("later").isNull(), F.col("request_id"))).over(Window.partitionBy("user_id", "creator_id"))
    reason = (F.when(F.col("creator_id").isNull(), "unknown_tier")
              .when(F.col("held") | (F.col("request_id") > F.col("first")), "already_subscribed").otherwise(F.col("later")))
    decided = store.write(asked.withColumn("later", later).withColumn("first", first).select(
        "request_id", "user_id", "tier_id", "payment_method_id", "creator_id", F.col("price").alias("agreed_price"),
        reason.alias("reason")), "_decided")
    new = assign_ids(decided.where("reason is null"), "request_id", _last_id(known), id_col="subscription_id")
    new = store.write(new, "_assigned")
    end = F.add_months(lit_date(as_of), 1)
    store.write(new.select(F.col("subscription_id").alias("id"), "user_id", "tier_id", lit_date(as_of).alias("start_date"),
                           end.alias("renewal_date"), end.alias("end_date"), F.lit("Activa").alias("status"), "agreed_price"),
                "subscriptions")
    shift = _last_id(invoices) - _last_id(known)
    store.write(invoice_rows(new.withColumn("id", F.col("subscription_id") + shift), as_of), "invoices")
    store.write(decided.where("reason is not null").select("request_id", "user_id", "tier_id", "payment_method_id", "reason"),
                "rejected")
    accepted = F.col("reason").isNull()
    return store.write(
        decided.join(new.select("request_id", "subscription_id"), "request_id", "left").select(
            "request_id", accepted.alias("accepted"), "reason", "subscription_id",
            F.when(accepted, F.col("creator_id")).alias("creator_id"),
            F.when(accepted, F.col("agreed_price")).alias("agreed_price"),
            F.when(accepted, with_tax("agreed_price")[1]).alias("invoice_total")), "outcomes")


def bill_requested_subscriptions(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                                 out: str | None = None, batch: str | None = None) -> DataFrame:
    """Issue one invoice for every request that names a subscription, whatever its status.

    Requests for a missing subscription, or one whose tier is missing, are rejected as
    'unknown_subscription'.  Two requests for one subscription give two invoices."""
    t = Tables.of(spark, source)
    store = BatchStore(spark, out or store_folder(spark, source, "bill_requested_subscriptions"), batch or f"{as_of:%Y%m%d}")
    if store.finished():
        return store.outcomes()
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id")
    known = (store.extended(t.subscriptions, "subscriptions")
             .select(F.col("id").alias("subscription_id"), "user_id", "tier_id", "agreed_price").join(tiers, "tier_id"))
    decided = store.write(t.requests.where("subscription_id is not null").select("request_id", "subscription_id")
                          .join(known, "subscription_id", "left"), "_decided")
    new = assign_ids(decided.where("tier_id is not null"), "request_id", _last_id(store.extended(t.invoices, "invoices")))
    new = store.write(new, "_assigned")
    issued = store.write(invoice_rows(new, as_of), "invoices")
    reason = F.when(F.col("id").isNull(), "unknown_subscription")
    outcomes = (decided.select("request_id", "subscription_id").join(new.select("request_id", "id"), "request_id", "left")
                .join(issued.drop("subscription_id", "issued_at"), "id", "left")
                .select("request_id", "subscription_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                        F.col("id").alias("invoice_id"), "subtotal", "tax", "total", "transaction_code"))
    store.write(outcomes.where("not accepted").select("request_id", "subscription_id", "reason"), "rejected")
    return store.write(outcomes, "outcomes")


def renew_subscriptions(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                        out: str | None = None) -> DataFrame:
    """Renew the active subscriptions whose period ends by ``as_of``, or let them expire.

    One renews if its tier exists and its user has a card that is still valid: it runs for a month from
    ``as_of`` and gets one invoice, however long it was overdue.  Each day stores all subscriptions as
    they are afterwards, and the next day starts from those, with any that only the source has.  Days
    run in order; running a finished day again changes nothing."""
    t = Tables.of(spark, source)
    store = BatchStore(spark, out or store_folder(spark, source, "renew_subscriptions"), f"{as_of:%Y%m%d}-renewals")
    if store.finished():
        return store.outcomes()
    known, before = store.extended(t.subscriptions, "subscriptions"), store.latest("all_subscriptions")
    if before and before > store.batch:
        raise ValueError(f"renewals of a later day are stored already: {before}")
    if before:
        stored = BatchStore(spark, store.path, before).read("all_subscriptions", known.schema)
        known = stored.unionByName(known.join(stored.select("id"), "id", "left_anti"))
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id", F.lit(True).alias("tier"))
    cards = t.payment_methods.where(F.col("expires_on") >= lit_date(as_of)).select("user_id", F.lit(True).alias("card")).distinct()
    due = known.where(_is_active() & (F.col("end_date") <= lit_date(as_of))).withColumnRenamed("id", "subscription_id")
    decided = store.write(due.join(tiers, "tier_id", "left").join(cards, "user_id", "left").select(
        *due.columns, "creator_id", (F.col("tier") & F.col("card")).isNotNull().alias("renews")), "_decided")
    new = assign_ids(decided.where("renews"), "subscription_id", _last_id(store.extended(t.invoices, "invoices")))
    store.write(invoice_rows(new, as_of), "invoices")
    end = F.add_months(lit_date(as_of), 1)
    after = decided.select(
        "subscription_id", F.when(F.col("renews"), "Activa").otherwise("Vencida").alias("status"),
        *[F.when(F.col("renews"), end).otherwise(F.col(c)).alias(c) for c in ("renewal_date", "end_date")],
        F.when(F.col("renews"), with_tax("agreed_price")[1]).alias("invoice_total"))
    changed = after.select(F.col("subscription_id").alias("id"), F.struct("status", "renewal_date", "end_date").alias("now"))
    store.write(known.join(changed, "id", "left").select(*[
        F.when(F.col("now").isNotNull(), F.col("now")[c]).otherwise(F.col(c)).alias(c)
        if c in ("status", "renewal_date", "end_date") else F.col(c) for c in known.columns]), "all_subscriptions")
    return store.write(after, "outcomes")


def close_billing_day(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                      out: str | None = None) -> DataFrame:
    """Serve the day's requests of both kinds, add the new rows to the stored tables, and report every
    creator's month to date from source and stored rows together.

    Invoices are requested before subscriptions are created, so they know only earlier ones."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "close_billing_day")
    day = f"{as_of:%Y%m%d}"
    billed = bill_requested_subscriptions(spark, t, as_of, out, f"{day}-requested")
    created = create_subscriptions(spark, t, as_of, out, f"{day}-new").where("accepted")
    store = BatchStore(spark, out, day)
    owner = store.extended(t.subscriptions, "subscriptions").join(
        t.tiers.select(F.col("id").alias("tier_id"), "creator_id"), "tier_id").select(
        F.col("id").alias("subscription_id"), "creator_id", _is_active().alias("active"))
    month = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    next_month = (month + _dt.timedelta(days=32)).replace(day=1)
    recent = (store.extended(t.invoices, "invoices")
              .where((F.col("issued_at") >= lit_ts(month)) & (F.col("issued_at") < lit_ts(next_month)))
              .dropDuplicates(["id"]).groupBy("subscription_id").agg(F.sum("total").alias("billed")))
    issued = (billed.where("accepted").select("subscription_id").unionByName(created.select("subscription_id"))
              .groupBy("subscription_id").agg(F.count("*").alias("issued")))
    per_creator = (owner.join(recent, "subscription_id", "left").join(issued, "subscription_id", "left")
                   .groupBy("creator_id").agg(
                       F.sum("issued").alias("new_invoices"), F.count_if("active").alias("active_subscriptions"),
                       F.sum(F.when(F.col("active"), F.col("billed"))).alias("billed")))
    new = created.groupBy("creator_id").agg(F.count("*").alias("new_subscriptions"))
    total = F.coalesce("billed", F.lit(0)).cast("decimal(20,2)")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("new_subscriptions", "new_invoices", "active_subscriptions")]
    fee = (total * F.lit(FEE_RATE)).cast("decimal(23,4)")
    return (t.creators.select(F.col("user_id").alias("creator_id")).join(per_creator, "creator_id", "left")
            .join(new, "creator_id", "left")
            .select("creator_id", *counts, total.alias("billed"), fee.alias("fee"), (total - fee).cast("decimal(23,4)").alias("net")))
