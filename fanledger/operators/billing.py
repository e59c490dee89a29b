"""Billing, subscription-lifecycle and account-identity jobs.

Invoice facts are de-duplicated once per id and reduced per key before any
join; interval questions (retention, daily running counts) are answered from
per-subscription boundaries and +1/-1 deltas, so no job multiplies a fact
table by a calendar.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import (
    AS_OF, FEE_RATE, is_active_status, lit_date, month_label, status_is, with_tax,
)
from fanledger.plans.marts import invoice_creators, subscription_tiers
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables


def monthly_revenue_by_creator(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per creator and calendar month of issue: billed amount, invoices and
    distinct paying users, any status."""
    t = Tables.of(spark, source)
    return (invoice_creators(t).withColumn("month", month_label("issued_at"))
            .groupBy("creator_id", "month")
            .agg(F.sum("total").cast("decimal(20,2)").alias("billed"),
                 # Invoices are already unique per id.
                 F.count("id").alias("invoices"),
                 F.countDistinct("user_id").alias("paying_users")))


def subscription_cohort_retention(spark: SparkSession, source: str | Tables,
                                  horizon: int = 12) -> DataFrame:
    """Share of each monthly start cohort still running after m = 0..horizon
    calendar months (end_date on or after start_date plus m months).

    Each subscription is reduced to the last month it is retained at, so the
    fan-out to (cohort, m) happens on the small per-cohort histogram."""
    t = Tables.of(spark, source)
    s = t.subscriptions.select("start_date", "end_date")
    c = (F.year("end_date") - F.year("start_date")) * 12 + F.month("end_date") - F.month("start_date")
    last = F.when(F.add_months("start_date", c) > F.col("end_date"), c - 1).otherwise(c)
    hist = (s.select(month_label("start_date").alias("cohort"),
                     F.least(last, F.lit(horizon)).alias("m_star"))
            .groupBy("cohort", "m_star").agg(F.count(F.lit(1)).alias("n")))
    grid = hist.withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    out = (grid.groupBy("cohort", "months_after")
           .agg(F.sum("n").alias("cohort_size"),
                F.sum(F.when(F.col("m_star") >= F.col("months_after"), F.col("n")).otherwise(0))
                .alias("retained")))
    return out.select("cohort", F.col("months_after").cast("int"),
                      F.col("cohort_size").cast("bigint"), F.col("retained").cast("bigint"),
                      (F.col("retained") / F.col("cohort_size")).alias("retention"))


def churn_rate_by_tier_rank(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Subscriptions by tier rank with active, cancelled and expired counts
    and the cancellation rate."""
    t = Tables.of(spark, source)
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "tier_rank")
    return (t.subscriptions.select("tier_id", "status").join(tiers, "tier_id")
            .groupBy("tier_rank")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(status_is("status", "Activa")).alias("active"),
                 F.count_if(status_is("status", "Cancelada")).alias("cancelled"),
                 F.count_if(status_is("status", "Vencida")).alias("expired"))
            .withColumn("churn_rate", F.col("cancelled") / F.col("subscriptions")))


def daily_active_subscriptions(spark: SparkSession, source: str | Tables,
                               start: _dt.date | str = _dt.date(2026, 1, 1),
                               end: _dt.date | str = _dt.date(2026, 6, 30)) -> DataFrame:
    """Subscriptions running on each day of [start, end] per creator
    (start_date <= day < end_date, any status) and distinct users among them.

    Intervals are clipped to the range and turned into +1/-1 deltas per
    (creator, day); a user's overlapping subscriptions to one creator are
    first merged into islands so the same deltas count distinct users.  A
    running sum per creator over its change days, then a fill between change
    days, yields the rows; nothing is expanded per subscription."""
    t = Tables.of(spark, source)
    lo = lit_date(start)
    hi_excl = F.date_add(lit_date(end), 1)
    subs = (subscription_tiers(t)
            .select("creator_id", "user_id",
                    F.greatest("start_date", lo).alias("s"),
                    F.least("end_date", hi_excl).alias("e"))
            .filter(F.col("s") < F.col("e")))
    # Merge each user's overlapping intervals with one creator (islands).
    w = Window.partitionBy("creator_id", "user_id").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (subs.withColumn("new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
               .withColumn("island", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("creator_id", "user_id", "island")
               .agg(F.min("s").alias("s"), F.max("e").alias("e")))
    deltas = (subs.select("creator_id", F.col("s").alias("day"), F.lit(1).alias("dr"), F.lit(0).alias("du"))
              .unionByName(subs.select("creator_id", F.col("e").alias("day"), F.lit(-1).alias("dr"), F.lit(0).alias("du")))
              .unionByName(islands.select("creator_id", F.col("s").alias("day"), F.lit(0).alias("dr"), F.lit(1).alias("du")))
              .unionByName(islands.select("creator_id", F.col("e").alias("day"), F.lit(0).alias("dr"), F.lit(-1).alias("du")))
              .groupBy("creator_id", "day").agg(F.sum("dr").alias("dr"), F.sum("du").alias("du")))
    cw = Window.partitionBy("creator_id").orderBy("day")
    levels = (deltas
              .withColumn("running", F.sum("dr").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("running_users", F.sum("du").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_day", F.lead("day").over(cw))
              .filter(F.col("running") > 0))
    days = F.sequence(F.col("day"), F.date_sub(F.coalesce("next_day", hi_excl), 1))
    return (levels.select("creator_id", F.explode(days).alias("day"),
                          F.col("running").cast("bigint"), F.col("running_users").cast("bigint"))
            .filter((F.col("day") >= lo) & (F.col("day") < hi_excl)))


def duplicate_active_subscriptions(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Users with two or more active subscriptions to one creator, against
    the one-active-subscription-per-creator rule, with the ids ascending."""
    t = Tables.of(spark, source)
    return (subscription_tiers(t).filter("active")
            .groupBy("user_id", "creator_id")
            .agg(F.count(F.lit(1)).alias("active_subscriptions"),
                 F.array_sort(F.collect_list("subscription_id")).alias("subscription_ids"))
            .filter(F.col("active_subscriptions") >= 2))


def subscriber_lifetime_value(spark: SparkSession, source: str | Tables) -> DataFrame:
    """All-time amount each user paid each creator, with the invoice count
    and first and last billing times."""
    t = Tables.of(spark, source)
    return (invoice_creators(t).groupBy("user_id", "creator_id")
            .agg(F.sum("total").cast("decimal(20,2)").alias("lifetime_billed"),
                 F.count("id").alias("invoices"),
                 F.min("issued_at").alias("first_invoice_at"),
                 F.max("issued_at").alias("last_invoice_at")))


def payout_ledger(t: Tables, fee_rate: Decimal | str = FEE_RATE) -> DataFrame:
    """Per creator (with a creators row) and calendar month: billing, the
    platform fee and the creator's net, exact (fee + net = billed)."""
    rate = Decimal(str(fee_rate))
    creators = t.creators.select(F.col("user_id").alias("creator_id"))
    b = F.col("billed")
    fee = (b * F.lit(rate).cast("decimal(5,4)")).cast("decimal(23,4)")
    return (invoice_creators(t).join(creators, "creator_id", "left_semi")
            .withColumn("month", month_label("issued_at"))
            .groupBy("creator_id", "month").agg(F.sum("total").cast("decimal(20,2)").alias("billed"))
            .select("creator_id", "month", "billed",
                    fee.alias("fee"),
                    (b - fee).cast("decimal(23,4)").alias("net")))


def payout_ledger_monthly(spark: SparkSession, source: str | Tables,
                          fee_rate: Decimal | str = FEE_RATE, out: str | None = None) -> DataFrame:
    """Write the payout ledger partitioned by month (a rerun replaces only
    the months it contains) and return it read back from the store."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "payout_ledger_monthly")
    ledger = payout_ledger(t, fee_rate)
    write_replace(ledger.hint("rebalance", "month"), out, partition_by=["month"], only_touched_partitions=True)
    return read_back(spark, out).select("creator_id", F.col("month").cast("string"),
                                        "billed", "fee", "net")


def price_drift_by_tier(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per tier with active subscriptions: how many pay a frozen price
    different from the current one, and the monthly gap (price minus agreed
    price over those; negative when subscribers pay more)."""
    t = Tables.of(spark, source)
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "price")
    drift = F.col("agreed_price") != F.col("price")
    return (t.subscriptions.filter(is_active_status("status")).select("tier_id", "agreed_price")
            .join(tiers, "tier_id")
            .groupBy("tier_id", "price")
            .agg(F.count(F.lit(1)).alias("active_subs"),
                 F.count_if(drift).alias("drifted"),
                 F.coalesce(F.sum(F.when(drift, F.col("price") - F.col("agreed_price"))),
                            F.lit(Decimal(0))).cast("decimal(21,2)").alias("monthly_gap")))


def revenue_rollup_by_category(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Billing by category and month with category subtotals (month null)
    and a grand total (both null).

    Invoices are first reduced to one row per (category, month); the rollup
    then runs on that small table instead of expanding every invoice."""
    t = Tables.of(spark, source)
    cats = F.broadcast(t.categories.select(F.col("id").alias("category_id"),
                                           F.col("name").alias("category")))
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "category_id")
    base = (invoice_creators(t).join(creators, "creator_id")
            .join(cats.select("category_id"), "category_id")
            .withColumn("month", month_label("issued_at"))
            .groupBy("category_id", "month")
            .agg(F.sum("total").alias("billed"), F.count(F.lit(1)).alias("invoices")))
    rolled = base.rollup("category_id", "month").agg(
        F.sum("billed").cast("decimal(20,2)").alias("billed"),
        F.sum("invoices").cast("bigint").alias("invoices"))
    return (rolled.join(cats, "category_id", "left")
            .select("category_id", "category", "month", "billed", "invoices"))


def users_by_email_identity(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Email addresses shared by two or more accounts once case and
    surrounding white space are ignored, with the account ids ascending."""
    t = Tables.of(spark, source)
    key = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    return (t.users.select(key.alias("email_key"), "id")
            .filter(F.col("id").isNotNull() & F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.countDistinct("id").alias("accounts"),
                 F.array_sort(F.collect_set("id")).alias("user_ids"))
            .filter(F.col("accounts") >= 2))


def subscription_flow_monthly(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per creator and month with a start or an end: subscriptions started,
    and those whose end date falls in the month with status cancelled or
    expired; net_change = started - cancelled - expired."""
    t = Tables.of(spark, source)
    s = subscription_tiers(t)
    starts = s.select("creator_id", month_label("start_date").alias("month"),
                      F.lit(1).alias("started"), F.lit(0).alias("cancelled"), F.lit(0).alias("expired"))
    ends = s.select("creator_id", month_label("end_date").alias("month"), F.lit(0).alias("started"),
                    status_is("status", "Cancelada").cast("int").alias("cancelled"),
                    status_is("status", "Vencida").cast("int").alias("expired"))
    return (starts.unionByName(ends).groupBy("creator_id", "month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["started", "cancelled", "expired"]])
            .withColumn("net_change", F.col("started") - F.col("cancelled") - F.col("expired")))


def renewal_due_subscriptions(spark: SparkSession, source: str | Tables,
                              as_of: _dt.datetime | _dt.date = _dt.date(2026, 7, 15),
                              days: int = 30) -> DataFrame:
    """Per creator: active subscriptions whose renewal date falls in the
    next ``days`` days from ``as_of`` (inclusive start, exclusive end), and
    the amount the next invoice run will bill for them, tax included."""
    t = Tables.of(spark, source)
    lo = lit_date(as_of)
    hi = F.date_add(lo, days)
    return (subscription_tiers(t).filter("active")
            .filter((F.col("renewal_date") >= lo) & (F.col("renewal_date") < hi))
            .groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("due_subscriptions"),
                 F.sum(with_tax("agreed_price")[1]).cast("decimal(20,2)").alias("due_amount")))


def creator_tier_revenue_mix(spark: SparkSession, source: str | Tables) -> DataFrame:
    """All-time billing per creator and tier rank, with the rank's share of
    the creator's billing, to show which tiers carry a creator's income."""
    t = Tables.of(spark, source)
    ranks = t.tiers.select(F.col("id").alias("tier_id"), "tier_rank")
    per_rank = (invoice_creators(t).join(ranks, "tier_id")
                .groupBy("creator_id", "tier_rank")
                .agg(F.sum("total").alias("billed"), F.count(F.lit(1)).alias("invoices")))
    # At most a handful of ranks per creator in this window.
    total = F.sum("billed").over(Window.partitionBy("creator_id"))
    return per_rank.select("creator_id", "tier_rank", F.col("billed").cast("decimal(20,2)").alias("billed"),
                           "invoices", F.try_divide(F.col("billed"), total).cast("double").alias("share"))


def billing_delays(spark: SparkSession, source: str | Tables, late_days: int = 7) -> DataFrame:
    """Per creator: invoices issued more than ``late_days`` days after they were
    due.  Counts invoices, late ones and the mean delay in days over the late ones.

    An invoice is due on the date its transaction code starts with.  Codes in
    an older form have none; there the k-th invoice of a subscription (by issue
    time) is taken as due k-1 calendar months after its start date.

    The numbering window holds one subscription's invoices, which the
    monthly billing bounds by the subscription's age in months."""
    t = Tables.of(spark, source)
    inv = invoice_creators(t, extra=["transaction_code"])
    starts = t.subscriptions.select(F.col("id").alias("subscription_id"), "start_date")
    coded = F.try_to_timestamp(F.regexp_extract("transaction_code", r"^(\d{8})-", 1), F.lit("yyyyMMdd")).cast("date")
    w = Window.partitionBy("subscription_id").orderBy("issued_at", "id")
    due = F.coalesce(coded, F.add_months("start_date", F.row_number().over(w) - 1))
    delays = (inv.join(starts, "subscription_id")
              .withColumn("delay_days", F.datediff(F.to_date("issued_at"), due)))
    return (delays.groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("delay_days") > late_days).alias("late_invoices"),
                 F.avg(F.when(F.col("delay_days") > late_days, F.col("delay_days"))).alias("mean_delay_days")))


def invoice_reconciliation(spark: SparkSession, source: str | Tables,
                           as_of: _dt.datetime | _dt.date = _dt.date(2026, 7, 15)) -> DataFrame:
    """Per creator and calendar month: invoices the running subscriptions
    should have produced against invoices issued, to find missed or doubled
    billing.

    A subscription is billed on its start date and every calendar month
    after it while the billing date is before its end date and not after
    ``as_of``.  Each subscription becomes a +1 at its first billing month and
    a -1 after its last; a running sum per creator over the months where
    something changes gives the expected count, so no subscription is
    expanded month by month."""
    t = Tables.of(spark, source)
    day = lit_date(as_of)
    s = subscription_tiers(t).select("creator_id", "start_date", "end_date")

    def last_k(bound: F.Column, strict: bool) -> F.Column:
        c = (F.year(bound) - F.year("start_date")) * 12 + F.month(bound) - F.month("start_date")
        over = F.add_months("start_date", c) >= bound if strict else F.add_months("start_date", c) > bound
        return F.when(over, c - 1).otherwise(c)

    first = F.year("start_date") * 12 + F.month("start_date") - 1
    spans = (s.select("creator_id", first.alias("m0"),
                      F.least(last_k(F.col("end_date"), True), last_k(day, False)).alias("k"))
             .filter(F.col("k") >= 0))
    deltas = (spans.select("creator_id", F.col("m0").alias("m"), F.lit(1).alias("d"))
              .unionByName(spans.select("creator_id", (F.col("m0") + F.col("k") + 1).alias("m"), F.lit(-1).alias("d")))
              .groupBy("creator_id", "m").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("creator_id").orderBy("m")
    # One row per month where a creator's expected count changes.
    levels = (deltas.withColumn("expected", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_m", F.lead("m").over(w))
              .filter(F.col("expected") > 0))
    expected = levels.select("creator_id", F.explode(F.sequence("m", F.col("next_m") - 1)).alias("m"), "expected")
    issued = (invoice_creators(t)
              .select("creator_id", (F.year("issued_at") * 12 + F.month("issued_at") - 1).alias("m"))
              .groupBy("creator_id", "m").agg(F.count(F.lit(1)).alias("issued")))
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return (expected.join(issued, ["creator_id", "m"], "full")
            .select("creator_id", label.alias("month"),
                    F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
                    F.coalesce("issued", F.lit(0)).cast("bigint").alias("issued"))
            .withColumn("gap", F.col("issued") - F.col("expected")))


def creator_churn_drivers(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Cancellations per creator and month of end, split by tier rank and by
    how long the subscription had lasted ('under 1 month' up to 30 days,
    '1-3 months' up to 90, '3-6 months' up to 180, 'over 6 months'), to see
    who leaves and when."""
    t = Tables.of(spark, source)
    ranks = t.tiers.select(F.col("id").alias("tier_id"), "tier_rank")
    days = F.datediff("end_date", "start_date")
    band = (F.when(days <= 30, F.lit("under 1 month")).when(days <= 90, F.lit("1-3 months"))
            .when(days <= 180, F.lit("3-6 months")).otherwise(F.lit("over 6 months")))
    return (subscription_tiers(t).filter(status_is("status", "Cancelada"))
            .join(ranks, "tier_id")
            .groupBy("creator_id", month_label("end_date").alias("month"), "tier_rank", band.alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("cancelled")))


def creator_payout_forecast(spark: SparkSession, source: str | Tables,
                            as_of: _dt.datetime | _dt.date = _dt.date(2026, 7, 15),
                            fee_rate: Decimal | str = FEE_RATE) -> DataFrame:
    """Next calendar month's expected payout per creator.  Every active
    subscription that has started by then is billed once, as invoices are
    issued whatever its end date, which renewals move on.  Each bill is the
    agreed price plus 16% tax; the fee and net split the total exactly."""
    t = Tables.of(spark, source)
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    month_index = (day.year * 12 + day.month - 1) + 1
    label = f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
    rate = Decimal(str(fee_rate))
    start_month = F.year("start_date") * 12 + F.month("start_date") - 1
    _, total = with_tax("agreed_price")
    billed = (subscription_tiers(t).filter("active")
              .filter(start_month <= month_index)
              .groupBy("creator_id")
              .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum(total).alias("billed")))
    b = F.col("billed").cast("decimal(20,2)")
    fee = (b * F.lit(rate).cast("decimal(5,4)")).cast("decimal(23,4)")
    return billed.select(
        "creator_id", F.lit(label).alias("month"), "subscriptions", b.alias("billed"),
        fee.alias("fee"),
        (b - fee).cast("decimal(23,4)").alias("net"))


def tier_upgrade_paths(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Upgrades: a user's subscription to a creator followed, as the next
    one started (ties by id), by a subscription to a higher-ranked tier of
    the same creator; with the calendar months between the two starts.

    The window holds one user's subscriptions to one creator."""
    t = Tables.of(spark, source)
    ranks = t.tiers.select(F.col("id").alias("tier_id"), "tier_rank")
    w = Window.partitionBy("user_id", "creator_id").orderBy("start_date", "subscription_id")
    steps = (subscription_tiers(t).join(ranks, "tier_id")
             .select("user_id", "creator_id", "subscription_id", "tier_id", "tier_rank", "start_date")
             .withColumn("from_tier_id", F.lag("tier_id").over(w))
             .withColumn("from_rank", F.lag("tier_rank").over(w))
             .withColumn("from_start", F.lag("start_date").over(w)))
    months = ((F.year("start_date") - F.year("from_start")) * 12
              + F.month("start_date") - F.month("from_start"))
    return (steps.filter(F.col("tier_rank") > F.col("from_rank"))
            .select("user_id", "creator_id", "from_tier_id", F.col("tier_id").alias("to_tier_id"),
                    "from_rank", F.col("tier_rank").alias("to_rank"),
                    months.cast("int").alias("months_between")))


def creator_cohort_revenue(spark: SparkSession, source: str | Tables) -> DataFrame:
    """All-time billing per creator by subscriber cohort, the cohort being
    the calendar month of the subscriber's first subscription start with
    that creator; with the cohort's subscribers and how many of them ever
    paid, to see which cohorts keep paying."""
    t = Tables.of(spark, source)
    first = (subscription_tiers(t).groupBy("user_id", "creator_id")
             .agg(month_label(F.min("start_date")).alias("cohort")))
    paid = (invoice_creators(t).groupBy("user_id", "creator_id")
            .agg(F.sum("total").alias("billed"), F.count(F.lit(1)).alias("invoices")))
    return (first.join(paid, ["user_id", "creator_id"], "left")
            .groupBy("creator_id", "cohort")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.count("billed").alias("paying_subscribers"),
                 F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(20,2)").alias("billed"),
                 F.coalesce(F.sum("invoices"), F.lit(0)).cast("bigint").alias("invoices")))


def creator_refund_exposure(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per creator: invoices issued after their subscription had ended
    (issue day later than the end date) and their totals, to size possible
    refunds.  Creators without such invoices are absent."""
    t = Tables.of(spark, source)
    ends = t.subscriptions.select(F.col("id").alias("subscription_id"), "end_date")
    return (invoice_creators(t).join(ends, "subscription_id")
            .filter(F.to_date("issued_at") > F.col("end_date"))
            .groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("total").cast("decimal(20,2)").alias("exposure")))


def payments_at_risk(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per creator: active subscriptions, those whose subscriber has no card valid at the next monthly
    billing (a month after ``as_of``), those with no card at all, and what the former owe with tax."""
    t = Tables.of(spark, source)
    cards = t.payment_methods.groupBy("user_id").agg(F.max("expires_on").alias("valid_until"), F.lit(True).alias("has_card"))
    active = subscription_tiers(t).where("active").select("user_id", "creator_id", with_tax("agreed_price")[1].alias("due"))
    at_risk = F.col("valid_until").isNull() | (F.col("valid_until") < F.add_months(lit_date(as_of), 1))
    return (active.join(cards, "user_id", "left").groupBy("creator_id")
            .agg(F.count(F.lit(1)).alias("active_subscriptions"), F.count_if(at_risk).alias("at_risk"),
                 F.count_if(F.col("has_card").isNull()).alias("without_card"),
                 F.coalesce(F.sum(F.when(at_risk, F.col("due"))), F.lit(0)).cast("decimal(20,2)").alias("amount_at_risk")))
