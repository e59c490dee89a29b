"""Accounts that belong together, to spot people who evade account rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import email_is_valid
from fanledger.plans.components import connected_components, join_group_values
from fanledger.sources.tables import Tables


def shared_details(t: Tables) -> DataFrame:
    """user_id and detail: the valid email address and the cards of every existing user, in the
    spelling in which they are compared (case and surrounding spaces don't count)."""
    emails = (t.users.select(F.col("id").alias("user_id"), F.trim("email").alias("email"))
              .where(email_is_valid("email") & F.col("email").isNotNull())
              .select("user_id", F.struct(F.lower("email").alias("text"), F.lit(None).cast("date").alias("expires_on"))
                      .alias("detail")))
    # A line feed keeps the parts of a card apart; concat is null when a part is.
    card = F.concat("last4", F.lit("\n"), F.lower(F.trim("brand")), F.lit("\n"), F.lower(F.trim("holder")))
    cards = (t.payment_methods.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
             .select("user_id", F.struct(card.alias("text"), "expires_on").alias("detail"))
             .where("detail.text is not null and detail.expires_on is not null"))
    return emails.unionByName(cards).where("user_id is not null").distinct()


def linked_accounts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Groups of two or more users who share an email address or a payment card, directly or
    through other accounts: each user with the group's smallest user id and its size.

    A detail links all of its users to the first of them, so one address used by very many
    accounts adds one link per account, not one per pair."""
    details = shared_details(Tables.of(spark, source))
    groups = (details.groupBy("detail").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1"))
    links = join_group_values(details, groups, "detail").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("accounts")).withColumn("n", F.col("accounts"))
    return join_group_values(found, sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "accounts")
