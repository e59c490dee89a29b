"""Cancellation risk of active subscriptions.

Ended subscriptions are the training set, labelled 1 when cancelled and 0
when they simply expired; active subscriptions are scored.  Features are
per-subscription aggregates of billing and the subscriber's engagement,
computed with joins and grouped aggregates, and the model is Spark ML's
logistic regression, trained by distributed gradient aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, canonical_status, lit_date
from fanledger.plans.marts import billed_per_subscription, user_activity_counts
from fanledger.session import storage_root
from fanledger.sources.tables import Tables

FEATURES = ["tier_rank", "agreed_price", "price_gap", "invoices", "billed_per_invoice",
            "tenure_days", "renewed", "user_comments", "user_reactions", "age_years",
            "creator_nsfw", "user_subscriptions"]


def churn_features(t: Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """subscription_id, user_id, creator_id, status, label and the feature
    columns for every subscription whose tier exists."""
    day = lit_date(as_of)
    tiers = t.tiers.select(F.col("id").alias("tier_id"), "creator_id", "tier_rank", "price")
    creators = t.creators.select(F.col("user_id").alias("creator_id"), "is_nsfw")
    users = t.users.select(F.col("id").alias("user_id"), "birth_date")
    per_user = (t.subscriptions.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_subscriptions")))
    subs = (t.subscriptions.select(F.col("id").alias("subscription_id"), "user_id", "tier_id", "start_date",
                                   "end_date", "renewal_date", "agreed_price",
                                   canonical_status("status").alias("status"))
            .join(tiers, "tier_id")
            .join(creators, "creator_id", "left")
            .join(users, "user_id", "left")
            .join(per_user, "user_id", "left")
            .join(billed_per_subscription(t), "subscription_id", "left")
            .join(user_activity_counts(t), "user_id", "left"))
    return subs.select(
        "subscription_id", "user_id", "creator_id", "status",
        F.when(F.col("status") == "Cancelada", 1.0).when(F.col("status") == "Vencida", 0.0).alias("label"),
        F.col("tier_rank").cast("double").alias("tier_rank"),
        F.coalesce(F.col("agreed_price").cast("double"), F.lit(0.0)).alias("agreed_price"),
        F.coalesce((F.col("price") - F.col("agreed_price")).cast("double"), F.lit(0.0)).alias("price_gap"),
        F.coalesce("invoices", F.lit(0)).cast("double").alias("invoices"),
        F.coalesce(F.try_divide(F.col("billed"), F.col("invoices")), F.lit(0)).cast("double").alias("billed_per_invoice"),
        F.datediff(F.least("end_date", day), "start_date").cast("double").alias("tenure_days"),
        F.col("renewal_date").isNotNull().cast("double").alias("renewed"),
        F.coalesce("comments", F.lit(0)).cast("double").alias("user_comments"),
        F.coalesce("reactions", F.lit(0)).cast("double").alias("user_reactions"),
        F.coalesce(F.datediff(F.col("start_date"), F.col("birth_date")) / 365.25, F.lit(30.0)).alias("age_years"),
        F.coalesce(F.col("is_nsfw").cast("double"), F.lit(0.0)).alias("creator_nsfw"),
        F.coalesce("user_subscriptions", F.lit(1)).cast("double").alias("user_subscriptions"))


def churn_pipeline() -> Pipeline:
    """Assemble, standardise, then fit a regularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ])


def churn_risk_model(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Risk of cancellation (probability from 0 to 1) for every active
    subscription, from a model trained on the ended ones."""
    t = Tables.of(spark, source)
    storage_root(spark)
    # The feature joins run once: training passes and scoring read the
    # checkpointed copy in the shared checkpoint folder.
    feats = churn_features(t, as_of).checkpoint()
    train = feats.filter(F.col("label").isNotNull())
    model = churn_pipeline().fit(train)
    active = feats.filter(F.col("status") == "Activa")
    return (model.transform(active)
            .select("subscription_id", "user_id", "creator_id",
                    F.element_at(vector_to_array(F.col("probability")), 2).alias("risk")))
