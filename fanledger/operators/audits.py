"""Integrity audits and data-set checks.

Parquet enforces no keys or constraints, so the declared rules are checked
after the fact: each table is scanned once with one conditional count per
rule, and reference checks are anti-joins against the parent's keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import email_is_valid, text_key
from fanledger.sources.schemas import (
    ENUMS, FOREIGN_KEYS, MAX_LENGTHS, NON_NEGATIVE, NULLABLE, PRIMARY_KEYS, REACTION_TYPE_IDS,
    SCHEMAS, TABLE_NAMES,
)
from fanledger.sources.tables import Tables

# Tables whose row rules are audited.
ROW_RULE_TABLES = ["users", "categories", "creators", "tiers", "subscriptions", "invoices",
                   "posts", "videos", "comments", "tags"]

# Minimum volumes expected of a usable data set; other tables need none.
VOLUME_MINIMUMS = {"users": 250, "creators": 20, "posts": 800, "subscriptions": 500,
                   "reactions": 1500, "comments": 1000, "tags": 50}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_rule_checks(table: str) -> list[tuple[str, str, object]]:
    """(column, rule, violation condition) for every row rule of a table."""
    checks: list[tuple[str, str, object]] = []
    for field in SCHEMAS[table].fields:
        if field.name not in NULLABLE.get(table, set()):
            checks.append((field.name, "not_null", F.col(field.name).isNull()))
    for col, n in MAX_LENGTHS.get(table, {}).items():
        checks.append((col, "max_length", F.length(col) > n))
    if table == "users":
        checks.append(("email", "check", ~email_is_valid("email")))
    for col in NON_NEGATIVE.get(table, []):
        checks.append((col, "check", F.col(col) < 0))
    for col, values in ENUMS.get(table, {}).items():
        checks.append((col, "check", ~text_key(col).isin([v.lower() for v in values])))
    return checks


def audit_row_rules(spark: SparkSession, source: str | Tables,
                    tables: list[str] | None = None) -> DataFrame:
    """Violations of every declared row rule: required columns, declared
    lengths, the email pattern, non-negative amounts and enumerations.  A
    null passes a check.  One scan per table (all audited tables, or the
    given ones); zero counts included."""
    t = Tables.of(spark, source)
    frames = []
    for table in tables or ROW_RULE_TABLES:
        checks = row_rule_checks(table)
        counts = t[table].agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                                for i, (_, _, cond) in enumerate(checks)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"c{i}").alias("violations"))
            for i, (col, rule, _) in enumerate(checks)]))
        frames.append(counts.select(F.lit(table).alias("table_name"), rows.alias("r"))
                      .select("table_name", "r.column_name", "r.rule", "r.violations"))
    return _union(frames)


def _unique_keys():
    """Keys whose values must be unique: (table, key name, key columns)."""
    keys = [("users", "id", [F.col("id")]),
            ("users", "nickname", [text_key("nickname")])]
    for table in ["categories", "creators", "tiers", "subscriptions", "invoices", "posts",
                  "videos", "comments", "reactions", "tags", "post_tags"]:
        cols = PRIMARY_KEYS[table]
        keys.append((table, ",".join(cols), [F.col(c) for c in cols]))
    return keys


def audit_unique_keys(spark: SparkSession, source: str | Tables,
                      tables: list[str] | None = None) -> DataFrame:
    """Repeated values of every primary key and of the nickname (compared
    ignoring case and trailing spaces), for all tables or the given ones.
    repeated_values = key values in more than one row; extra_rows = rows
    minus distinct key values."""
    t = Tables.of(spark, source)
    frames = []
    for table, key_name, exprs in _unique_keys():
        if tables and table not in tables:
            continue
        per_key = (t[table].select(*[e.alias(f"k{i}") for i, e in enumerate(exprs)])
                   .groupBy(*[f"k{i}" for i in range(len(exprs))]).count())
        frames.append(per_key.agg(
            F.count_if(F.col("count") > 1).alias("repeated_values"),
            (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).alias("extra_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    F.col("repeated_values").cast("bigint"), F.col("extra_rows").cast("bigint")))
    return _union(frames)


def audit_foreign_keys(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Child rows (repeats included) whose non-null reference has no parent,
    over every declared relation, including the comment self-reference and
    the fixed reaction-type catalogue."""
    t = Tables.of(spark, source)
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        values = t[child].select(F.col(col).alias("k")).filter(F.col("k").isNotNull())
        if parent == "reaction_types":
            orphans = values.filter(~F.col("k").isin(REACTION_TYPE_IDS))
        else:
            keys = t[parent].select(F.col(pcol).alias("k")).filter(F.col("k").isNotNull()).distinct()
            orphans = values.join(keys, "k", "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphans"))
                      .select(F.lit(f"{child}.{col}->{parent}.{pcol}").alias("relation"),
                              F.col("orphans").cast("bigint")))
    return _union(frames)


def audit_table_volumes(spark: SparkSession, source: str | Tables,
                        minimums: dict[str, int] | None = None) -> DataFrame:
    """Row counts of every table (repeats included) against minimum volumes."""
    t = Tables.of(spark, source)
    mins = {**VOLUME_MINIMUMS, **(minimums or {})}
    frames = [t[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count",
                      F.lit(mins.get(name, 0)).cast("bigint").alias("minimum"))
              for name in TABLE_NAMES]
    return _union(frames).withColumn("ok", F.col("row_count") >= F.col("minimum"))


def user_role_split(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Distinct users who are creators and distinct users who are only fans;
    the two add up to the distinct users."""
    t = Tables.of(spark, source)
    creators = t.creators.select(F.col("user_id").alias("id")).distinct().withColumn("is_creator", F.lit(True))
    flagged = (t.users.select("id").filter(F.col("id").isNotNull()).distinct()
               .join(creators, "id", "left"))
    counts = flagged.agg(F.count_if(F.col("is_creator").isNotNull()).alias("creator"),
                         F.count_if(F.col("is_creator").isNull()).alias("fan"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("creator").alias("role"), F.col("creator").cast("bigint").alias("users")),
        F.struct(F.lit("fan").alias("role"), F.col("fan").cast("bigint").alias("users")))).alias("r")
    ).select("r.role", "r.users")


def nsfw_creator_count(spark: SparkSession, source: str | Tables, minimum: int = 5) -> DataFrame:
    """All creators and adult-content creators, against a minimum."""
    t = Tables.of(spark, source)
    return (t.creators.agg(F.count(F.lit(1)).alias("creators"),
                           F.count_if(F.col("is_nsfw") == F.lit(True)).alias("nsfw_creators"))
            .select(F.col("creators").cast("bigint"), F.col("nsfw_creators").cast("bigint"))
            .withColumn("ok", F.col("nsfw_creators") >= minimum))


def tiers_per_creator(spark: SparkSession, source: str | Tables, lo: int = 1, hi: int = 3) -> DataFrame:
    """Tier count of every creator, including creators with none, checked
    against the ``lo``-``hi`` rule.  Count descending."""
    t = Tables.of(spark, source)
    counts = t.tiers.groupBy("creator_id").agg(F.count(F.lit(1)).alias("tiers"))
    return (t.creators.select(F.col("user_id").alias("creator_id"))
            .join(counts, "creator_id", "left")
            .select("creator_id", F.coalesce("tiers", F.lit(0)).cast("bigint").alias("tiers"))
            .withColumn("ok", F.col("tiers").between(lo, hi))
            .orderBy(F.desc("tiers"), "creator_id"))


def content_type_mix(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Posts per content type, grouped ignoring case and trailing spaces;
    unknown values keep their own row."""
    t = Tables.of(spark, source)
    return (t.posts.groupBy(text_key("content_type", upper=True).alias("type_key"))
            .agg(F.count(F.lit(1)).alias("posts")))


def audit_post_subtypes(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Video posts without a video row ('missing_video'), video rows on
    posts of another type ('wrong_type') and video rows on missing posts
    ('orphan_video')."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "content_type",
                           (F.upper(F.trim("content_type")) == "VIDEO").alias("is_video"),
                           F.lit(True).alias("has_post"))
    videos = t.videos.select("post_id").distinct().withColumn("has_video", F.lit(True))
    both = posts.join(videos, "post_id", "full")
    problem = (F.when(F.col("has_post").isNull(), F.lit("orphan_video"))
               .when(F.col("is_video") & F.col("has_video").isNull(), F.lit("missing_video"))
               .when(F.col("has_video") & ~F.coalesce(F.col("is_video"), F.lit(False)), F.lit("wrong_type")))
    return (both.select("post_id", problem.alias("problem"), "content_type")
            .filter(F.col("problem").isNotNull())
            .dropDuplicates(["post_id", "problem"]))
