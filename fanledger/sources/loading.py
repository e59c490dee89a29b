"""Load rules: which rows a typed load quarantines, and the defaults and
canonical spellings it applies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import (
    AS_OF, canonical_content_type, canonical_resolution, canonical_status, email_is_valid, lit_ts,
)
from fanledger.sources.schemas import CONTENT_LENGTHS, CONTENT_PARENTS, ENUMS, NON_NEGATIVE, SCHEMAS
from fanledger.sources.tables import Tables, read_table

# Columns that may be null on load (registered_at defaults to the load time).
LOAD_NULLABLE = {"subscriptions": {"renewal_date"}, "comments": {"parent_id"},
                 "users": {"registered_at"}, "images": {"alt_text"}}
_CANONICAL = {"status": canonical_status, "content_type": canonical_content_type,
              "resolution": canonical_resolution}


def load_rule(table: str) -> F.Column:
    """Name of the first load rule a row breaks, or null."""
    checks = []
    for field in SCHEMAS[table].fields:
        if field.name not in LOAD_NULLABLE.get(table, set()):
            checks.append((F.col(field.name).isNull(), f"not_null:{field.name}"))
    for col in ENUMS.get(table, {}):
        checks.append((_CANONICAL[col](col).isNull(), f"enum:{col}"))
    for col in NON_NEGATIVE.get(table, []):
        checks.append((F.col(col) < 0, f"negative:{col}"))
    if table == "users":
        checks.append((~email_is_valid("email"), "email_pattern"))
    rule = None
    for cond, name in checks:
        c = F.coalesce(cond, F.lit(False))
        rule = F.when(c, F.lit(name)) if rule is None else rule.when(c, F.lit(name))
    return rule.otherwise(F.lit(None).cast("string"))


def typed_rows(df: DataFrame, table: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Rows with canonical enums and the load-time default applied, plus
    ``quarantine_rule``."""
    out = df.withColumn("quarantine_rule", load_rule(table))
    for col in ENUMS.get(table, {}):
        out = out.withColumn(col, F.coalesce(_CANONICAL[col](col), F.col(col)))
    if table == "users":
        out = out.withColumn("registered_at", F.coalesce("registered_at", lit_ts(as_of)))
    return out


def load_table(spark: SparkSession, folder: str, name: str,
               as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One table read with its declared schema and the load defaults applied
    (canonical enums; a missing registration time set to ``as_of``), plus
    the name of the first load rule each row breaks, null for clean rows."""
    return typed_rows(read_table(spark, folder, name), name, as_of)


def content_rows(t: Tables, table: str) -> DataFrame:
    """Rows of payment methods, texts or images with ``quarantine_rule``: the first rule a row breaks
    (a required column is null, a text is too long, or its user or post is missing), else null."""
    column, parent = CONTENT_PARENTS[table]
    parents = t[parent].select(F.col("id").alias(column), F.lit(True).alias("_known")).where(f"{column} is not null").distinct()
    rule = load_rule(table)
    for name, most in CONTENT_LENGTHS[table].items():
        rule = F.coalesce(rule, F.when(F.length(name) > most, F.lit(f"length:{name}")))
    rule = F.coalesce(rule, F.when(F.col("_known").isNull(), F.lit(f"missing:{parent}")))
    return t[table].join(parents, column, "left").select(*t[table].columns, rule.alias("quarantine_rule"))
