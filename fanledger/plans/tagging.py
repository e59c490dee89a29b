"""The tag-name rule and the canonical post-tag bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanledger.sources.tables import Tables

# Longest stored tag name, in characters.
TAG_NAME_LENGTH = 30


def tag_name_key(col: str = "name") -> F.Column:
    """Surrounding white space removed, cut to 30 characters, lower-cased."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.lower(F.substring(trimmed, 1, TAG_NAME_LENGTH))


def canonical_tag_map(t: Tables) -> DataFrame:
    """tag_id, name_key, canonical_id (smallest id sharing the name key);
    tags with an empty key are left out."""
    keyed = (t.tags.select(F.col("id").alias("tag_id"), tag_name_key("name").alias("name_key"))
             .filter(F.col("tag_id").isNotNull() & (F.length("name_key") > 0)))
    canon = keyed.groupBy("name_key").agg(F.min("tag_id").alias("canonical_id"))
    return keyed.join(canon, "name_key").select("tag_id", "name_key", "canonical_id")


def canonical_post_tags(t: Tables) -> DataFrame:
    """Distinct (post_id, tag_id) links on canonical tag ids; links to
    missing or empty-named tags and to missing posts are dropped."""
    posts = t.posts.select(F.col("id").alias("post_id"))
    return (t.post_tags.select("post_id", "tag_id")
            .join(canonical_tag_map(t).select("tag_id", "canonical_id"), "tag_id")
            .join(posts.distinct(), "post_id", "left_semi")
            .select("post_id", F.col("canonical_id").alias("tag_id"))
            .distinct())
