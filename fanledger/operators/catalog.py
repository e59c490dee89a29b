"""The catalogue of posts with their content and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import canonical_content_type
from fanledger.plans.tagging import canonical_tag_map
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables

CONTENT = {"VIDEO": ("videos", ["duration_s", "resolution"]), "TEXTO": ("texts", ["free_summary"]),
           "IMAGEN": ("images", ["width", "height", "alt_text"])}


def catalog_rows(t: Tables) -> DataFrame:
    """One row per post with its own content, stray content rows and canonical tags.

    Rows of all five tables are laid one under the other and grouped by post, so each table is
    shuffled once and no row is joined to another."""
    details = [c for _, columns in CONTENT.values() for c in columns]
    types = {f.name: f.dataType for table, _ in CONTENT.values() for f in t[table].schema.fields}

    def part(df: DataFrame, name: str, **columns: F.Column) -> DataFrame:
        empty = {"creator_id": "bigint", "kind": "string", "tag_id": "bigint", **{c: types[c] for c in details}}
        return df.select("post_id", F.lit(name).alias("part"),
                         *[columns.get(c, F.lit(None)).cast(dtype).alias(c) for c, dtype in empty.items()])

    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id", canonical_content_type().alias("kind"))
    tags = t.post_tags.join(canonical_tag_map(t), "tag_id").select("post_id", F.col("canonical_id").alias("tag_id"))
    rows = part(posts, "post", creator_id=F.col("creator_id"), kind=F.col("kind")).unionByName(
        part(tags, "tag", tag_id=F.col("tag_id")))
    for kind, (table, columns) in CONTENT.items():
        rows = rows.unionByName(part(t[table], kind, **{c: F.col(c) for c in columns}))

    def only(condition: F.Column, *columns: str) -> F.Column:
        return F.max(F.when(condition, F.struct(*columns)))

    is_content = F.col("part").isin(list(CONTENT))
    found = rows.where("post_id is not null").groupBy("post_id").agg(
        only(F.col("part") == "post", "creator_id", "kind").alias("post"),
        F.count_if(is_content).alias("content_rows"),
        F.array_sort(F.collect_set("tag_id")).alias("tag_ids"),
        *[only(F.col("part") == kind, *columns).alias(kind) for kind, (_, columns) in CONTENT.items()],
        *[F.count_if(F.col("part") == kind).alias(f"{kind}_rows") for kind in CONTENT]).where("post is not null")
    own = {kind: F.col("post.kind").eqNullSafe(F.lit(kind)) for kind in CONTENT}
    own_rows = sum((F.when(own[kind], F.col(f"{kind}_rows")).otherwise(0) for kind in CONTENT), F.lit(0))
    return found.select(
        "post_id", "post.creator_id", "post.kind", (own_rows > 0).alias("has_content"),
        (F.col("content_rows") - own_rows).alias("stray_rows"),
        *[F.when(own[kind], F.col(kind)[c]).alias(c) for kind, (_, columns) in CONTENT.items() for c in columns], "tag_ids")


def build_content_catalog(spark: SparkSession, source: str | Tables, out: str | None = None) -> DataFrame:
    """Write one catalogue of every post with its video, text or image details and its tags, showing
    posts whose content is missing or misplaced."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "build_content_catalog")
    write_replace(catalog_rows(t), out)
    return read_back(spark, out)
