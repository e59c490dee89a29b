"""Batch jobs that accept or reject requests: publishing,
appending rows by natural key.

Each job validates a whole request batch with joins, records the first
failing check per request as its reason, assigns surrogate ids once in the
written batch, and writes parents before children.  Batches are written
under a folder named by the batch, so a rerun replaces the same batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import canonical_content_type
from fanledger.plans.ids import assign_ids
from fanledger.plans.tagging import TAG_NAME_LENGTH, canonical_tag_map
from fanledger.sources.store import BatchStore, read_back, store_folder, write_replace
from fanledger.sources.tables import Tables


def _max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id in a table, 0 when empty (one scalar)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def _first_failure(checks: list[tuple[F.Column, str]]) -> F.Column:
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(True))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


# Required subtype fields per content type.
SUBTYPE_FIELDS = {
    "VIDEO": ["duration_s", "resolution", "stream_url"],
    "TEXTO": ["html", "free_summary"],
    "IMAGEN": ["width", "height", "format", "image_url"],
}


def parse_tag_list(df: DataFrame, csv_col: str = "tags_csv") -> DataFrame:
    """One row per tag named in a comma-separated list: items trimmed,
    empty items skipped, names cut to 30 characters; name_key compares
    them ignoring case."""
    items = df.select("*", F.explode(F.split(F.coalesce(F.col(csv_col), F.lit("")), ",")).alias("_item"))
    trimmed = F.regexp_replace("_item", r"^\s+|\s+$", "")
    return (items.withColumn("tag_name", F.substring(trimmed, 1, TAG_NAME_LENGTH))
            .filter(F.length("tag_name") > 0)
            .withColumn("name_key", F.lower("tag_name"))
            .drop("_item"))


def upsert_tags(t: Tables, posts: DataFrame) -> DataFrame:
    """New catalogue tags for the names in ``posts`` (post_id, tags_csv)
    that no tag has yet, compared ignoring case: id (continuing the tag
    ids, repeatably), name (as first written), name_key."""
    named = parse_tag_list(posts)
    known = canonical_tag_map(t).select("name_key")
    fresh = (named.join(known, "name_key", "left_anti")
             .groupBy("name_key").agg(F.min("tag_name").alias("name"))
             .withColumn("_h", F.xxhash64("name_key")))
    return (assign_ids(fresh, "_h", _max_id(t.tags), then_by=["name_key"])
            .select("id", "name", "name_key"))


def link_tags(t: Tables, posts: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Bridge rows (post_id, tag_id) for the names in ``posts``, resolved to
    the canonical existing tag or to one of ``new_tags``; no pair twice."""
    known = canonical_tag_map(t).select("name_key", F.col("canonical_id").alias("tag_id")).distinct()
    catalogue = known.unionByName(new_tags.select("name_key", F.col("id").alias("tag_id")))
    return parse_tag_list(posts).join(catalogue, "name_key").select("post_id", "tag_id").distinct()


def publish_posts(spark: SparkSession, source: str | Tables, requests: DataFrame,
                  batch_name: str, out: str | None = None) -> DataFrame:
    """Accept publish requests and write posts, their subtype rows, new tags
    and tag links.

    Requests carry the post columns (creator_id, title, published_at,
    is_public, content_type), the subtype fields of all three types and
    tags_csv.  A request is rejected for an unknown content type
    ('bad_content_type'), an unknown creator ('unknown_creator') or a
    missing required field of its type ('missing_subtype_field').  Tag
    names not yet in the catalogue (compared ignoring case) become new tags;
    links are de-duplicated.  Ids continue those of the tables and of every
    earlier batch; running a finished batch again changes nothing."""
    t = Tables.of(spark, source)
    store = BatchStore(spark, out or store_folder(spark, source, "publish_posts"), batch_name)
    if store.finished():
        return store.outcomes()
    creators = t.creators.select(F.col("user_id").alias("creator_id"), F.lit(True).alias("_creator")).distinct()
    req = (requests.withColumn("content_type", canonical_content_type("content_type"))
           .join(creators, "creator_id", "left"))
    missing = None
    for ctype, fields in SUBTYPE_FIELDS.items():
        cond = (F.col("content_type") == ctype) & F.greatest(*[F.col(f).isNull() for f in fields])
        missing = cond if missing is None else missing | cond
    checked = req.withColumn("reason", _first_failure([
        (F.col("content_type").isNull(), "bad_content_type"),
        (F.col("_creator").isNull(), "unknown_creator"),
        (missing, "missing_subtype_field"),
    ]))
    # The checks run once: ids and every write below start from this copy.
    checked = store.write(checked.drop("_creator"), "_decided")
    accepted = assign_ids(checked.filter(F.col("reason").isNull()), "request_id",
                          _max_id(store.extended(t.posts, "posts")), id_col="post_id")
    posts = store.write(accepted.drop("reason"), "_assigned")
    writes = [
        (posts.select(F.col("post_id").alias("id"), "creator_id", "title", "published_at",
                      "is_public", "content_type"), "posts"),
        (posts.filter(F.col("content_type") == "VIDEO")
         .select("post_id", "duration_s", "resolution", "stream_url"), "videos"),
        (posts.filter(F.col("content_type") == "TEXTO")
         .select("post_id", F.col("html").alias("content_html"), "free_summary"), "texts"),
        (posts.filter(F.col("content_type") == "IMAGEN")
         .select("post_id", "width", "height", "format", "alt_text", "image_url"), "images"),
        (checked.filter(F.col("reason").isNotNull()).select("request_id", "reason"), "rejected"),
    ]
    # Independent writes from the same stored batch run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda w: store.write(*w), writes))
    tagged = t.with_table("tags", store.extended(t.tags.select("id", "name"), "tags"))
    named = posts.select("post_id", "tags_csv")
    new_tags = store.write(upsert_tags(tagged, named), "tags")
    store.write(link_tags(tagged, named, new_tags), "post_tags")
    return store.write(checked.select("request_id", "reason")
                       .join(posts.select("request_id", "post_id"), "request_id", "left")
                       .select("request_id", F.col("reason").isNull().alias("accepted"), "reason", "post_id"),
                       "outcomes")


def resolve_natural_key(batch: DataFrame, parent: DataFrame, batch_keys: list[F.Column],
                        parent_keys: list[F.Column], parent_id: str) -> DataFrame:
    """Batch rows with ``parent_id`` resolved from a natural key, or a
    reason: 'unknown_key' (no parent matches) or 'ambiguous_key' (several
    do).  Keys compare after the given normalisations.  A batch that already
    carries a ``reason`` from an earlier resolution keeps it, so resolutions
    chain and the first failure wins."""
    keyed_parent = (parent.select(*[k.alias(f"_k{i}") for i, k in enumerate(parent_keys)],
                                  F.col(parent_id).alias("_pid"))
                    .groupBy(*[f"_k{i}" for i in range(len(parent_keys))])
                    .agg(F.countDistinct("_pid").alias("_matches"), F.min("_pid").alias("_pid")))
    earlier = F.col("reason") if "reason" in batch.columns else F.lit(None).cast("string")
    keyed = batch.withColumn("_earlier", earlier).drop("reason")
    keyed = keyed.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(batch_keys)])
    joined = keyed.join(keyed_parent, [f"_k{i}" for i in range(len(batch_keys))], "left")
    found = (F.when(F.col("_matches").isNull(), F.lit("unknown_key"))
             .when(F.col("_matches") > 1, F.lit("ambiguous_key")))
    return (joined.withColumn(parent_id, F.when(found.isNull(), F.col("_pid")))
            .withColumn("reason", F.coalesce(F.col("_earlier"), found))
            .drop(*[f"_k{i}" for i in range(len(batch_keys))], "_matches", "_pid", "_earlier"))


def append_by_natural_key(spark: SparkSession, batch: DataFrame, parent: DataFrame,
                          batch_keys: list[F.Column], parent_keys: list[F.Column],
                          parent_id: str, out: str, batch_name: str) -> DataFrame:
    """Resolve each batch row's parent id from its natural key and append
    the resolved rows to the store at ``out`` (a rerun of the same batch
    replaces it); unresolvable and ambiguous rows are written as rejects.
    Returns the batch with the resolved id and reason."""
    resolved = resolve_natural_key(batch, parent, batch_keys, parent_keys, parent_id)
    write_replace(resolved, f"{out}/_staged/{batch_name}")
    staged = read_back(spark, f"{out}/_staged/{batch_name}")
    write_replace(staged.filter(F.col("reason").isNull()).drop("reason"), f"{out}/rows/batch={batch_name}")
    write_replace(staged.filter(F.col("reason").isNotNull()), f"{out}/rejected/batch={batch_name}")
    return staged
