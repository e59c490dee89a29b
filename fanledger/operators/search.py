"""A word index over what every visitor may see of published posts, and searches on it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF, canonical_content_type, lit_ts
from fanledger.plans.tagging import canonical_tag_map
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables

# A letter or decimal digit, then letters, decimal digits and combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def _words(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def index_rows(t: Tables, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """word, post_id, occurrences and in_title for every word of a post's title, its own summary or
    image description, and its tags.  Everything meets by post, so each table is shuffled once."""
    posts = t.posts.where(F.col("published_at") <= lit_ts(as_of)).select(
        F.col("id").alias("post_id"), "title", canonical_content_type().alias("kind"))
    summaries = t.texts.groupBy("post_id").agg(F.max("free_summary").alias("free_summary"))
    images = t.images.groupBy("post_id").agg(F.max("alt_text").alias("alt_text"))
    tags = (t.post_tags.join(canonical_tag_map(t), "tag_id").groupBy("post_id")
            .agg(F.concat_ws("\n", F.collect_set("name_key")).alias("tags")))
    rest = F.concat_ws("\n", F.when(F.col("kind") == "TEXTO", F.col("free_summary")),
                       F.when(F.col("kind") == "IMAGEN", F.col("alt_text")), "tags")
    found = (posts.join(summaries, "post_id", "left").join(images, "post_id", "left").join(tags, "post_id", "left")
             .select("post_id", F.explode(F.array(*[
                 F.struct(_words(text).alias("words"), F.lit(title).alias("in_title"))
                 for text, title in ((F.col("title"), True), (rest, False))])).alias("field"))
             .select("post_id", "field.in_title", F.explode("field.words").alias("word")))
    return (found.groupBy("post_id", F.lower("word").alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.max("in_title").alias("in_title"))
            .select("word", "post_id", "occurrences", "in_title"))


def build_search_index(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                       out: str | None = None) -> DataFrame:
    """Write the index of posts published by ``as_of`` to ``<out>/index`` and the number of posts per
    word to ``<out>/words``.

    Both are sorted by word, so a search skips all files and row groups without its words; the posts
    of a very common word spread over several files."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "build_search_index")
    rows = index_rows(t, as_of)
    # The order is found by sampling, which would otherwise read and split all texts a second time.
    write_replace(rows, f"{out}/_unsorted")
    write_replace(read_back(spark, f"{out}/_unsorted", rows.schema).repartitionByRange("word", "post_id")
                  .sortWithinPartitions("word", "post_id"), f"{out}/index")
    index = read_back(spark, f"{out}/index", rows.schema)
    write_replace(index.groupBy("word").agg(F.count(F.lit(1)).alias("posts")).orderBy("word"), f"{out}/words")
    return index


def search_posts(spark: SparkSession, index: str, text: str) -> DataFrame:
    """post_id, occurrences and words_in_title of the posts that have all words of ``text``, from the
    index written under the folder ``index``.  A search without words finds nothing."""
    asked = [r.word for r in spark.range(1).select(F.explode(_words(F.lit(text))).alias("word"))
             .select(F.lower("word").alias("word")).distinct().collect()]
    rows = read_back(spark, f"{index}/index").where(F.col("word").isin(asked))
    return (rows.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"), F.sum("occurrences").alias("occurrences"),
                                        F.count_if("in_title").alias("words_in_title"))
            .where(F.col("n") == len(asked)).drop("n"))
