"""Streaming reads of the feeds and the jobs maintained from them.

Feeds are read with Spark's file source in file order.  Sinks are written
from ``foreachBatch`` into folders named by micro-batch or by partition, so
a micro-batch replayed after a restart from the checkpoint rewrites the same
rows instead of adding them twice.  Each job runs to the end of the
available input (``availableNow``) and returns its result table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.sources.schemas import SCHEMAS
from fanledger.sources.store import exists, read_back, store_folder
from fanledger.sources.tables import Tables


def read_feed(spark: SparkSession, folder: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet file(s) as a stream, with its declared schema.

    The file source wants a folder or a glob; a one-character class turns the
    table's file name into a glob that matches only that file."""
    pattern = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _folder(source: str | Tables) -> str:
    if isinstance(source, Tables):
        if source.folder is None:
            raise ValueError("streaming jobs read a folder of feed files")
        return source.folder
    return source


# --- hourly reaction counts -------------------------------------------------

_HOURLY_ROWS = "post_id bigint, user_id bigint, reaction_type_id bigint, reacted_at timestamp_ntz, " \
               "window_start timestamp_ntz, window_month string, batch_id bigint"


def _hourly_batch(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds two writes and a lookup: keep it for the call.
        rows = (batch.dropDuplicates()
                .withColumn("window_start", F.window("reacted_at", "1 hour").start.cast("timestamp_ntz"))
                .withColumn("window_month", F.date_format("window_start", "yyyy-MM"))
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .persist())
        # Replaying this batch overwrites exactly its own (month, batch) folders.
        (rows.hint("rebalance", "window_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_month", "batch_id").parquet(f"{out}/rows"))
        # The months a batch touches: at most one row per calendar month.
        months = [r[0] for r in rows.select("window_month").distinct().collect()]
        rows.unpersist()
        if not months:
            return
        # Windows touched by this batch are recounted from every batch's rows.
        staged = (spark.read.schema(_HOURLY_ROWS).parquet(f"{out}/rows")
                  .filter(F.col("window_month").isin(months)))
        counts = (staged.dropDuplicates(["post_id", "user_id", "reaction_type_id", "reacted_at"])
                  .groupBy("post_id", "window_start", "window_month")
                  .agg(F.count(F.lit(1)).alias("reactions"), F.countDistinct("user_id").alias("users")))
        (counts.hint("rebalance", "window_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_month").parquet(f"{out}/counts"))
    return handle


def stream_reaction_counts_hourly(spark: SparkSession, source: str | Tables,
                                  out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly reaction counts per post from the reaction feed read as a
    stream: rows (exact repeats once) and distinct users per one-hour window.

    Nothing is dropped for lateness: each micro-batch stages its distinct
    rows by (window month, batch) and recounts only the months it touched, so
    late rows correct their window and the result equals the batch
    computation over the whole feed."""
    folder = _folder(source)
    out = out or store_folder(spark, source, "stream_reaction_counts_hourly")
    feed = read_feed(spark, folder, "reactions", max_files_per_trigger)
    _run(feed.writeStream.foreachBatch(_hourly_batch(spark, out)), f"{out}/_checkpoint")
    if not exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], "post_id bigint, window_start timestamp_ntz, reactions bigint, users bigint")
    return read_back(spark, f"{out}/counts").select("post_id", "window_start", "reactions", "users")


# --- reaction state upsert --------------------------------------------------

_STATE = "user_id bigint, post_id bigint, reaction_type_id bigint, reacted_at timestamp_ntz"


def _append_updates(out: str, columns: list):
    """foreachBatch sink appending a batch's changed rows to an update log,
    one folder per batch; a replayed batch overwrites its own folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*columns).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))
    return handle


def stream_reaction_state_upsert(spark: SparkSession, source: str | Tables,
                                 out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the one-reaction-per-user-and-post table current from the
    reaction stream, the latest reacted_at winning (ties to the larger type),
    so older late rows never overwrite newer ones.

    Spark's state store keeps each pair's current reaction across
    micro-batches (checkpointed with the query); each micro-batch appends
    only the pairs it changed to an update log, and the table is the latest
    row per pair over the log.  A micro-batch's write costs its changes, not
    the whole table."""
    folder = _folder(source)
    out = out or store_folder(spark, source, "stream_reaction_state_upsert")
    latest = (read_feed(spark, folder, "reactions", max_files_per_trigger)
              .groupBy("user_id", "post_id")
              .agg(F.max(F.struct("reacted_at", "reaction_type_id")).alias("m")))
    columns = ["user_id", "post_id", F.col("m.reaction_type_id").alias("reaction_type_id"),
               F.col("m.reacted_at").alias("reacted_at")]
    _run(latest.writeStream.outputMode("update").foreachBatch(_append_updates(f"{out}/updates", columns)),
         f"{out}/_checkpoint")
    if not exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], _STATE)
    return (spark.read.schema(_STATE + ", batch_id bigint").parquet(f"{out}/updates")
            .groupBy("user_id", "post_id")
            .agg(F.max(F.struct("reacted_at", "reaction_type_id")).alias("m"))
            .select("user_id", "post_id", F.col("m.reaction_type_id").alias("reaction_type_id"),
                    F.col("m.reacted_at").alias("reacted_at")))


# --- per-post engagement totals ---------------------------------------------

def _latest_counts(spark: SparkSession, path: str, value: str) -> DataFrame:
    schema = f"post_id bigint, {value} bigint, batch_id bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], f"post_id bigint, {value} bigint")
    # Running counts only grow, so the latest count of a post is its largest.
    return spark.read.schema(schema).parquet(path).groupBy("post_id").agg(F.max(value).alias(value))


def stream_post_engagement_totals(spark: SparkSession, source: str | Tables,
                                  out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct comments and distinct reacting users per post from
    both feeds read as streams.

    Repeated deliveries are dropped by streaming de-duplication on the
    comment id and on (user, post); the per-post counts are stateful
    aggregates, and each micro-batch appends the posts whose counts changed
    to an update log (a replayed batch overwrites its own folder), so a
    restart from the checkpoint does not count anything twice."""
    folder = _folder(source)
    out = out or store_folder(spark, source, "stream_post_engagement_totals")
    comments = (read_feed(spark, folder, "comments", max_files_per_trigger).select("id", "post_id")
                .dropDuplicates(["id"]).groupBy("post_id").count())
    reactions = (read_feed(spark, folder, "reactions", max_files_per_trigger).select("user_id", "post_id")
                 .dropDuplicates(["user_id", "post_id"]).groupBy("post_id").count())
    _run(comments.writeStream.outputMode("update").foreachBatch(
        _append_updates(f"{out}/comments", ["post_id", F.col("count").alias("comments")])),
        f"{out}/_checkpoint_comments")
    _run(reactions.writeStream.outputMode("update").foreachBatch(
        _append_updates(f"{out}/reactions", ["post_id", F.col("count").alias("reactions")])),
        f"{out}/_checkpoint_reactions")
    c = _latest_counts(spark, f"{out}/comments", "comments")
    r = _latest_counts(spark, f"{out}/reactions", "reactions")
    return (c.join(r, "post_id", "full")
            .select("post_id", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
                    F.coalesce("reactions", F.lit(0)).cast("bigint").alias("reactions")))


# --- watermarked ten-minute comment counts ----------------------------------

def stream_comments_watermarked(spark: SparkSession, source: str | Tables,
                                window_minutes: int = 10, watermark_seconds: int = 86400,
                                out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-post comment counts in ten-minute windows from the comment
    stream, discarding comments that arrive too late.

    Spark's watermark trails the newest created_at by ``watermark_seconds``.
    Comments within the delay are always counted, once per id; older ones are
    dropped once the watermark has passed them, and so is the state of their
    windows.  Each micro-batch appends the windows it changed."""
    folder = _folder(source)
    out = out or store_folder(spark, source, "stream_comments_watermarked")
    counts = (read_feed(spark, folder, "comments", max_files_per_trigger)
              .select("id", "post_id", F.col("created_at").cast("timestamp").alias("at"))
              .withWatermark("at", f"{int(watermark_seconds)} seconds").dropDuplicatesWithinWatermark(["id"])
              .groupBy("post_id", F.window("at", f"{int(window_minutes)} minutes").alias("w")).count())
    columns = ["post_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
               F.col("w.end").cast("timestamp_ntz").alias("window_end"), F.col("count").alias("comments")]
    _run(counts.writeStream.outputMode("update").foreachBatch(_append_updates(f"{out}/updates", columns)),
         f"{out}/_checkpoint")
    schema = "post_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, comments bigint"
    if not exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], schema)
    # A window's count only grows, so its latest count is its largest.
    return (spark.read.schema(schema + ", batch_id bigint").parquet(f"{out}/updates")
            .groupBy("post_id", "window_start", "window_end").agg(F.max("comments").alias("comments")))


# --- quick replies ------------------------------------------------------------

def stream_quick_replies(spark: SparkSession, source: str | Tables, within_hours: int = 24,
                         late_by: str | None = None, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies written within a day of the comment they answer, found while
    comments stream in, to show where conversations are alive.

    Two readings of the feed meet in a stream-to-stream join on the parent and
    the time between the two comments, so a reply may arrive before its parent.
    By default nothing is dropped for lateness and Spark keeps all comments as
    state.  With ``late_by`` (for example "10 days") comments may arrive that
    much late, and older ones leave the state."""
    folder = _folder(source)
    out = out or store_folder(spark, source, "stream_quick_replies")

    def comments(at: str) -> DataFrame:
        feed = (read_feed(spark, folder, "comments", max_files_per_trigger)
                .select("id", "parent_id", "post_id", F.col("created_at").cast("timestamp").alias(at)))
        return feed.withWatermark(at, late_by) if late_by else feed

    replies = comments("replied").where("parent_id is not null and parent_id != id").withColumnRenamed("id", "reply_id")
    parents = comments("answered").select(F.col("id").alias("parent_key"), "answered")
    found = replies.join(parents, (F.col("parent_id") == F.col("parent_key")) & (F.col("replied") >= F.col("answered"))
                         & (F.col("replied") <= F.col("answered") + F.expr(f"INTERVAL {int(within_hours)} HOURS")))
    rows = found.select("reply_id", "parent_id", "post_id", F.col("answered").cast("timestamp_ntz").alias("parent_at"),
                        F.col("replied").cast("timestamp_ntz").alias("replied_at"))
    _run(rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/replies"), f"{out}/_checkpoint")
    # Copies of a comment join as often as they are delivered.
    return spark.read.schema(rows.schema).parquet(f"{out}/replies").dropDuplicates(["reply_id"])
