"""Comment threads: root and depth of every comment by following parent
links, and per-thread sizes.

Links are followed by pointer jumping: every unresolved comment replaces its
pointer by its pointer's pointer each round, so a chain of length L resolves
in about log2(L) rounds of one join each, whatever the thread's shape.  Each
round's newly stepped rows are checkpointed to the shared checkpoint folder,
so lineage stays short, a lost executor recomputes one round, not all of
them, and rows resolved early are written once rather than every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.session import storage_root
from fanledger.sources.tables import Tables


def thread_links(spark: SparkSession, comments: DataFrame, max_rounds: int = 64) -> DataFrame:
    """comment_id, post_id, user_id, created_at, root_id, depth, broken.

    A chain ending at a missing parent gives root_id null, broken true and
    the depth up to the last existing comment; comments on (or leading into)
    a cycle get null root_id and depth and broken true."""
    storage_root(spark)  # makes sure a checkpoint folder is registered
    base = (comments.select("id", "post_id", "user_id", "parent_id", "created_at")
            .filter(F.col("id").isNotNull()).dropDuplicates(["id"]))
    top = F.col("parent_id").isNull()
    state = base.select(
        F.col("id").alias("comment_id"), "post_id", "user_id", "created_at",
        F.when(top, None).otherwise(F.col("parent_id")).alias("anc"),
        F.when(top, 0).otherwise(1).cast("long").alias("dist"),
        F.when(top, F.col("id")).alias("root_id"),
        F.when(top, 0).cast("int").alias("depth"),
        F.when(top, False).alias("broken"),
        top.alias("done"))
    state = state.checkpoint()
    total = state.count()
    # Resolved rows are kept as they are found and never rewritten; only the
    # pending rows move on to the next round.
    resolved = [state.filter("done")]
    pending = state.filter(~F.col("done"))
    for _ in range(max_rounds):
        left, shortest = pending.agg(F.count(F.lit(1)), F.min("dist")).first()
        if left == 0 or shortest > total:
            break  # all resolved, or every pending chain has looped (cycles)
        known = reduce(DataFrame.unionByName, [*resolved, pending])
        look = known.select(F.col("comment_id").alias("anc"), F.col("done").alias("a_done"),
                            F.col("root_id").alias("a_root"), F.col("depth").alias("a_depth"),
                            F.col("broken").alias("a_broken"), F.col("anc").alias("a_anc"),
                            F.col("dist").alias("a_dist"), F.lit(True).alias("a_found"))
        j = pending.join(look, "anc", "left")
        missing = F.col("a_found").isNull()
        done_now = missing | F.col("a_done")
        stepped = j.select(
            "comment_id", "post_id", "user_id", "created_at",
            F.when(done_now, None).otherwise(F.col("a_anc")).alias("anc"),
            F.when(done_now, F.col("dist")).otherwise(F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(missing, None).when(F.col("a_done"), F.col("a_root")).alias("root_id"),
            F.when(missing, (F.col("dist") - 1).cast("int"))
             .when(F.col("a_done"), (F.col("dist") + F.col("a_depth")).cast("int")).alias("depth"),
            F.when(missing, True).when(F.col("a_done"), F.col("a_broken")).alias("broken"),
            done_now.alias("done")).checkpoint()
        resolved.append(stepped.filter("done"))
        pending = stepped.filter(~F.col("done"))
    state = reduce(DataFrame.unionByName, [*resolved, pending])
    return state.select("comment_id", "post_id", "user_id", "created_at", "root_id",
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
                        F.when(F.col("done"), F.col("broken")).otherwise(True).alias("broken"))


def comment_thread_depth(spark: SparkSession, source: str | Tables) -> DataFrame:
    """For every distinct comment: its thread root, depth and whether the
    chain is broken."""
    t = Tables.of(spark, source)
    return thread_links(spark, t.comments).select("comment_id", "post_id", "root_id", "depth", "broken")


def comment_thread_sizes(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per thread root: comments (root included), greatest depth, distinct
    participants and the latest comment time.  Broken chains belong to no
    thread."""
    t = Tables.of(spark, source)
    links = thread_links(spark, t.comments).filter(F.col("root_id").isNotNull())
    return (links.groupBy("root_id")
            .agg(F.max(F.when(F.col("comment_id") == F.col("root_id"), F.col("post_id"))).alias("post_id"),
                 F.count(F.lit(1)).alias("comments"),
                 F.max("depth").cast("int").alias("max_depth"),
                 F.countDistinct("user_id").alias("participants"),
                 F.max("created_at").alias("last_reply_at")))
