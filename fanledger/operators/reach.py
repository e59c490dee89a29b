"""How many people creators reach, from stored daily summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.functions.rules import lit_date
from fanledger.sources.deliveries import MergedFeed
from fanledger.sources.store import store_folder
from fanledger.sources.tables import Tables

# A sketch of 2**12 cells counts distinct users to within about 1.6% (one standard error).
SKETCH_BITS = 12
RANGES = [(_dt.date(2026, 7, 14), _dt.date(2026, 7, 14)), (_dt.date(2026, 6, 15), _dt.date(2026, 7, 14)),
          (_dt.date(2024, 2, 10), _dt.date(2025, 11, 23))]


def daily_reach(spark: SparkSession, path: str) -> MergedFeed:
    """The stored summaries: creator_id, day and a sketch of the users reached."""
    return MergedFeed(spark, path, "creator_id bigint, day date, users binary", lambda rows: rows.groupBy("creator_id", "day")
                      .agg(F.hll_union_agg("users").alias("users")))


def summarise_reach(spark: SparkSession, source: str | Tables, path: str) -> DataFrame:
    """Add new comments and reactions to the daily summaries at ``path``, late ones to their own
    day, and keep one summary per creator and day."""
    t = Tables.of(spark, source)
    posts = t.posts.select(F.col("id").alias("post_id"), "creator_id")
    store = daily_reach(spark, path)
    for feed, at in ((t.comments, "created_at"), (t.reactions, "reacted_at")):
        store.add(feed, lambda new, at=at: new.select("user_id", "post_id", F.to_date(at).alias("day")).join(posts, "post_id")
                  .groupBy("creator_id", "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))
    return store.compact()


def reach_in_ranges(summaries: DataFrame, ranges: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """start_date, end_date, creator_id and reach: about how many different users each creator reached
    in each range of days, both ends included.  Reads the summaries only."""
    spans = F.array(*[F.struct(lit_date(a).alias("start_date"), lit_date(b).alias("end_date")) for a, b in dict.fromkeys(ranges)])
    inside = F.filter(spans, lambda r: F.col("day").between(r.start_date, r.end_date))
    return (summaries.select("creator_id", "users", F.explode(inside).alias("r"))
            .groupBy("r.start_date", "r.end_date", "creator_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("bigint").alias("reach")))


def creator_reach_by_dates(spark: SparkSession, source: str | Tables, ranges: list[tuple[_dt.date, _dt.date]] | None = None,
                           out: str | None = None) -> DataFrame:
    """Different people that each creator reached in any ranges of dates, by comments and reactions."""
    out = out or store_folder(spark, source, "creator_reach_by_dates")
    return reach_in_ranges(summarise_reach(spark, source, out), ranges or RANGES)
