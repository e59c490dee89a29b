"""Mixing document sources to target weights by hash thresholds.

Every source gets a word budget.  Documents carry a fixed random hash, and a source takes the
documents whose hash lies below its threshold.  The threshold is found from histograms of words
by hash bucket: the bucket in which the budget runs out is split into finer buckets, and only
that one, until a single hash value is left.  Nothing is sorted, and equal input gives the same
mix on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, keep

LEVEL_BITS, LEVELS = 15, 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size; what a full
    source cannot take is shared again among the others."""
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    out = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(out[i] for i in full))
        open_ = [i for i in open_ if i not in set(full)]
    return out


def _hash(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - LEVEL_BITS * LEVELS)


def mixture_plan(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source: its size, target, whole passes over the source, and the hash threshold
    for the documents taken once more.

    ``sized`` has doc_id, source and size.  Sources in code-point order, null last, take the
    weights in turn.  Only the catalogue of sources (a name and a total each) meets the driver.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.n for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    rows = []
    for r, target in zip(totals, targets):
        passes = min(int(round(target) // r.n), most_repeats) if r.n else 0
        rows.append((r.source, r.n, float(target), passes, int(round(target)) - passes * r.n))
    plan = spark.createDataFrame(
        rows, "source string, source_size bigint, target double, passes int, rest bigint")
    edge = plan.select("source", "rest", F.lit(0).cast("bigint").alias("prefix"))
    running = Window.partitionBy("source").orderBy("bucket")
    for level in range(LEVELS):
        below = LEVEL_BITS * (LEVELS - 1 - level)
        docs = sized.select(F.col("source").alias("s"), "size", _hash("doc_id").alias("h"))
        edge = (docs.join(F.broadcast(edge), F.col("s").eqNullSafe(F.col("source")))
                .where(F.shiftright("h", below + LEVEL_BITS) == F.col("prefix"))
                .groupBy("source", "rest", F.shiftright("h", below).alias("bucket"))
                .agg(F.sum("size").alias("n"))
                .withColumn("upto", F.sum("n").over(running))
                .where("upto - n <= rest and rest < upto")
                .select("source", (F.col("rest") - F.col("upto") + F.col("n")).alias("rest"),
                        F.col("bucket").alias("prefix"), "n"))
    edge = edge.select(F.col("source").alias("s"), F.col("prefix").alias("threshold"),
                       (F.col("rest") / F.col("n")).alias("part"))
    return plan.drop("rest").join(edge, F.col("s").eqNullSafe(F.col("source")), "left").drop("s")


def apply_mixture(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with source_size, target and taken: the words the mix takes of each document,
    repeats counted.  The document at the threshold is taken whole if that comes nearer to the target."""
    p = plan.withColumnRenamed("source", "plan_source")
    once_more = (F.when(F.col("h") < F.col("threshold"), F.col("size"))
                 .when(F.col("h") == F.col("threshold"), F.when(F.col("part") >= 0.5, F.col("size")).otherwise(0))
                 .otherwise(0))
    return (sized.withColumn("h", _hash("doc_id"))
            .join(F.broadcast(p), F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("taken", (F.col("passes") * F.col("size") + once_more).cast("bigint"))
            .drop("h", "plan_source", "passes", "threshold", "part"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Documents without words, null texts included, carry no weight and appear once if their source is
    taken at all.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = keep(mixture_plan(keep(sized), **options))
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    times = F.when(F.col("size") == 0, (F.col("target") > 0).cast("int")).otherwise((F.col("taken") / F.col("size")).cast("int"))
    copies = apply_mixture(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), times)))
    return copies.select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    sized = keep(corpus_table(spark, folder, "documents")
                 .select("doc_id", "source", word_count("text").alias("size")))
    return (apply_mixture(sized, mixture_plan(sized))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
