"""Finding and masking secrets with patterns and character Markov models.

Three patterns find credentials by their form.  Long tokens that no pattern covers are scored by
two first-order Markov models over ASCII characters, one trained on random strings, the other on
ordinary identifiers; a token is a secret when the log-likelihood ratio favours the first.
Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, keep

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, group holding the value, and least length of the value.
PATTERNS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = [*PATTERNS, "random"]
SPAN = "struct<start:int,rank:int,end:int>"


def _matches(text: Column, name: str, pattern: str, group: int) -> list[Column]:
    return [F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{name}_all"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias(f"{name}_value")]


def _spans(name: str, pattern: str, rank: int, least: int) -> Column:
    """Spans of the matches in code points: each starts where the text before it, cut at the
    earlier matches, ends."""
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.col(f"{name}_all").alias("whole"),
                         F.col(f"{name}_value").alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["value"]) >= least, F.concat(state["found"], F.array(span)))
            .otherwise(state["found"]).alias("found"))

    return (F.when(F.size(f"{name}_all") > 0, F.aggregate(parts, start, step, lambda s: s["found"]))
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def scan_patterns(docs: DataFrame) -> DataFrame:
    """Per document: ``base`` (spans of the three patterns), ``secrets`` (their values) and
    ``tokens`` (long tokens outside those spans, with their places)."""
    text = F.coalesce("text", F.lit(""))
    patterns = PATTERNS | {"long": (LONG_TOKEN, 0, 20)}
    found = docs.select("doc_id", text.alias("text"), *[
        c for name, (pattern, group, _) in patterns.items() for c in _matches(text, name, pattern, group)])
    spans = found.select("doc_id", *[
        _spans(name, pattern, rank, least).alias(name)
        for rank, (name, (pattern, _, least)) in enumerate(patterns.items())],
        F.concat(*[F.filter(f"{name}_value", lambda v: F.length(v) >= least)
                   for name, (_, _, least) in PATTERNS.items()]).alias("secrets"), "long_all")
    free = F.filter(F.arrays_zip(F.col("long").alias("span"), F.col("long_all").alias("token")), lambda t: ~F.exists(
        "base", lambda b: (b["start"] < t["span"]["end"]) & (t["span"]["start"] < b["end"])))
    return (spans.withColumn("base", F.array_sort(F.concat(*PATTERNS)))
            .select("doc_id", "base", "secrets", free.alias("tokens")))


def _steps(token: Column) -> Column:
    """Index of each pair of neighbouring characters in a 128 x 128 table."""
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: (
        F.ascii(F.substring(token, i, 1)) * 128 + F.ascii(F.substring(token, i + 1, 1))))


def train_ratio(samples: DataFrame) -> Column:
    """The log-likelihood ratio of every character step as a constant array.

    ``samples`` has token (ASCII) and is_random.  Counts are summed by Spark; at most two tables
    of 128 x 128 numbers reach the driver.  Rare steps lean on how often their second character occurs
    at all, so unseen steps and a class without samples stay finite.
    """
    import numpy as np

    rows = (samples.where(F.length("token") > 1)
            .select("is_random", F.explode(_steps(F.col("token"))).alias("step"))
            .where("step between 0 and 16383").groupBy("is_random", "step").count().collect())
    counts = np.zeros((2, 128, 128))
    for r in rows:
        counts[int(r.is_random), r.step // 128, r.step % 128] += r["count"]
    single = counts.sum(axis=1) + 0.5
    single /= single.sum(axis=1, keepdims=True)
    log = np.log((counts + 10 * single[:, None]) / (counts.sum(axis=2, keepdims=True) + 10))
    return F.split(F.lit(",".join(f"{x:.4f}" for x in (log[1] - log[0]).ravel())), ",").cast("array<double>")


def labelled_samples(docs: DataFrame, scanned: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Training tokens: values that the patterns found are random strings; words of eight or more
    letters, underscores and hyphens from about ``sample_docs`` documents are ordinary."""
    share = min(1.0, sample_docs / max(scanned.count(), 1))
    some = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    plain = some.select(F.explode(F.regexp_extract_all(
        F.regexp_replace("text", f"{ASSIGN}|{PATTERNS['access'][0]}|{PATTERNS['hex'][0]}", " "),
        F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,}(?![A-Za-z0-9+/_=-])"), F.lit(0))).alias("token"), F.lit(False).alias("is_random"))
    return scanned.select(F.explode("secrets").alias("token"), F.lit(True).alias("is_random")).unionByName(plain)


def find_secrets(docs: DataFrame, least_ratio: float = 0.7) -> DataFrame:
    """doc_id, ``base`` (spans of the patterns) and ``spans`` (those and the model's), ordered by
    start and kind; ends are exclusive.

    A long token is added when its ratio per character step is at least ``least_ratio``.  Null
    and empty texts have no spans; repeated rows are scanned each.
    """
    scanned = keep(scan_patterns(docs))
    return _with_likely(scanned, train_ratio(labelled_samples(docs, scanned)), least_ratio)


def _with_likely(scanned: DataFrame, ratio: Column, least_ratio: float) -> DataFrame:
    def likely(t: Column) -> Column:
        total = F.aggregate(_steps(t["token"]), F.lit(0.0), lambda s, i: s + ratio[i])
        return total >= least_ratio * (F.length(t["token"]) - 1)

    added = F.transform(F.filter("tokens", likely), lambda t: t["span"])
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", least_ratio: float = 0.7) -> DataFrame:
    """The documents with every found span replaced by ``mask``; overlapping spans get one mask.
    Documents without secrets, null texts among them, stay as they are.  Every row is scanned twice,
    to train the models and to mask it, which is cheaper than moving its text to spans found before."""
    ratio = train_ratio(labelled_samples(docs, scan_patterns(docs)))
    rows = scan_patterns(docs.select(F.struct("*").alias("doc_id"), "text"))
    found = _with_likely(rows, ratio, least_ratio).select(F.col("doc_id").alias("row"), "spans")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("row.text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mask)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    text = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(F.col("row.text"), s["at"] + 1, F.length("row.text"))))
    return found.select(*[F.when(F.size("spans") == 0, F.col("row.text")).otherwise(text).alias(c)
                          if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listing(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, all spans."""
    found = find_secrets(corpus_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{kind}")
              for rank, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listing("base"), 256).alias("base_sha256"),
                        _listing("spans").alias("spans"))
