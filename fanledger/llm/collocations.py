"""Phrases whose words stand together more often than chance.

Most phrases of a corpus occur a few times only, and their text would fill the shuffle.  So hashes
of all phrases are counted first, in a fixed number of buckets.  A phrase in a bucket that holds too
few cannot be frequent; the texts of all others are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, keep, map_arrow
from fanledger.llm.words import mix, split_words, text_blocks, window_hashes

BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
GAPS = BREAKS.copy()
GAPS[list(b" \t")] = True
# A hash's first 8 bits name its share of the buckets, the next 24 its bucket there.  Tasks are sent
# one bit for every 32 buckets, 16 MB in all.
SHARES, BUCKETS, FOLD = 1 << 8, 1 << 24, 32


@dataclass
class Phrases:
    """The words of some texts, the text each belongs to, and for each number of words the hashes
    of all phrases with the numbers of their first words."""

    words: pa.Array
    owner: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray]]


def find_phrases(batch: pa.RecordBatch, longest: int) -> Phrases:
    """All runs of up to ``longest`` words within a piece of text; languages have hashes of their own."""
    split = split_words(batch.column("text"), lower=True, spaces=GAPS)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(split.first))
    piece = np.cumsum(BREAKS[split.data])[split.starts] + owner  # grows from text to text as well
    seed = batch.column("seed").to_numpy().view(np.uint64)[owner]
    found = []
    for size in range(1, longest + 1):
        at = np.flatnonzero(piece[size - 1:] == piece[:max(len(piece) - size + 1, 0)])
        found.append((mix(window_hashes(split.hashes, size)[at] ^ seed[at], size), at))
    offsets = np.append(0, np.cumsum(split.ends - split.starts))
    words = pa.LargeStringArray.from_buffers(len(owner), pa.py_buffer(offsets), pa.py_buffer(split.data[~GAPS[split.data]]))
    return Phrases(words, owner, found)


def frequent_buckets(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for every ``FOLD`` buckets, set if one of them holds ``least`` phrases or more."""
    small = np.min_scalar_type(2 * least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            hashes = [(h >> np.uint64(32)).astype(np.uint32) for h, _ in find_phrases(batch, longest).found]
            bucket, n = np.unique(np.concatenate(hashes), return_counts=True)
            n = np.minimum(n, least).astype(small)
            first = np.searchsorted(bucket, np.arange(SHARES + 1, dtype=np.uint64) * np.uint64(BUCKETS))
            # High and low bytes apart, since the high ones of sorted numbers take next to no room.
            high, low = (bucket >> 16).astype(np.uint8), bucket.astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SHARES, dtype=np.int32)), *[
                pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()) for x in (high, low, n)]],
                ["share", "high", "low", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(BUCKETS, dtype=small)

        def bits() -> pa.RecordBatch:
            some = np.packbits((total >= least).reshape(-1, FOLD).any(axis=1))
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([some.tobytes()], pa.binary())],
                                              ["share", "bits"])

        for batch in batches:
            for share, high, low, n in zip(*[column.to_pylist() for column in batch.columns]):
                if share != current:
                    if current is not None:
                        yield bits()
                    current, total[:] = share, 0
                bucket = np.frombuffer(high, np.uint8).astype(np.int64) << 16 | np.frombuffer(low, np.uint16)
                total[bucket] = np.minimum(total[bucket] + np.frombuffer(n, small), least)
        if current is not None:
            yield bits()

    parts = map_arrow(docs, count, "share int, high binary, low binary, n binary")
    sums = map_arrow(parts.repartition("share").sortWithinPartitions("share"), add, "share int, bits binary").toArrow()
    out = np.zeros((SHARES, BUCKETS // FOLD // 8), dtype=np.uint8)
    for share, bits in zip(sums.column("share").to_pylist(), sums.column("bits").to_pylist()):
        out[share] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase and f for all phrases of up to ``longest`` words found ``least`` times or more,
    and with an empty phrase the number of words of each language."""
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.where("text is not null").select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    frequent = frequent_buckets(docs.select("seed", "text"), longest, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            phrases = find_phrases(batch, longest)
            langs = batch.column("lang")
            total = pc.value_counts(langs.take(pa.array(phrases.owner)))
            yield pa.RecordBatch.from_arrays([total.field("values"), pa.array([""] * len(total), pa.string()),
                                              total.field("counts")], ["lang", "phrase", "f"])
            for size, (hashes, at) in enumerate(phrases.found, 1):
                bit = (hashes >> np.uint64(32)).astype(np.int64) // FOLD
                some = np.flatnonzero(frequent[bit >> 3] >> (7 - (bit & 7)) & 1)
                _, first, n = np.unique(hashes[some], return_index=True, return_counts=True)
                at = at[some[first]]
                phrase = pc.binary_join_element_wise(*[phrases.words.take(pa.array(at + i)) for i in range(size)],
                                                     pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(phrases.owner[at])), phrase.cast(pa.string()),
                                                  pa.array(n)], ["lang", "phrase", "f"])

    counted = map_arrow(docs, count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.where((F.col("f") >= least) | (F.col("phrase") == ""))


def _parts(words: Column, longest: int) -> Column:
    """All runs of at least two words that are shorter than the phrase."""
    runs = [F.when(F.size(words) > max(size, size + at - 2), F.array_join(F.slice(words, at, size), " "))
            for size in range(2, longest) for at in range(1, longest - size + 2)]
    return F.array_compact(F.array(*runs)) if runs else F.array().cast("array<string>")


def score(a: str, left: str, right: str) -> Column:
    """A million times a * a / (left * right), rounded down, exact for products beyond 64 bits."""
    wide = "cast({} as decimal(19,0))".format
    return F.expr(f"({wide(a)} * {wide(a)} * 1000000) div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the ``top`` phrases of each language.

    A phrase of 2 to ``longest`` words is found a times, at least ``least``.  Cut in two, its parts
    are found l and r times; the score is a million times a * a / (l * r), rounded down, at the cut
    where that is lowest (the first of equal ones).  n counts the language's words.  A phrase that
    lies in a longer one with at least ``inside`` per cent of its count is left out.  Equal scores
    rank by a, then by the phrase's bytes.  A null text has no words and a null lang is 'und';
    repeated rows count each time.
    """
    counts = keep(phrase_counts(docs, longest, least))
    words = F.split("phrase", " ")
    found = counts.withColumnRenamed("f", "a").where(F.size(words) > 1)
    held = (found.select("lang", F.explode(_parts(words, longest)).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    open_ = (found.join(held, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside)).drop("longer"))
    cuts = open_.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    scored = (cuts.withColumn("score", score("a", "l", "r")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
              .select("lang", "phrase", "a", "s.l", "s.r", "s.score"))
    # The best of each share of a language come first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.hash("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for keys in (["lang", "share"], ["lang"]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        scored = scored.withColumn("share", share).withColumn("rank", ranked).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that hold together best in each language of the documents."""
    return collocations(corpus_table(spark, folder, "documents"))
