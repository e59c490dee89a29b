"""Text quality from compression with dictionaries of good and bad text.

A zstandard dictionary is built from labelled good texts and another from bad ones.  A text like
the good ones compresses better with the first, so the normalised difference of its two
compressed sizes tells its quality.  A logistic calibration on other labelled texts turns it
into a probability; it also sees how far the text compresses at all and its length, as endless
repetition shrinks equally under both dictionaries and short texts vary more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, ship_package


def _dictionary(texts: list[bytes], size: int) -> tuple[bytes, int]:
    try:
        return zstandard.train_dictionary(size, texts).as_bytes(), zstandard.DICT_TYPE_FULLDICT
    except zstandard.ZstdError:  # too few samples for training: their text itself serves
        return b"\n".join(texts)[:size], zstandard.DICT_TYPE_RAWCONTENT


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the calibration of what they measure."""

    dictionaries: list[tuple[bytes, int]]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind), write_content_size=False,
            write_checksum=False, write_dict_id=False) for data, kind in self.dictionaries]

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    bad, good = (len(c.compress(text)) for c in compressors)
    difference, ratio, length = (bad - good) / (bad + good), np.log(good / (len(text) + 1)), np.log(len(text) + 1)
    return [difference, ratio, ratio * ratio, length, difference * length, ratio * length]


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, ...]:
    """Weighted logistic regression by Newton steps."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, z.T @ (weight * (p - y)) + ridge * w)
    return centre, scale, w


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 200_000,
                  dictionary_bytes: int = 65536) -> QualityModel | None:
    """Fit on at most ``per_class`` texts of each label (quality 0 or 1), chosen by hash among
    those up to ``longest`` characters; half of them build the dictionaries, half calibrate.

    None if either label has fewer than two texts.
    """
    ship_package(docs.sparkSession)
    labels = labels.where("quality in (0, 1)").dropDuplicates(["doc_id"]).select("doc_id", "quality")
    counts = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for q in (0, 1)]
    rows = (docs.where(F.length("text").between(1, longest))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", "quality", "text").collect())
    texts = [[r.text.encode() for r in sorted(rows) if r.quality == q] for q in (0, 1)]
    if min(map(len, texts)) < 2:
        return None
    model = QualityModel([_dictionary(t[::2], dictionary_bytes) for t in texts], *[np.zeros(0)] * 3)
    compressors = model.compressors()
    x = np.array([_features(t, compressors) for group in texts for t in group[1::2]])
    sizes = [len(group[1::2]) for group in texts]
    weight = np.repeat([counts[q] / sizes[q] for q in (0, 1)], sizes)
    model.centre, model.scale, model.weights = _fit(x, np.repeat([0.0, 1.0], sizes), weight / weight.mean())
    return model


def quality_score(text: str, model: QualityModel | None) -> Column:
    """Probability that a text is good.  Null and empty texts are scored as empty ones; without
    a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for texts in batches:
            rows = [_features((t or "").encode(), compressors) for t in texts]
            yield pd.Series(model.probability(np.array(rows).reshape(-1, 6)))

    return score(text)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` equal parts, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose quality score is at least ``least``, unchanged."""
    return docs.where(quality_score("text", train_quality(docs, labels)) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents never serves for training."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    model = train_quality(docs, corpus_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))
