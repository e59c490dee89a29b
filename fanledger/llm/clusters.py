"""Clustering whole-number vectors around centroids, with exact nearest centroids.

Centroids are sorted by the mean of their components.  A vector scans them outward from its own
mean.  The gap between the means, and between the deviations from them, bounds the distance from
below, so most centroids are left out before their distance is worked out exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.near_vectors import usable
from fanledger.llm.storage import corpus_table, keep, map_arrow

LARGEST = 1 << 27  # components up to this keep squared distances of 64 components within 64 bits


def _moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = x.mean(axis=1)
    return mean, np.sqrt(((x - mean[:, None]) ** 2).sum(axis=1))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid, the smaller number on ties."""
    order = np.argsort(centroids.mean(axis=1), kind="stable")
    (mean, deviation), (means, deviations) = _moments(x), _moments(centroids[order])
    right = np.searchsorted(means, mean)
    left = right - 1
    number = np.full(len(x), len(centroids))
    least = np.full(len(x), np.iinfo(np.int64).max)
    rows = np.arange(len(x))
    while len(rows):
        to_left = np.where(left[rows] >= 0, mean[rows] - means[np.maximum(left[rows], 0)], np.inf)
        to_right = np.where(right[rows] < len(means), means[np.minimum(right[rows], len(means) - 1)] - mean[rows], np.inf)
        go_left = to_left <= to_right
        gap = x.shape[1] * np.where(go_left, to_left, to_right) ** 2
        most = least[rows] * (1 + 1e-6) + 1e-3  # room for rounding
        alive = gap <= most  # beyond this mean, all others are too far as well
        rows, go_left, gap, most = rows[alive], go_left[alive], gap[alive], most[alive]
        at = np.where(go_left, left[rows], right[rows])
        left[rows] -= go_left
        right[rows] += ~go_left
        close = gap + (deviation[rows] - deviations[at]) ** 2 <= most
        some, found = rows[close], order[at[close]]
        distance = ((x[some] - centroids[found]) ** 2).sum(axis=1)
        better = (distance < least[some]) | (distance == least[some]) & (found < number[some])
        least[some[better]], number[some[better]] = distance[better], found[better]
    return number, least


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            x = _rows(batch.column("vector"))
            number, _ = nearest(x, centroids)
            np.add.at(total, number, np.column_stack([x, np.ones(len(x), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "s"])

    cells = (map_arrow(vectors.select("vector"), sums, "cell long, s long")
             .groupBy("cell").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect())
    total = np.zeros(k * (width + 1), dtype=object)
    for r in cells:
        total[r.cell] = int(r.s)
    total = total.reshape(k, width + 1)
    return np.array([[int(s // row[-1]) for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(total, centroids)])


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    ``vectors`` has vec_id and vector, all vectors of one width with whole components of up to
    ``LARGEST``.  The first centroids are the ``k`` vectors with the least SHA-256 of
    "seed:vec_id" (all, if fewer; ties to the smaller vector, rows without vec_id last).  Each
    round moves them to the mean of their vectors.  Repeated rows count each time.  Only the
    centroids meet the driver.
    """
    spark = vectors.sparkSession
    vectors = keep(vectors.select("vec_id", F.col("vector").cast("array<int>").alias("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        centroids = np.zeros((1, 1), dtype=np.int64)
    else:
        centroids = np.array([r.vector for r in first], dtype=np.int64)
        for _ in range(rounds):
            centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_rows(batch.column("vector")), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = keep(map_arrow(vectors, assign, "vec_id long, cluster int, distance long"))
    sums = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    notes = [(i, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
             for i, s in sums.items()]
    notes = spark.createDataFrame(notes, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(notes), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str, width: int = 64) -> DataFrame:
    """Clusters of the embeddings with ``width`` finite components, in steps of 1/256.

    Vectors with a component beyond 2**19 are left out: their distances don't fit 64 bits."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    small = F.forall("embedding", lambda x: F.abs(x) < LARGEST / 256)
    rows = corpus_table(spark, folder, "embeddings").where(usable() & (F.size("embedding") == width)).where(small)
    return cluster(rows.select("vec_id", steps.alias("vector")))
