"""Near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard rotation with random signs turns a vector, and the coordinate of largest size,
with its sign, is its hash; several rotations make a bucket.  Each vector also visits the buckets
that its second choices lead to.  Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.components import connected_components
from fanledger.llm.storage import corpus_table, keep, map_arrow, whole_groups
from fanledger.llm.words import mix

MOST_IN_GROUP = 4000


def usable(column: str = "embedding"):
    """Whether a vector is not null and holds numbers only."""
    return F.coalesce((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, width: int | None = None, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width or int(sizes.max(initial=1))), dtype=kind)
    out[np.repeat(np.arange(len(column)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width is a power of two."""
    rows, width = x.shape
    for sign in signs:
        x, half = x * sign, 1
        while half < width:
            pairs = x.reshape(rows, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
    return x


def choices(x: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """First and second hash of every vector: (vectors, tables, rotations, 2)."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, out = np.random.default_rng(11), np.empty((len(x), tables * rotations, 2), dtype=np.int32)
    for i in range(tables * rotations):
        turned = rotate(x, rng.choice([-1.0, 1.0], (3, width)))
        size = np.abs(turned)
        best = size.argmax(axis=1)
        np.put_along_axis(size, best[:, None], -1.0, axis=1)
        for j, at in enumerate((best, size.argmax(axis=1))):
            out[:, i, j] = 2 * at + (np.take_along_axis(turned, at[:, None], axis=1)[:, 0] > 0)
    return out.reshape(len(x), tables, rotations, 2)


def buckets(chosen: np.ndarray) -> np.ndarray:
    """Bucket keys (vectors, tables, 1 + rotations): the vector's own bucket, then the visited ones,
    each with one second choice."""
    _, tables, rotations, _ = chosen.shape
    weight = mix(np.arange(tables * rotations, dtype=np.uint64), 5).reshape(tables, rotations) | np.uint64(1)
    first, second = (mix(chosen[..., j].astype(np.uint64)) * weight for j in (0, 1))
    own = first.sum(axis=2, dtype=np.uint64)[..., None]
    return np.concatenate([own, own - first + second], axis=2).view(np.int64)


def bucket_keys(x: np.ndarray, lengths: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """Bucket keys of vectors that are filled with zeros from their lengths on.  Each is rotated at
    the width that its own length needs, so it meets its copies whatever vectors are beside it."""
    widths = 1 << np.maximum(1, np.ceil(np.log2(lengths)).astype(np.int64))
    keys = np.empty((len(x), tables, 1 + rotations), dtype=np.int64)
    for width in np.unique(widths):
        rows = widths == width
        keys[rows] = buckets(choices(x[rows, :width], tables, rotations))
    return keys


def _spread(tables: int, rotations: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                vectors = part.column("vector")
                keys = bucket_keys(matrix(vectors), np.asarray(vectors.value_lengths()), tables, rotations)
                n, each = len(keys), tables * (1 + rotations)
                rows = np.repeat(np.arange(n), each)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(rows)), pa.array(keys.ravel()),
                     pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), 1 + rotations), n)),
                     pa.array(np.tile(np.arange(1 + rotations) == 0, n * tables))], ["node", "bucket", "hash_table", "own"])
    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of n nodes' component under the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _close_pairs(x: np.ndarray, edges: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs a < b of unit vectors within the groups between ``edges`` with a cosine of ``least``
    or more: large groups by matrix products, all small ones together."""
    sizes = np.diff(edges)
    for first, last in zip(edges[:-1][sizes > 100], edges[1:][sizes > 100]):
        for i in range(first, last, 500):
            a, b = np.nonzero(x[i:min(i + 500, last)] @ x[i:last].T >= least)
            yield a[a < b] + i, b[a < b] + i
    ends = np.repeat(edges[1:], sizes)
    partners = np.where(np.repeat(sizes, sizes) > 100, 0, ends - np.arange(len(x)) - 1)
    total = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(x):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + 100_000, side="right")) - 1)
        a = np.repeat(np.arange(at, stop), partners[at:stop])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[at])
        near = np.einsum("ij,ij->i", x[a], x[b]) >= least
        yield a[near], b[near]
        at = stop


def _compare(least: float, tables: int, rotations: int):
    """Links within buckets.  A pair that also meets in an earlier hash table, or twice in this
    one, is counted at its first meeting only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            node, size, part, own, at, low, high, bucket = (table.column(c).to_numpy() for c in (
                "node", "size", "part", "own", "hash_table", "low", "high", "bucket"))
            vectors = table.column("vector").combine_chunks()
            x, widths = matrix(vectors), np.asarray(vectors.value_lengths())
            unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
            new = (np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
            edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(x)]])
            a, b = np.concatenate([np.stack(p) for p in _close_pairs(unit, edges, least)], axis=1)
            some = (own[a] | own[b]) & (widths[a] == widths[b]) & ((part[a] != part[b]) | (low[a] == high[a]))
            a, b = a[some], b[some]
            nodes, index, name = np.unique(node, return_index=True, return_inverse=True)
            linked = np.unique(name[np.concatenate([a, b])])
            keys = np.zeros((len(nodes), tables, 1 + rotations), dtype=np.int64)
            if len(linked):
                keys[linked] = bucket_keys(x[index[linked]], widths[index[linked]], tables, rotations)
            i, j, first = name[a], name[b], np.ones(len(a), dtype=bool)
            for t in range(tables):
                meet = (keys[i, t, :1] == keys[j, t]).any(axis=1) | (keys[j, t, :1] == keys[i, t]).any(axis=1)
                first &= ~(meet & (t < at[a]))
            # Each may visit the other's own bucket: that of the smaller node counts.
            smaller, larger = np.minimum(i, j), np.maximum(i, j)
            here = np.where(i < j, own[a], own[b])
            first &= here | ~(keys[smaller, at[a]][:, :1] == keys[larger, at[a]]).any(axis=1)
            i, j = i[first], j[first]
            links = np.bincount(i, size[b[first]], len(nodes)) + np.bincount(j, size[a[first]], len(nodes))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)),
                 pa.array(nodes[_roots(len(nodes), i, j)][linked])], ["node", "links", "root"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links (other vectors at a cosine of ``least`` or more) and component_id (the
    smallest vec_id that links lead to, the vector itself included).

    Equal vectors are one node.  Null, empty and zero vectors and those with null or non-finite
    components have no links; vectors of different lengths are never linked.  The number of hash
    tables is set so that about one pair in 3000 at a cosine of 0.9 is missed, fewer above.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    good = usable("vector") & F.exists("vector", lambda x: x != 0)
    nodes = keep(vectors.where(good).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("size")))
    n, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    rotations = max(2, math.ceil(math.log(max(n, 2) / 64, 2 * width + 2)))
    tables = math.ceil(-8 / math.log1p(-0.487 * 0.593 ** (rotations - 2)))
    spread = keep(map_arrow(nodes.select("node", "vector"), _spread(tables, rotations),
                            "node long, bucket long, hash_table int, own boolean"))
    # Buckets of many vectors are dealt into parts, and every pair of parts is a group.
    sizes = (spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
             .select("bucket", F.ceil(F.col("n") / MOST_IN_GROUP).cast("int").alias("parts")))
    placed = (spread.join(sizes, "bucket")
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    ship = placed.join(nodes, "node").select("bucket", "low", "high", "hash_table", "part", "own", "node", "size", "vector")
    found = keep(map_arrow(ship.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"),
                           _compare(least, tables, rotations), "node long, links long, root long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
    classes = nodes.join(links, "node", "left").select(
        F.col("vector").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return (vectors.join(classes, F.when(good, F.col("vector")) == F.col("known"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9, and which one to keep."""
    groups = near_vectors(corpus_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
