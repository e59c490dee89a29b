"""Dealing documents to groups of bounded size so that lexical relatives stay together.

Documents become short vectors of their words, weighted by how many documents have them.  All
vectors are summed up in cells, and a tree of centroids, grown from the cells, puts related vectors
in one leaf; neighbouring leaves share a group.  Near copies, found by common pairs of least shingle
hashes, go where the first of them goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanledger.llm.components import connected_components
from fanledger.llm.storage import keep, map_arrow
from fanledger.llm.words import Words, mix, split_words, text_blocks, window_hashes

WIDTH, BRANCHES = 256, 16
SHINGLE, KEYS = 5, 6
BUCKETS = 1 << 16  # in which words are counted; rare words share them
ROW_CHARS = 32  # what a row weighs besides its text


def word_counts(texts: pa.Array, bits: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every text (fewer than 2**bits): text, hash and count; and each text's length.
    The text's number takes the low bits of the hash, so that one plain sort brings equal words together."""
    return _distinct(split_words(texts, lower=True), bits)


def _distinct(words: Words, bits: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.diff(words.first)
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    pair, count = np.unique(words.hashes >> np.uint64(bits) << np.uint64(bits) | owner, return_counts=True)
    return (pair & np.uint64((1 << bits) - 1)).astype(np.int64), pair >> np.uint64(bits), count, lengths


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, dtype=np.int64)
    for batch in text_blocks(batches):
        words = split_words(batch.column("text"), lower=True)
        bucket = ((words.hashes >> np.uint64(24)) % np.uint64(BUCKETS)).astype(np.int64)  # hashes as from word_counts
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            found[bucket[a:b]] += 1  # once for each bucket, however often it is named
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """In how many of all texts the words of each bucket occur."""
    counts = map_arrow(docs.select("text"), _bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, found = counts.toArrow(), np.zeros(BUCKETS, dtype=np.int64)
    found[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return found


def text_vectors(words: Words, found: np.ndarray, total: int) -> np.ndarray:
    """Signed sums of word weights, scaled to whole numbers up to 127.  ``found`` tells in how many
    of the ``total`` texts the words of each bucket occur."""
    owner, word, count, lengths = _distinct(words)
    often = found[(word % np.uint64(BUCKETS)).astype(np.int64)]
    weight = np.log1p((total - often + 0.5) / (often + 0.5)) * count / (count + 1.2)
    place = mix(word, 77)
    out = np.bincount(owner * WIDTH + (place % np.uint64(WIDTH)).astype(np.int64),
                      np.where(place >> np.uint64(63), weight, -weight), len(lengths) * WIDTH).reshape(-1, WIDTH)
    return _scaled(out)


def copy_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts of at least a shingle, and their keys; near copies have one in common."""
    shingles = window_hashes(words.hashes, SHINGLE)
    long_ = np.flatnonzero(np.diff(words.first) >= SHINGLE)
    if not len(long_):
        return long_, np.zeros((0, KEYS), np.int64)
    # Ranges in turn: a text's shingles, then those that run into the next text.
    edges = np.stack([words.first[long_], words.first[long_ + 1] - SHINGLE + 1], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(shingles) else edges
    # Shingle hashes are well mixed, so an odd factor each is enough to order them anew.
    factors = mix(np.arange(2 * KEYS, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(shingles * factor, edges)[::2] for factor in factors]
    keys = [mix(least[2 * k] + mix(least[2 * k + 1], 3), k) for k in range(KEYS)]
    return long_, np.stack(keys, axis=1).view(np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def grow(x: np.ndarray, sizes: np.ndarray, most: float, rng: np.random.Generator) -> tuple | None:
    """A tree (centroids, children) over unit vectors whose leaves, None, weigh up to ``most``
    unless their vectors are equal."""
    if sizes.sum() <= most or len(x) < 2:
        return None
    centres = x[rng.choice(len(x), min(BRANCHES, math.ceil(sizes.sum() / most), len(x)), replace=False)]
    for _ in range(8):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
    near = (x @ centres.T).argmax(axis=1)
    if (near == near[0]).all():
        return None
    return centres, [grow(x[near == i], sizes[near == i], most, rng) for i in range(len(centres))]


def leaves(x: np.ndarray, tree: tuple | None) -> np.ndarray:
    """Number of the leaf that each unit vector belongs to, counted from left to right."""
    out, count = np.zeros(len(x), dtype=np.int64), 0

    def visit(node: tuple | None, rows: np.ndarray) -> None:
        nonlocal count
        if node is None:
            out[rows] = count
            count += 1
            return
        near = (x[rows] @ node[0].T).argmax(axis=1)
        for i, child in enumerate(node[1]):
            visit(child, rows[near == i])

    visit(tree, np.arange(len(x)))
    return out


def _scaled(x: np.ndarray) -> np.ndarray:
    return np.rint(127 * x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-9)).astype(np.int8)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and mean direction of each cell's vectors; all rows of a cell arrive in one task."""
    cells, sizes, sums = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, WIDTH), np.float32)
    for batch in batches:
        size = batch.column("size").to_numpy()
        x = _unit(_vectors(batch)) * size[:, None].astype(np.float32)
        cells, own = np.unique(np.concatenate([cells, batch.column("cell").to_numpy()]), return_inverse=True)
        order = np.argsort(own, kind="stable")
        first = np.searchsorted(own[order], np.arange(len(cells)))
        sums = np.add.reduceat(np.concatenate([sums, x])[order], first) if len(cells) else sums
        sizes = np.add.reduceat(np.concatenate([sizes, size])[order], first) if len(cells) else sizes
    yield pa.RecordBatch.from_arrays(
        [pa.array(cells), pa.array(sizes), pa.array([v.tobytes() for v in _scaled(sums)] if len(sums) else [], pa.binary())],
        ["cell", "size", "vector"])


def _vectors(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("vector").to_pylist()), np.int8).reshape(-1, WIDTH)


def row_size() -> Column:
    """What a row adds to its group: the length of its text, and a little for itself."""
    return F.coalesce(F.length("text"), F.lit(0)).cast("bigint") + ROW_CHARS


def deal_relatives(docs: DataFrame, most_chars: int, name: str = "shard") -> DataFrame:
    """``docs`` (with doc_id and text) and the number of each row's group, from 0.

    Groups hold about ``most_chars`` characters.  Rows of equal text are dealt apart only when
    they fill more than a group.  The driver holds about 8 kB a group.
    """
    found, total = bucket_counts(docs), docs.count()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"), lower=True)
            long_, keys = copy_keys(words)
            each = np.zeros(batch.num_rows, dtype=np.int64)
            each[long_] = KEYS
            vectors = text_vectors(words, found, total)
            yield pa.RecordBatch.from_arrays([
                batch.column("h"), batch.column("size"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(each)), pa.int32()), pa.array(keys.ravel()))],
                ["h", "size", "vector", "keys"])

    sketched = keep(map_arrow(docs.select("text", F.xxhash64("text").alias("h"), row_size().alias("size")), sketch,
                              "h long, size long, vector binary, keys array<long>"))
    weight = sketched.agg(F.sum("size")).first()[0]
    bits = min(math.ceil(math.log2(32 * (weight / most_chars + 1))), 32)

    def cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _vectors(batch)[:, :bits] > 0
            yield pa.RecordBatch.from_arrays([pa.array(signs @ (1 << np.arange(bits))), *batch.columns], ["cell", "size", "vector"])

    celled = map_arrow(sketched.select("size", "vector"), cell, "cell long, size long, vector binary")
    cells = map_arrow(celled.repartition("cell"), _cells, "cell long, size long, vector binary").toArrow().sort_by("cell")
    tree = grow(_unit(_vectors(cells)), cells.column("size").to_numpy().astype(float), most_chars / 4, np.random.default_rng(7))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves(_unit(_vectors(batch)), tree)
            yield pa.RecordBatch.from_arrays([batch.column("h"), batch.column("size"), pa.array(leaf)],
                                             ["h", "size", "leaf"])

    texts = keep(map_arrow(sketched.select("h", "size", "vector"), place, "h long, size long, leaf long")
                 .groupBy("h").agg(F.sum("size").alias("size"), F.min("leaf").alias("leaf")))
    keyed = sketched.select("h", F.explode("keys").alias("key")).distinct()
    firsts = keyed.groupBy("key").agg(F.min("h").alias("b"), F.max("h").alias("last")).where("b < last")
    copies = connected_components(keep(keyed.join(firsts.select("key", "b"), "key").select(F.col("h").alias("a"), "b")))
    families = texts.join(copies.withColumnRenamed("node", "h"), "h")
    small = (families.groupBy("component").agg(F.sum("size").alias("n"), F.min_by("leaf", "h").alias("first_leaf"))
             .where(F.col("n") <= most_chars).drop("n"))
    moved = families.join(small, "component").select("h", F.col("component").alias("family"), "first_leaf")
    # Texts that fill more than a group by themselves have no family: their rows are dealt by id.
    family = F.when(F.col("size") <= most_chars, F.coalesce("family", "h"))
    placed = keep(texts.join(moved, "h", "left").select(
        "h", "size", F.coalesce("first_leaf", "leaf").alias("leaf"), family.alias("family")))
    groups = docs.sparkSession.createDataFrame(
        _fill(sorted(map(tuple, placed.groupBy("leaf").agg(F.sum("size")).collect())), most_chars),
        "leaf long, first_group long, parts long")
    dealt = placed.join(F.broadcast(groups), "leaf").select(F.col("h").alias("text_hash"), "family", "first_group", "parts")
    part: Column = F.pmod(F.xxhash64(F.coalesce("family", "doc_id")), F.col("parts"))
    return (docs.join(dealt, F.xxhash64("text") == F.col("text_hash"))
            .select(*docs.columns, (F.col("first_group") + part).alias(name)))


def _fill(sizes: list[tuple[int, int]], most: int) -> list[tuple[int, int, int]]:
    """(leaf, first group, number of groups): neighbouring leaves share a group while they fit."""
    out, group, used = [], 0, 0
    for leaf, size in sizes:
        if used and used + size > most:
            group, used = group + 1, 0
        parts = -(-size // most)
        out.append((leaf, group, parts))
        group, used = (group + parts, 0) if parts > 1 else (group, used + size)
    return out
