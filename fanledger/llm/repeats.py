"""Removing passages that repeat anywhere in the corpus, on a de Bruijn graph of word runs.

The nodes are selected runs of k words: of ``SPREAD`` neighbouring runs the one with the least
hash, so equal passages select equal nodes, and every window of ``k + SPREAD - 1`` words holds
one.  An edge is the text from one selected run to the next, and a document is a path.  A node
that occurs several times, always between the same two edges, does not branch.  A path of such
nodes is compacted: it repeats as a whole, so none of its windows needs a look.  Only windows
that cross a branching node or reach beyond a repeated path are compared by hashes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, keep, map_arrow
from fanledger.llm.words import run_hashes, split_words, text_blocks, window_hashes

SPREAD = 24


def _nodes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of a document's nodes, and for every window the index of its node."""
    runs = window_hashes(words, window - SPREAD + 1)
    if len(runs) < SPREAD:
        return np.zeros(0, np.int64), runs[:0], np.zeros(0, np.int64)
    groups = np.lib.stride_tricks.sliding_window_view(runs, SPREAD)
    starts, index = np.unique(np.arange(len(groups)) + groups.argmin(axis=1), return_inverse=True)
    return starts, runs[starts], index


def _graph(window: int, places: bool):
    """Rows for every node of every document: its hash, with its place or else with its two edges
    as one number (a missing edge counts as 0)."""
    k = window - SPREAD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"))
            nodes, rest, counts = [], [], []
            for i in range(batch.num_rows):
                own = words.hashes[words.of(i)]
                starts, hashes, _ = _nodes(own, window)
                nodes.append(hashes)
                counts.append(len(starts))
                if places:
                    rest.append(starts)
                elif len(starts):
                    edges = np.zeros(len(starts) + 1, dtype=np.uint64)
                    edges[1:-1] = run_hashes(own, starts[:-1], starts[1:] + k)
                    rest.append(edges[:-1] * np.uint64(3) + edges[1:])
            columns = {"node": np.concatenate(nodes).view(np.int64)}
            if places:
                columns |= {"doc_id": np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), counts),
                            "start": np.concatenate(rest).astype(np.int32)}
            else:
                columns["edges"] = np.concatenate([*rest, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in columns.items()})

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in text_blocks(batches):
        packed = [None if t is None else squeeze.compress(t.encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _compact(window: int):
    """Splits each document's repeated windows into those on compacted paths, given as spans of
    words, and those still to be compared, given as starts and hashes.  A window that belongs to
    a branching node is always compared, as it may recur off the path."""
    k = window - SPREAD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, packed, marks, linear in zip(*(c.to_pylist() for c in batch.columns)):
                words = split_words(pa.array([unpack.decompress(packed).decode()])).hashes
                starts, _, index = _nodes(words, window)
                state = np.zeros(len(starts) + 2, dtype=np.int8)  # 1 repeated, 2 and not branching
                state[np.searchsorted(starts, marks) + 1] = 1 + np.array(linear, dtype=np.int8)
                turns = np.flatnonzero(np.diff((state == 2).astype(np.int8)))
                first, last = turns[::2], turns[1::2] - 1
                begin, end = starts[np.maximum(first - 1, 0)], starts[np.minimum(last + 1, len(starts) - 1)] + k
                whole = end - begin >= window
                begin, end = begin[whole], end[whole]
                inside = np.zeros(len(index), dtype=bool)
                for a, b in zip(begin, end):
                    inside[a:b - window + 1] = True
                own = state[1:-1][index]
                at = np.flatnonzero((own == 1) | (own == 2) & ~inside)
                rows.append((doc_id, begin, end, at, window_hashes(words, window)[at].view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.list_(pa.int32())) for c in columns[1:4]],
                 pa.array(columns[4], pa.list_(pa.int64()))], ["doc_id", "begin", "end", "at", "hash"])

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            texts, total, removed = [], [], []
            for packed, begin, end, at in zip(*(batch.column(c).to_pylist() for c in ("packed", "begin", "end", "at"))):
                words = unpack.decompress(packed).split() if packed is not None else []
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for starts, ends in ((begin or [], end or []), (at or [], np.array(at or [], np.int64) + window)):
                    np.add.at(change, np.asarray(starts, np.int64), 1)
                    np.add.at(change, np.asarray(ends, np.int64), -1)
                kept = np.cumsum(change[:-1]) == 0
                texts.append(b" ".join(compress(words, kept.tolist())))
                total.append(len(words))
                removed.append(len(words) - int(kept.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, text, n_words and n_removed: every word covered by a run of ``window`` words that
    also starts elsewhere, in the same document or another, is removed from all its places.

    The words left are joined by single spaces.  Null texts have none and become empty.  doc_id
    identifies a document: equal rows are copies of each other and lose all repeated text, and a
    row without doc_id is left whole.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    nodes = (map_arrow(known.select("text"), _graph(window, places=False), "node long, edges long")
             .groupBy("node").agg(F.count("*").alias("n"), F.min("edges").alias("low"), F.max("edges").alias("high"))
             .where("n > 1").select("node", (F.col("low") == F.col("high")).alias("linear")))
    marks = (map_arrow(known, _graph(window, places=True), "node long, doc_id long, start int")
             .join(nodes, "node").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "linear")).alias("marks"))
             .select("doc_id", F.col("marks.start").alias("start"), F.col("marks.linear").alias("linear")))
    packed = map_arrow(docs, _pack, "doc_id long, packed binary")
    paths = keep(map_arrow(packed.join(marks, "doc_id"), _compact(window),
                           "doc_id long, begin array<int>, end array<int>, at array<int>, hash array<long>"))
    open_ = paths.select("doc_id", F.explode(F.arrays_zip("at", "hash")).alias("w")).select("doc_id", "w.at", "w.hash")
    again = open_.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = open_.join(again, "hash").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    spans = paths.select("doc_id", "begin", "end").dropDuplicates(["doc_id"]).join(found, "doc_id", "left")
    return map_arrow(packed.join(spans, "doc_id", "left"), _remove(window),
                     "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many belong to repeated passages, and a digest of the rest."""
    left = remove_repeats(corpus_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
