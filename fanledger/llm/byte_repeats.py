"""Removing long byte strings that repeat anywhere in the corpus, by a family of suffix indexes.

Only some suffixes of a text are indexed: of as many neighbouring ones as half a window has bytes,
that with the least hash of its leading bytes, so equal strings select equal suffixes and every
window holds one.  Each block of texts gets an array of its suffixes, sorted by that hash.  Spark
deals the arrays by hash, and every partition keeps a family of levels: an arriving array is scanned
against all levels for suffixes they share, then levels of equal size merge, so a suffix is moved
only a few times.

Suffixes found twice are then compared with their surroundings.  Where these are equal as well, all
windows around the suffix repeat.  At the rim of a repeated passage they differ: there the bytes on
both sides of the suffix are compared to see how far the passage reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, map_arrow, whole_groups
from fanledger.llm.words import mix, run_hashes, text_blocks, window_hashes

SHORTEST = 96  # shorter windows would share their leading bytes by chance
PAD = 255  # stands beyond the ends of a text; no UTF-8 text has this byte
_BYTES = mix(np.arange(256, dtype=np.uint64), 5)


def _slide(x: np.ndarray, size: int, best: Callable) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        x, width = best(x[:-width], x[width:]), 2 * width
    return best(x[:len(x) - size + width], x[size - width:]) if size > width else x


class Suffixes:
    """The indexed suffixes of one text: where they start, the hash of their leading bytes, and a
    hash of all windows that hold these bytes."""

    def __init__(self, text: bytes, window: int):
        self.window, self.spread = window, window // 2
        self.text = np.frombuffer(text, dtype=np.uint8)
        self.bytes = _BYTES[self.text]
        self.start, self.key = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(text) >= window:
            every = window_hashes(self.bytes, window - self.spread + 1)
            least = _slide(every, self.spread, np.minimum)
            rim = np.zeros(self.spread - 1, dtype=np.uint64)
            self.start = np.flatnonzero(_slide(np.concatenate([rim, least, rim]), self.spread, np.maximum) == every)
            self.key = every[self.start].view(np.int64)

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the first window that holds each suffix's leading bytes begins, and the last one ends."""
        return np.maximum(self.start - self.spread + 1, 0), np.minimum(self.start + self.window, len(self.text))

    def around(self) -> np.ndarray:
        begin, end = self.reach()
        edges = (self.start - begin) * self.window + end - self.start
        return mix(run_hashes(self.bytes, begin, end) ^ mix(edges.astype(np.uint64), 9)).view(np.int64)

    def cores(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Half of the windows around a suffix share more bytes to its left, half more to its right.
        For both halves: start and hash of what they share, and the bytes beside it."""
        side = beside(self.window)
        at = np.unique(np.concatenate([self.start[some], self.start[some] - self.spread + 1 + side]))
        size = self.window - side
        at = at[(at >= 0) & (at + size <= len(self.text))]
        padded = np.pad(self.text, side, constant_values=PAD)
        step = np.arange(side)
        context = np.concatenate([padded[at[:, None] + step], padded[at[:, None] + side + size + step]], axis=1)
        return at, run_hashes(self.bytes, at, at + size).view(np.int64), context


def beside(window: int) -> int:
    """Bytes on each side of a core: as many as the windows that share it reach beyond it."""
    return (window // 2 - 1) // 2


class IndexFamily:
    """Sorted arrays of suffix hashes in levels of falling size, and the suffixes seen twice."""

    def __init__(self):
        self.levels: list[np.ndarray] = []
        self.seen_twice = np.zeros(0, np.int64)

    def add(self, suffixes: np.ndarray) -> None:
        """Scan the levels for the new suffixes (sorted, none twice), then merge levels that the
        new one has caught up with."""
        shared = [suffixes[level[np.minimum(np.searchsorted(level, suffixes), len(level) - 1)] == suffixes]
                  for level in self.levels]
        self.seen_twice = np.unique(np.concatenate([self.seen_twice, *shared]))
        while self.levels and len(self.levels[-1]) <= len(suffixes):
            suffixes = np.unique(np.concatenate([self.levels.pop(), suffixes]))
        self.levels.append(suffixes)


def _suffix_arrays(window: int, shares: int):
    """One sorted array for each block of texts, cut into shares by hash; it lists suffixes twice
    that the block holds more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, limit=16 << 20):
            keys = [Suffixes(t.encode(), window).key for t in batch.column("text").to_pylist()]
            key, count = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
            key = np.repeat(key, np.minimum(count, 2))
            share = (key.view(np.uint64) % np.uint64(shares)).astype(np.int32)
            order = np.argsort(share, kind="stable")
            some, first = np.unique(share[order], return_index=True)
            parts = np.split(key[order], first[1:]) if len(some) else []
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([x.tobytes() for x in parts], pa.binary())],
                                             ["share", "suffixes"])

    return run


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    family, within = IndexFamily(), []
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            arrays = batch.column("suffixes").slice(at, 256).to_pylist()
            key, count = np.unique(np.frombuffer(b"".join(arrays), np.int64), return_counts=True)
            within.append(key[count > 1])
            family.add(key)
            if len(within) > 64:
                within = [np.unique(np.concatenate(within))]
    found = np.unique(np.concatenate([family.seen_twice, *within]))
    for at in range(0, len(found), 1 << 17):
        yield pa.RecordBatch.from_arrays([pa.array(found[at:at + (1 << 17)])], ["key"])


def _places(window: int):
    """Suffixes of every text with their surroundings; twice if the text holds both more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            keys, arounds, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for text in batch.column("text").to_pylist():
                suffixes = Suffixes(text.encode(), window)
                around, first, count = np.unique(suffixes.around(), return_index=True, return_counts=True)
                count = np.minimum(count, 2)
                keys.append(np.repeat(suffixes.key[first], count))
                arounds.append(np.repeat(around, count))
                sizes.append(count.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.concatenate(arounds)),
                 pa.array(np.repeat(batch.column("row").to_numpy(), sizes))], ["key", "around", "row"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in text_blocks(batches):
        packed = [squeeze.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(packed, pa.binary())],
                                         ["doc_id", "row", "packed"])


def _covered(begin: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    change = np.zeros(length + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of marked bytes."""
    turns = np.flatnonzero(np.diff(np.concatenate([[0], marked, [0]]).astype(np.int8)))
    return turns[::2], turns[1::2]


def _rims(window: int):
    """For texts with repeated suffixes: the spans known to repeat, without context, and the cores
    whose contexts are still to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row, packed, whole, asks in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    text = Suffixes(unpack.decompress(packed), window)
                    own, (begin, end) = text.around(), text.reach()
                    whole = np.isin(own, np.array(whole, np.int64))
                    begin, end = _runs(_covered(begin[whole], end[whole], len(text.text)))
                    rows.append((np.full(len(begin), row), np.full(len(begin), row), begin, end, [None] * len(begin)))
                    _, first = np.unique(own, return_index=True)
                    start, core, context = text.cores(first[np.isin(own[first], np.array(asks, np.int64))])
                    rows.append((core, np.full(len(core), row), start, start, [c.tobytes() for c in context]))
                core, row, begin, end, context = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.concatenate(c).astype(t)) for c, t in
                       ((core, np.int64), (row, np.int64), (begin, np.int32), (end, np.int32))],
                     pa.array([c for part in context for c in part], pa.binary())], ["core", "row", "begin", "end", "context"])

    return run


def _compare(window: int):
    """The spans that repeat: those known, and around each core all windows that another of the same
    core has too.  They overlap in the core, so the first and the last tell what they cover."""
    side = beside(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["core"]):
            known = table.column("context").is_null()
            yield from table.filter(known).select(["row", "begin", "end"]).to_batches()
            table = table.filter(pc.invert(known))
            _, group, count = np.unique(table.column("core").to_numpy(), return_inverse=True, return_counts=True)
            table, group = table.filter(pa.array(count[group] > 1)), group[count[group] > 1].astype(np.uint64)
            context = np.frombuffer(b"".join(table.column("context").to_pylist()), np.uint8).reshape(-1, 2 * side)
            first, last = np.full(len(group), side + 1), np.full(len(group), -1)
            for at in range(side + 1):
                beyond = np.ascontiguousarray(context[:, at:at + side])
                value = mix(group, 4)
                for i in range(0, side, 8):
                    word = np.zeros((len(group), 8), np.uint8)
                    word[:, :min(8, side - i)] = beyond[:, i:i + 8]
                    value = mix(value ^ word.view(np.uint64).ravel(), 6)
                _, same, often = np.unique(value, return_inverse=True, return_counts=True)
                again = (often[same] > 1) & ~(beyond == PAD).any(axis=1)
                first[again], last[again] = np.minimum(first[again], at), at
            found = last >= 0
            start = table.column("begin").to_numpy()[found] - side
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column("row").to_numpy()[found]), pa.array((start + first[found]).astype(np.int32)),
                 pa.array((start + last[found] + window).astype(np.int32))], ["row", "begin", "end"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        kept, sizes = [], []
        for packed, begin, end in zip(*(batch.column(c).to_pylist() for c in ("packed", "begin", "end"))):
            text = np.frombuffer(unpack.decompress(packed), dtype=np.uint8)
            gone = _covered(np.array(begin or [], np.int64), np.array(end or [], np.int64), len(text))
            kept.append(text[~gone].tobytes())
            sizes.append((len(text), int(gone.sum()), len(_runs(gone)[0])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in zip(*sizes)]]
            if sizes else [pa.array([], t) for t in (pa.int64(), pa.binary(), *[pa.int64()] * 3)],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_byte_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """doc_id, kept, n_bytes, n_removed and n_spans: every byte covered by a string of ``window``
    bytes that also starts elsewhere, in the same text or another, is removed from all its places.

    ``kept`` holds the other bytes of the UTF-8 text; a cut may fall inside a character.  n_spans
    counts the runs removed.  Null texts count as empty.  Every row is a text of its own, whether
    its doc_id is null, shared or repeated; equal rows are copies of each other.
    """
    if window < SHORTEST:
        raise ValueError(f"window must be at least {SHORTEST} bytes")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    texts = docs.where(F.octet_length("text") >= window)
    shares = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrays = map_arrow(texts.select("text"), _suffix_arrays(window, shares), "share int, suffixes binary")
    repeated = map_arrow(arrays.repartition("share").select("suffixes"), _repeated_suffixes, "key long")
    places = (map_arrow(texts.select("text", "row"), _places(window), "key long, around long, row long")
              .join(repeated, "key", "left_semi"))
    # Of texts that share a suffix with its surroundings, one speaks for all where others differ.
    equal, all_ = Window.partitionBy("key", "around"), Window.partitionBy("key")
    places = places.select("row", "around", (F.count("*").over(equal) > 1).alias("shared"),
                           (F.min("row").over(equal) == F.col("row")).alias("speaks"),
                           (F.min("around").over(all_) < F.max("around").over(all_)).alias("differ"))
    marks = places.groupBy("row").agg(F.collect_list(F.when(F.col("shared"), F.col("around"))).alias("whole"),
                                      F.collect_list(F.when(F.expr("speaks and differ"), F.col("around"))).alias("asks"))
    # Both joins take the same columns, so that texts are shuffled once.
    packed = map_arrow(docs, _pack, "doc_id long, row long, packed binary")
    rims = map_arrow(packed.join(marks, "row").select("row", "packed", "whole", "asks"), _rims(window),
                     "core long, row long, begin int, end int, context binary")
    spans = (map_arrow(rims.repartition("core").sortWithinPartitions("core"), _compare(window), "row long, begin int, end int")
             .groupBy("row").agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end")))
    return map_arrow(packed.join(spans, "row", "left").select("doc_id", "packed", "begin", "end"), _remove,
                     "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, how many belong to repeated strings and in how many runs, and a
    digest of the rest."""
    left = remove_byte_repeats(corpus_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
