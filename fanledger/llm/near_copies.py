"""Near-duplicate documents by fast similarity sketching of their word shingles.

A document is the set of its distinct runs of five words.  Each set is sketched by throwing its
elements into bins, in rounds with fresh hashes until every bin is filled; a bin keeps the least
element of the first round that reached it.  Two sets agree in a bin with a chance equal to their
Jaccard similarity.  Documents that agree in all bins of a band share a bucket, and members of a
bucket are confirmed on their full sets.

Within a bucket the members are compared with a few pivots, which then leave it, until all that
remain are known to belong together.  That finds the same groups as comparing all pairs, but a
bucket of many copies costs one comparison each.  Pairs that cannot be similar enough are left out
before their texts are read: a parity bitmap per set tells how many elements differ at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.components import connected_components
from fanledger.llm.storage import corpus_table, keep, map_arrow
from fanledger.llm.words import mix, split_words, text_blocks, window_hashes

SHINGLE, BANDS, ROWS = 5, 30, 5
PARITY_BITS = 512
PAIRS_AT_ONCE = 50_000_000  # a few seconds' work; more turns would cost more


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of one document's word hashes; with fewer words than a shingle
    has, one for the whole sequence."""
    if 0 < len(words) < SHINGLE:
        return mix(window_hashes(words, len(words)), len(words))
    return np.unique(window_hashes(words, SHINGLE))


def similarity_sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin, equal between two sets as often as their similarity."""
    empty = np.iinfo(np.uint64).max
    sketch = np.full(bins, empty, dtype=np.uint64)
    for turn in range(2 * bins):
        if turn < bins:
            hashed = mix(elements, turn)
            found = np.full(bins, empty, dtype=np.uint64)
            np.minimum.at(found, (hashed % np.uint64(bins)).astype(np.intp), hashed)
            sketch = np.where(sketch == empty, found, sketch)
        elif sketch[turn - bins] == empty:  # the last rounds fill one bin each
            sketch[turn - bins] = mix(elements, turn).min()
        if not (sketch == empty).any():
            break
    return sketch


def parity(elements: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of elements falls on them.  An element that only one of
    two sets has flips one bit, so the sets differ in at least as many elements as bits."""
    odd = np.bincount((mix(elements, 903) % np.uint64(PARITY_BITS)).astype(np.intp), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether sets of sizes size_a and size_b can reach the similarity by their parity bits."""
    differ = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_BITS // 64)),
                 F.lit(0))
    return differ * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def _sketches(least: int):
    seeds = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"), lower=True)
            sizes, first, second, bands, counts, bits = [], [], [], [], [0], []
            for i in range(batch.num_rows):
                x = shingles(words.hashes[words.of(i)])
                sizes.append(len(x))
                first.append(mix(x, 901).sum(dtype=np.uint64))
                second.append(mix(x, 902).sum(dtype=np.uint64))
                if len(x) >= least:
                    rows = similarity_sketch(x, BANDS * ROWS).reshape(BANDS, ROWS)
                    keys = (mix(rows) * seeds).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    bands.append(mix(keys).view(np.int64))
                counts.append(len(bands) * BANDS)
                bits.append(parity(x))
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                *[pa.array(np.array(s, np.uint64).view(np.int64)) for s in (first, second)],
                pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(values)),
                pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in text_blocks(batches):
        packed = [squeeze.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["node", "packed"])


def _confirm(percent: int):
    """The components of those pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, last, pivot = zstandard.ZstdDecompressor(), None, None

        def elements(packed: bytes) -> np.ndarray:
            return shingles(split_words(pa.array([unpack.decompress(packed).decode()]), lower=True).hashes)

        for batch in batches:
            same = []
            for p, a, b in zip(*(batch.column(c).to_pylist() for c in ("b", "packed_a", "packed_b"))):
                if p != last:
                    last, pivot = p, elements(b)
                x = elements(a)
                common = len(np.intersect1d(x, pivot, assume_unique=True))
                same.append(100 * common >= percent * (len(x) + len(pivot) - common))
            found = batch.select(["component_a", "component_b"]).filter(pa.array(same, pa.bool_()))
            yield pa.RecordBatch.from_arrays(found.columns, ["a", "b"])

    return run


def _linked(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets (node, size, parity, bands) that share buckets."""
    buckets = sets.select(F.explode("bands").alias("bucket"), "node")
    shared = keep(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    # Documents that meet many others come first as pivots: most of a group links to its original.
    members = keep(shared.join(shared.groupBy("node").agg(F.sum("n").alias("met")), "node")
                   .join(sets.select("node", "size", "parity"), "node").drop("n"))
    texts = keep(map_arrow(docs.select("doc_id", "text"), _pack, "node long, packed binary")
                 .join(members.select("node").distinct(), "node", "semi").dropDuplicates(["node"]))
    known = keep(members.select("node", F.col("node").alias("component")).distinct())
    members, turn = members.withColumn("component", F.col("node")), 0
    while True:
        unsettled = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                   F.count("*").alias("n")).where("low != high").select("bucket", "n"))
        members = keep(members.join(unsettled, "bucket"))
        left = members.agg(F.sum("n")).first()[0]  # pairs within all these buckets
        if not left:
            return known
        # Buckets that stay unsettled get more pivots, the same ones in all buckets that share them.  Once
        # few pairs are left, every member is a pivot, which settles all.
        every = turn > 0 and left <= PAIRS_AT_ONCE
        slot = F.col("node") if every else F.pmod(F.xxhash64("node"), F.lit(8 ** max(0, turn - 2)))
        chosen = keep(members.groupBy("bucket", slot.alias("slot"))
                      .agg(F.max_by(F.struct("node", "component", "size", "parity"), F.struct("met", "node")).alias("pivot"))
                      .select("bucket", F.col("pivot.node").alias("b"), F.col("pivot.component").alias("component_b"),
                              F.col("pivot.size").alias("size_b"), F.col("pivot.parity").alias("parity_b")))
        pairs = (members.withColumnsRenamed({"node": "a", "component": "component_a", "size": "size_a", "parity": "parity_a"})
                 .join(chosen, "bucket").where((F.col("component_a") != F.col("component_b")) & _may_link(percent))
                 .where("a > b" if every else "true")
                 .select("a", "b", "component_a", "component_b").distinct())
        linked = keep(map_arrow(
            pairs.join(texts.withColumnsRenamed({"node": "a", "packed": "packed_a"}), "a")
            .join(texts.withColumnsRenamed({"node": "b", "packed": "packed_b"}), "b"),
            _confirm(percent), "a long, b long"))
        members = members.drop("n").join(chosen.select("bucket", F.col("b").alias("node")), ["bucket", "node"], "anti")
        turn += 1
        if linked.isEmpty():
            if every:
                return known
            continue
        merged = keep(connected_components(linked).select(
            F.col("node").alias("component"), F.col("component").alias("merged")))
        update = F.coalesce("merged", "component")
        known = keep(known.join(merged, "component", "left").select("node", update.alias("component")))
        if every:
            return known
        members = members.join(merged, "component", "left").withColumn("component", update).drop("merged")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of at least ``percent``
    similarity lead to, the document itself included.

    A to Z are folded.  Null texts and texts without words have no shingles and no links.  Rows
    with equal sets, repeated rows among them, are one node and cost no comparisons.
    """
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # smaller sets only link to equal ones
    sketched = keep(map_arrow(docs.select("doc_id", "text"), _sketches(least),
                              "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>"))
    sets = keep(sketched.where("n_shingles > 0").groupBy("set_a", "set_b")
                .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
                     F.first("parity").alias("parity")))
    linked = _linked(docs, sets, percent)
    classes = (sets.join(linked, "node", "left")
               .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    return (sketched.drop("bands", "parity").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, repeated rows among them: that with the smallest doc_id,
    rows without one last.  Rows have a stored key of their own, as ids may be missing or shared."""
    rows = keep(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")))
    groups = near_copies(rows.select(F.col("key").alias("doc_id"), "row.text"), percent)
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key"))["key"]
    kept = (groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
            .groupBy("component_id").agg(first.alias("key")).select("key"))
    return rows.join(kept, "key", "semi").select("row.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document at a similarity of 0.85, and which one to keep."""
    groups = near_copies(corpus_table(spark, folder, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
