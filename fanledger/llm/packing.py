"""Packing documents into training sequences with their lexical neighbours.

Documents are dealt into shards of bounded size, relatives to the same one.  Each shard holds a BM25 inverted index of its
documents.  A sequence starts with a document not used yet and is filled with the unused
documents that score best against it; the last one is cut where the sequence is full, and its
rest starts the next sequence.  So only the last sequence of a shard has room left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.relatives import deal_relatives, row_size, word_counts
from fanledger.llm.storage import corpus_table, free_memory, ship_package
from fanledger.llm.words import text_blocks

# How the vocabulary splits text before merging bytes; part of the tokenizer's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _edged(words: pa.Array) -> np.ndarray:
    """Which words are empty, or begin or end with white space."""
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    out = ends[1:] == ends[:-1]
    full = np.flatnonzero(~out)
    # Other characters than ASCII's visible ones are looked at one by one.
    first, last = data[ends[full]], data[ends[full + 1] - 1]
    unsure = full[(first <= 32) | (first > 127) | (last <= 32) | (last > 127)]
    out[unsure] = [w != w.strip() for w in words.take(pa.array(unsure)).to_numpy(zero_copy_only=False).tolist()]
    return out


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers, each distinct word encoded once.

    Text may be cut before a space without changing its tokens unless the space stands between
    other white space; texts with such a place are encoded in one go.
    """

    def __init__(self, ranks: bytes, most: int = 300_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(a): int(b) for a, b in pairs}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks=tokens)
        self.most = most
        self.spaced = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in tokens.items() if token[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        # Word i, after a space, has the ids from first[i] to first[i + 1]; it is edged if white space may touch the next.
        self.words, self.ids = pa.array([], pa.large_string()), np.zeros(0, "<u4")
        self.first, self.edged = np.zeros(1, np.int64), np.zeros(0, bool)

    def plain(self, text: str) -> bytes:
        return self.coder.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()

    def learn(self, texts: list[str] | pa.Array) -> None:
        """Remember the words of some texts, encoding all new ones at once.  Earlier words are
        forgotten when there would be more than ``most``."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        self._learn_words(pc.split_pattern(texts, " ").flatten().unique())

    def _learn_words(self, words: pa.Array) -> None:
        new = words.filter(pc.invert(pc.is_in(words, self.words))) if len(self.words) else words
        if len(self.words) + len(new) > self.most:
            self.forget()
            new = words
        edged = _edged(new)
        inner, others = new.filter(pa.array(~edged)), new.filter(pa.array(edged))
        # The coder gets some words at a time, each after a space.
        parts = (inner.slice(at, 20_000).to_numpy(zero_copy_only=False).tolist() for at in range(0, len(inner), 20_000))
        ids = np.frombuffer(b"".join([self.plain(" " + " ".join(part)) for part in parts]), "<u4")
        other_ids = [self.plain(" " + word) for word in others.to_pylist()]
        # Only the first token of an inner word begins with a space.
        counts = np.concatenate([np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))[:len(inner)],
                                 np.array([len(x) // 4 for x in other_ids], dtype=np.int64)])
        self.words = pa.concat_arrays([self.words, inner, others])
        self.ids = np.concatenate([self.ids, ids, np.frombuffer(b"".join(other_ids), "<u4")])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.edged = np.concatenate([self.edged, np.sort(edged)])

    def encode_all(self, texts: pa.Array, block: int = 1 << 18) -> list[bytes]:
        """The ids of every text; a null text has none.  About ``block`` words are looked up at a time."""
        texts = texts.cast(pa.large_string()).fill_null("")
        lists = pc.split_pattern(texts, " ")
        first, words = lists.offsets.to_numpy(), lists.flatten().dictionary_encode()
        del lists
        self._learn_words(words.dictionary)
        word = pc.index_in(words.dictionary, self.words).to_numpy()[words.indices.to_numpy()]
        edged, out = self.edged[word], []
        touching = edged[:-1] & edged[1:]
        touching[first[1:-1] - 1] = False  # words of different texts
        whole = np.zeros(len(texts), dtype=bool)
        whole[np.searchsorted(first, np.flatnonzero(touching), side="right") - 1] = True
        starts = words.dictionary.take(words.indices.take(pa.array(first[:-1]))).to_pylist()
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(first, first[at] + block, side="right")) - 1)
            some, edges = word[first[at]:first[stop]], first[at:stop + 1] - first[at]
            begin = self.first[some]
            count = self.first[some + 1] - begin
            count[edges[:-1]] = 0  # no space stands before a text's first word
            upto = np.append(0, np.cumsum(count))
            ids = self.ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])].tobytes()
            ends = (4 * upto[edges]).tolist()
            out += [self.plain(texts[i].as_py()) if whole[i] else self.plain(starts[i]) + ids[a:b]
                    for i, a, b in zip(range(at, stop), ends[:-1], ends[1:])]
            at = stop
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0]


@lru_cache(maxsize=1)
def token_ids(ranks: bytes) -> TokenIds:
    """The coder of a vocabulary, made once per Python worker."""
    return TokenIds(ranks)


class Neighbours:
    """BM25 index over the words of some texts.  A document asks with all its words."""

    def __init__(self, texts: pa.Array, k1: float = 1.2, b: float = 0.75):
        self.n = n = len(texts)
        # A shard has millions of words, so they are counted a few texts at a time.
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for at in range(0, n, 128):
            doc, word, count, length = word_counts(texts.slice(at, 128), bits=8)
            parts.append(((doc + at).astype(np.int32), word, count.astype(np.int32), length))
        doc, word, count, length = map(np.concatenate, zip(*parts))
        del parts
        order = np.argsort(word, kind="stable").astype(np.int32)
        word, doc, count = word[order], doc[order], count[order]
        del order
        term = np.cumsum(np.diff(word, prepend=word[:1]) != 0, dtype=np.int32)
        del word
        found = np.bincount(term)
        norm = k1 * (1 - b + b * length / max(length.mean(), 1)) if n else length
        shared = found[term] > 1  # a word of one document leads nowhere
        term, doc, count = term[shared], doc[shared], count[shared]
        weight = np.log1p((n - found + 0.5) / (found + 0.5))[term] * count * (k1 + 1) / (count + norm[doc])
        del count, shared
        order = np.argsort(doc, kind="stable")
        self.asks, self.own = term[order], np.searchsorted(doc[order], np.arange(n + 1))
        # Common words have a row of weights for all documents, others a list.  Weights are rounded so that
        # 32-bit sums are exact, and equal texts score the same.
        common = found >= max(n / 10, 2)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(common), n), dtype=np.float32)
        dense = common[term]
        self.rows[self.row[term[dense]], doc[dense]] = np.rint(weight[dense] * 4096) / 4096
        self.doc, self.weight = doc[~dense].astype(np.int64), weight[~dense]
        self.first = np.searchsorted(term[~dense], np.arange(len(found) + 1))
        self.left = np.arange(n)  # the documents still listed, which rows and lists number from 0

    def scores(self, i: int) -> np.ndarray:
        """How well each document still listed matches document ``i``."""
        terms = self.asks[self.own[i]:self.own[i + 1]]
        row = self.row[terms]
        asked = np.zeros(len(self.rows), dtype=np.float32)
        asked[row[row >= 0]] = 1
        begin = self.first[terms]
        count = self.first[terms + 1] - begin
        before = np.cumsum(count) - count
        at = np.repeat(begin - before, count) + np.arange(count.sum())
        return np.bincount(self.doc[at], self.weight[at], minlength=len(self.left)) + asked @ self.rows

    def ranked(self, i: int, open_: np.ndarray) -> Iterator[int]:
        """The open documents that share words with document ``i``, best first."""
        stay = open_[self.left]
        if np.count_nonzero(stay) < 0.9 * len(stay):  # closed documents leave the lists, so that later sums are shorter
            listed = stay[self.doc]
            self.first = np.concatenate([[0], np.cumsum(listed)])[self.first]
            self.doc, self.weight = (np.cumsum(stay) - 1)[self.doc[listed]], self.weight[listed]
            self.rows, self.left, stay = self.rows[:, stay], self.left[stay], stay[stay]
        scores = self.scores(i)
        best = np.flatnonzero((scores > 0) & stay)
        for most in (50, len(best)):  # few are needed as a rule
            if len(best) > most:
                top = scores[best] >= np.partition(scores[best], -most)[-most]
                some, best = best[top], best[~top]
            else:
                some, best = best, best[:0]
            yield from self.left[some[np.argsort(-scores[some], kind="stable")]].tolist()


def fill_sequences(lengths: np.ndarray, index: Neighbours, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that cover all documents."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    open_ = lengths > 0
    sequence, seed = 0, 0
    cut = None
    while True:
        while seed < len(lengths) and not open_[seed]:
            seed += 1
        if seed == len(lengths):
            return
        current, room, ranked = seed if cut is None else cut, size, None
        first, cut = current, None
        while room:
            piece = min(room, int(lengths[current] - taken[current]))
            yield current, int(taken[current]), piece, sequence, size - room
            taken[current] += piece
            room -= piece
            if taken[current] < lengths[current]:
                cut = current
                break
            open_[current] = False
            if not room:
                break
            if ranked is None:
                ranked = index.ranked(first, open_.copy())
            current = next(ranked, None)
            if current is None:  # no relative is left: go on in order
                rest = np.flatnonzero(open_[seed:])
                if not len(rest):
                    break
                current = seed + int(rest[0])
        sequence += 1


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 1,
                   shard_chars: int = 12_000_000) -> DataFrame:
    """Pieces of documents, each with its token ids and its place in a sequence of ``size`` ids.

    Every document is its ids followed by ``end_id``; a null or empty text is that id alone.
    Each id lies in exactly one piece, and pieces fill a sequence without gaps from 0.  Repeated
    rows are packed each.  Shards hold about ``shard_chars`` characters, so their number grows
    with the corpus.
    """
    ship_package(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    chars = docs.agg(F.sum(row_size())).first()[0] or 0

    def pack(shard: pa.Table) -> pa.Table:
        free_memory()  # of the worker's earlier tasks
        shard = shard.combine_chunks().sort_by("doc_id")
        texts = shard.column("text").combine_chunks()
        end = np.array([end_id], dtype="<u4").tobytes()
        coder = token_ids(ranks)
        ids = [x + end for block in text_blocks(shard.select(["text"]).to_batches()) for x in coder.encode_all(block.column("text"))]
        coder.forget()  # words take more memory than time to learn again
        free_memory()
        index = Neighbours(texts)
        free_memory()
        lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        pieces = list(fill_sequences(lengths, index, size))
        del index
        doc, start, length, sequence, offset = (np.array(c, dtype=np.int64) for c in zip(*pieces))
        base = shard.column("shard")[0].as_py() << 32
        table = pa.table({
            "doc_id": shard.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": lengths[doc], "sequence_id": base + sequence, "offset": offset})
        del shard, texts, ids, pieces, doc, start, length, sequence, offset
        free_memory()  # the worker may wait long for its next task
        return table

    docs = docs.select("doc_id", "text")
    dealt = docs.withColumn("shard", F.lit(0).cast("bigint")) if chars < shard_chars else deal_relatives(docs, shard_chars)
    return dealt.groupBy("shard").applyInArrow(pack, PIECES)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of
    its token ids."""
    pieces = pack_documents(corpus_table(spark, folder, "documents"), default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
