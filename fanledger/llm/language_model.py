"""A hidden Markov language model over the words of a corpus.

Every word has a smoothed unigram probability, learned from its count in all training texts.  In
a hidden state each word and the end of a text are more or less likely than that by a factor; the
factors and the moves between states are trained with Baum-Welch.  Tasks hold the factors of the
most frequent words; those of all others are rows of a table that meet their texts in a join.  A text's probability is the exact sum over all state sequences, by the scaled
forward recursion.  In every state the probabilities of all words, one unknown word and the end
add up to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.llm.quality import in_fold
from fanledger.llm.storage import corpus_table, keep, map_arrow
from fanledger.llm.words import split_words, text_blocks

STATES, HELD = 6, 1 << 18  # states, and most words that tasks are sent
NAMES = [f"s{i}" for i in range(STATES)]
STRETCH = 512
END = 0


@dataclass
class Vocabulary:
    """Counts of the most frequent words, ordered by hash, and the totals of all words."""

    hashes: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray  # 1 to n for the words held, n + 1 for others
    texts: int
    tokens: int
    distinct: int

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    def shares(self) -> np.ndarray:
        """Unigram probability of the end, of each word held, and of the rest."""
        out = np.zeros(len(self.kinds) + 2)
        out[END] = (self.texts + 0.5) / self.total
        out[self.kinds] = (self.counts + 0.5) / self.total
        out[-1] = max(1 - out[:-1].sum(), 0.5 / self.total)
        return out

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not held here) and kind of words."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        held = self.hashes[at] == hashes
        return np.where(held, self.counts[at], 0), np.where(held, self.kinds[at], self.kinds.max() + 1)


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    factors: np.ndarray


def _columns(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences ordered by falling length, and how many reach each position."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")


def forward(kinds: np.ndarray, first: np.ndarray, model: Model, kept: list | None = None) -> np.ndarray:
    """Natural log of what the states add to each sequence's unigram probability."""
    order, active = _columns(np.diff(first))
    begin, out = first[:-1][order], np.zeros(len(order))
    state = None
    for t, n in enumerate(active):
        ahead = np.broadcast_to(model.start, (n, STATES)) if state is None else state[:n] @ model.moves
        state = ahead * model.factors[kinds[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        out[:n] += np.log(scale)
        if kept is not None:
            kept.append((state, scale))
    result = np.zeros(len(order))
    result[order] = out
    return result


def expected_counts(kinds: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (one row per kind) of the sequences."""
    kept: list = []
    forward(kinds, first, model, kept)
    order, active = _columns(np.diff(first))
    begin, moves = first[:-1][order], np.zeros((STATES, STATES))
    posterior = np.zeros((len(kinds), STATES))
    back = np.ones((0, STATES))
    for t in range(len(active) - 1, -1, -1):
        n, (state, scale) = active[t], kept[t]
        if t + 1 < len(active):
            m = active[t + 1]
            later = model.factors[kinds[begin[:m] + t + 1]] * back / kept[t + 1][1][:, None]
            moves += state[:m].T @ later
            back = np.concatenate([later @ model.moves.T, np.ones((n - m, STATES))])
        else:
            back = np.ones((n, STATES))
        posterior[begin[:n] + t] = state * back
    emitted = np.stack([np.bincount(kinds, posterior[:, s], len(model.factors)) for s in range(STATES)], axis=1)
    return posterior[first[:-1]].sum(axis=0), moves * model.moves, emitted


def improved(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray, shares: np.ndarray) -> Model:
    """The model that expected counts lead to, lightly smoothed towards the unigram model."""
    size = emitted.sum(axis=0) + 1e-9
    part = size / size.sum()
    factors = (emitted + 2 * part) / ((emitted.sum(axis=1, keepdims=True) + 2) * part)
    factors /= shares @ factors
    moves = moves + 0.1
    return Model((start + 0.1) / (start + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True), factors)


def _sequences(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds of all tokens with an end after each text, the texts' first tokens, and counts."""
    split = split_words(texts, lower=True)
    counts, kinds = words.find(split.hashes)
    ends = split.first[1:]
    return (np.insert(kinds, ends, END), split.first + np.arange(len(split.first)), np.insert(counts, ends, words.texts))


def _with_rare(batch: pa.RecordBatch, words: Vocabulary, model: Model) -> tuple:
    """As ``_sequences``, and the block's words that are not held, with a model that has a row for
    each of them after its own: the factors listed with the texts, or those of unknown words."""
    split = split_words(batch.column("text"), lower=True)
    counts, kinds = words.find(split.hashes)
    others = counts == 0
    rare, name = np.unique(split.hashes[others], return_inverse=True)
    found, factors = np.zeros(len(rare), dtype=np.int64), np.repeat(model.factors[-1:], len(rare), axis=0)
    if "rare" in batch.schema.names:
        listed = batch.column("rare").flatten()
        at = np.searchsorted(rare, listed.field("word").to_numpy().view(np.uint64))
        found[at] = listed.field("n").to_numpy()
        factors[at] = np.column_stack([listed.field(s).to_numpy() for s in NAMES])
    counts[others], kinds[others] = found[name], len(model.factors) + name
    ends = split.first[1:]
    return (np.insert(kinds, ends, END), split.first + np.arange(len(split.first)), np.insert(counts, ends, words.texts),
            rare, Model(model.start, model.moves, np.concatenate([model.factors, factors])))


def list_rare(docs: DataFrame, words: Vocabulary, rare: DataFrame) -> DataFrame:
    """``docs`` with the counts and factors of each text's words that tasks do not hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            split = split_words(batch.column("text"), lower=True)
            others = np.flatnonzero(words.find(split.hashes)[0] == 0)
            owner = np.searchsorted(split.first, others, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("text_hash").take(pa.array(owner)),
                                              pa.array(split.hashes[others].view(np.int64))], ["h", "word"])

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    lists = (map_arrow(hashed.select("text_hash", "text"), run, "h long, word long").distinct().join(rare, "word")
             .groupBy("h").agg(F.collect_list(F.struct("word", "n", *NAMES)).alias("rare")))
    return hashed.join(lists, F.col("text_hash") == F.col("h"), "left").drop("h", "text_hash")


def _stretches(first: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([first, *[np.arange(a, b, STRETCH) for a, b in zip(first[:-1], first[1:])]]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        words, counts = np.unique(split_words(batch.column("text"), lower=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def count_words(docs: DataFrame) -> Vocabulary:
    """Totals of all words, and counts of the part of them that tasks hold in memory."""
    counts = keep(map_arrow(docs.select("text"), _count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    texts = docs.count()
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # The most frequent words, from whole levels of frequency, so that nothing has to be sorted.
    level = F.floor(F.log2("n") * 16)
    held, least = 0, math.inf
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += r["count"]
        if held > HELD:
            break
        least = r.level
    top = counts.where(level >= F.lit(least)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    hashes = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    kinds = np.arange(1, len(hashes) + 1)
    return Vocabulary(hashes[order], top.column("n").to_numpy()[order], kinds[order], texts,
                      tokens + texts, distinct + (texts > 0))


def rare_factors(sums: DataFrame, words: Vocabulary, model: Model, part: np.ndarray) -> tuple[Model, DataFrame]:
    """Factors of the words that tasks do not hold, from their expected counts ``sums``, smoothed
    towards what such words have in common; and the model scaled so that all words add up to 1.
    A word's expected counts add up to its count."""
    own = F.lit(0.0) + sum((F.col(s) for s in NAMES), F.lit(0.0))
    raw = sums.select("word", F.round(own).cast("bigint").alias("n"), *[
        ((F.col(s) + float(2 * p * c)) / ((own + 2) * float(p))).alias(s) for s, p, c in zip(NAMES, part, model.factors[-1])])
    total = raw.agg(*[F.coalesce(F.sum((F.col("n") + 0.5) / words.total * F.col(s)), F.lit(0.0)) for s in NAMES]).first()
    shares = words.shares()
    scale = shares[:-1] @ model.factors[:-1] + np.array(total) + 0.5 / words.total * model.factors[-1]
    return (Model(model.start, model.moves, model.factors / scale),
            raw.select("word", "n", *[(F.col(s) / float(z)).alias(s) for s, z in zip(NAMES, scale)]))


def train_states(docs: DataFrame, words: Vocabulary, passes: int = 2, first_texts: int = 2000,
                 first_passes: int = 15) -> tuple[Model, DataFrame]:
    """Baum-Welch over all texts, ``passes`` times: the model, and a table of the factors of all
    words that tasks do not hold.

    It starts from a model fitted to about ``first_texts`` texts of up to 100,000 characters,
    chosen by hash.  For training, long texts are cut into stretches of 512 tokens.
    """
    shares, rng = words.shares(), np.random.default_rng(7)
    sample = (docs.where("length(text) <= 100000").orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_texts)
              .select("text").toArrow().column("text").combine_chunks())
    factors = rng.gamma(2.0, 0.5, (len(shares), STATES))
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / (STATES - 1)), factors / (shares @ factors))
    np.fill_diagonal(model.moves, 0.98)
    if len(sample):
        kinds, first, _ = _sequences(sample, words)
        for _ in range(first_passes):
            model = improved(*expected_counts(kinds, _stretches(first), model), shares)

    def expect(current: Model):
        def rows(numbers: np.ndarray, hashes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array(numbers.astype(np.int32)), pa.array(hashes.view(np.int64)),
                *[pa.array(np.ascontiguousarray(sums[:, s], dtype=np.float32)) for s in range(STATES)]], ["row", "word", *NAMES])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(shares) + STATES + 1, STATES))
            for batch in text_blocks(batches, limit=2 << 20):
                kinds, first, _, rare, model = _with_rare(batch, words, current)
                start, moves, emitted = expected_counts(kinds, _stretches(first), model)
                own, others = emitted[:len(shares)], emitted[len(shares):]
                own[-1] += others.sum(axis=0)
                total += np.concatenate([own, moves, start[None]])
                yield rows(np.full(len(rare), -1), rare, others)
            some = np.flatnonzero(total.any(axis=1))
            yield rows(some, np.zeros(len(some), np.int64), total[some])
        return run

    rare = None
    for _ in range(passes):
        texts = docs.select("text") if rare is None else list_rare(docs.select("text"), words, rare)
        sums = keep(map_arrow(texts, expect(model), "row int, word long, " + ", ".join(f"{n} float" for n in NAMES))
                    .groupBy("row", "word").agg(*[F.sum(n).alias(n) for n in NAMES]))
        held = sums.where("row >= 0").toArrow()
        rows = np.zeros((len(shares) + STATES + 1, STATES))
        rows[held.column("row").to_numpy()] = np.column_stack([held.column(n).to_numpy() for n in NAMES])
        emitted = rows[:len(shares)]
        model = improved(rows[-1], rows[-1 - STATES:-1], emitted, shares)
        size = emitted.sum(axis=0) + 1e-9
        model, rare = rare_factors(sums.where("row < 0").drop("row"), words, model, size / size.sum())
    return model, rare


def score_texts(docs: DataFrame, words: Vocabulary, model: Model, rare: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (unigram) and score: log10 probabilities of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            kinds, first, counts, _, block_model = _with_rare(batch, words, model)
            base = np.add.reduceat(np.log10((counts + 0.5) / words.total), first[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), first[:-1])),
                 pa.array(base), pa.array(base + forward(kinds, first, block_model) / np.log(10))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return map_arrow(list_rare(docs, words, rare), run,
                     "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_scores(docs: DataFrame, training: Column) -> tuple[DataFrame, Vocabulary]:
    """Scores of all documents by a model of those that ``training`` selects.

    A to Z are folded.  A null text is an empty one: only its end is scored.  Without training
    texts every token counts as unknown.
    """
    docs = docs.select("doc_id", "text")
    learned = docs.where(training)
    words = count_words(learned)
    return score_texts(docs, words, *train_states(learned, words)), words


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the documents is not learned from."""
    held_out = in_fold("doc_id", 5, 1)
    scores, words = language_scores(corpus_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(words.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
