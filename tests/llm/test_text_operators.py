"""Text operators against brute force on small rows: nulls, empty and long texts, ties, repeated rows,
further columns and empty tables.  All texts, credentials among them, are made up for these tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fanledger.llm import credentials, language_model, mixing, near_copies, packing, quality, relatives, repeats, storage

SCHEMA = "doc_id long, text string, source string, row string, size string"


def words(rng, n):
    return [rng.choice("the of and alpha beta gamma delta word shift Über naïve long river stone".split())
            + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 50)
    texts = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(40)]
    for changes in (0, 1, 2, 4, 8, 30):  # copies from exact to distant
        copy = list(base)
        for at in rng.sample(range(300), changes):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 20) + passage + words(rng, 20)) for _ in range(3)]
    texts += [None, "", " \t\n", "one", "one", "One two", "no break", "same " * 120, "x" * 50_000, " ".join(words(rng, 9000))]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "extra", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_repeated_windows_are_removed(docs, rows, nothing):
    texts = {i: split(t) for i, t, *_ in rows}
    count = Counter(tuple(w[j:j + 35]) for w in texts.values() for j in range(len(w) - 34))
    expected = {}
    for i, w in texts.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected and sum(n for _, n, _ in got.values()) > 1000
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_copies_equal_all_pairs(docs, rows, nothing):
    sets = {}
    for i, t, *_ in rows:
        w = split(t, lower=True)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.drop_near_copies(docs, 85).columns == docs.columns
    assert near_copies.near_copies(nothing).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b"))
    rows = [(1, text), (1, text), (2, text + " more"), (2, other), (None, other), (None, other), (None, "alone"), (1, "clean")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(1, text), (2, other), (None, "alone"), (1, "clean")} and kept.count() == 4


def test_unlike_texts_that_share_buckets_take_few_jobs(spark):
    rng, common = random.Random(5), [f"w{i}" for i in range(200)]
    texts = [" ".join(f"own{i}x{k}" if k in rare else w for k, w in enumerate(common))
             for i in range(80) for rare in [set(rng.sample(range(200), 4))]]
    sc = spark.sparkContext
    sc.setJobGroup("unlike texts", "")
    groups = near_copies.near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), 95)
    jobs = len(sc.statusTracker().getJobIdsForGroup("unlike texts"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert groups.where("doc_id = component_id").count() == 80 and jobs <= 60, jobs


def test_unigram_scores_are_exact_and_states_help_unseen_texts(spark, docs, rows, nothing):
    trained = F.col("doc_id") % 2 == 0
    scores, _ = language_model.language_scores(docs, trained)
    tokens = {i: [*split(t, lower=True), None] for i, t, *_ in rows}
    count = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total = sum(count.values()) + 0.5 * (len(count) + 1)
    for r in scores.collect():
        assert r.n_tokens == len(tokens[r.doc_id]) and r.n_known == sum(count[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / total) for w in tokens[r.doc_id]))
    rng = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    two = spark.createDataFrame([(i, " ".join(rng.choices(tongues[i // 2 % 2], k=60)), None, None, None) for i in range(200)], SCHEMA)
    unseen = language_model.language_scores(two, trained)[0].where(~trained).agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > unseen[1] + 1000
    assert language_model.language_scores(nothing, trained)[0].count() == 0


def test_words_that_tasks_do_not_hold_learn_their_states(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HELD", 10)
    rng = random.Random(2)
    rows = []
    for i in range(400):  # few frequent words tell the two kinds of training text apart, none the others
        kind = "ab"[i // 2 % 2]
        often = [] if i % 2 else rng.choices([f"{kind}{j}" for j in range(3)], k=40)
        text = often + [f"{kind}rare{rng.randrange(60)}" for _ in range(30)]
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trained = F.col("doc_id") % 2 == 0
    learned = docs.where(trained)
    words = language_model.count_words(learned)
    assert 0 < len(words.hashes) <= 10
    model, rare = language_model.train_states(learned, words)
    assert rare.count() + len(words.hashes) == words.distinct - 1 == 126
    count = Counter(w for i, t in rows if i % 2 == 0 for w in t.split())
    assert sum(r.n for r in rare.collect()) + words.counts.sum() == sum(count.values())
    shares = [(r.n + 0.5) / words.total * np.array([r[s] for s in language_model.NAMES]) for r in rare.collect()]
    whole = words.shares()[:-1] @ model.factors[:-1] + sum(shares) + 0.5 / words.total * model.factors[-1]
    assert whole == pytest.approx(np.ones(language_model.STATES))
    gain = language_model.score_texts(docs, words, model, rare).where(~trained).agg(F.avg(F.col("score") - F.col("base_score"))).first()[0]
    assert gain > 5


def test_state_probabilities_add_up_to_one():
    shares = np.array([0.1, 0.5, 0.3, 0.1])
    rng = np.random.default_rng(0)
    states = language_model.STATES
    model = language_model.improved(np.ones(states), rng.random((states, states)), rng.random((4, states)) * 50, shares)
    pairs = [(a, b) for a in range(4) for b in range(4)]
    gain = language_model.forward(np.array(pairs).ravel(), np.arange(0, 33, 2), model)
    assert sum(math.exp(g) * shares[a] * shares[b] for g, (a, b) in zip(gain, pairs)) == pytest.approx(1)


def test_packing_covers_every_token_once(docs, rows, nothing):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, packing.default_ranks(), size=256, shard_chars=60_000).collect():
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for i, t, *_ in rows:
        assert sum((ids for _, ids in sorted(parts[i])), []) == coder.encode(t or "", add_special_tokens=False).ids + [1]
    full = 0
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
        full += at == 256
    assert full > 0.9 * len(places)
    assert packing.pack_documents(nothing, packing.default_ranks()).count() == 0


def test_neighbours_are_ranked_by_all_shared_words():
    own = [f"own{i}" for i in range(60)]
    texts = [" ".join(own + ["far", "near"]), *[" ".join(own)] * 2, *["far and wide"] * 20, "near", *["else"] * 90]
    index = packing.Neighbours(pa.array(texts))
    for open_ in (np.arange(len(texts)) > 0, np.arange(len(texts)) > 10):  # also after documents were closed
        assert list(index.ranked(0, open_)) == [i for i in (1, 2, 23, *range(3, 23)) if open_[i]]


def test_texts_without_characters_spread_over_shards(spark):
    empty = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "").alias("text"))
    packed = packing.pack_documents(empty, packing.default_ranks(), shard_chars=100_000)
    assert packed.count() == 20_000 and packed.select(F.shiftright("sequence_id", 32)).distinct().count() >= 4


def test_unused_memory_goes_back_to_the_system():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    pieces = [np.ones(8000) for _ in range(3000)]
    held = resident()
    pieces = pieces[-1:]  # the last piece keeps the others' memory from going back by itself
    storage.free_memory()
    assert held - resident() > 150_000_000 and len(pieces) == 1


def test_relatives_are_packed_from_the_same_shard(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(150)) for _ in range(400)]
    pairs = [(2 * i + j, f"{t} end{j}") for i, t in enumerate(texts) for j in range(2)]
    pairs += [(None, None), (None, ""), (5000, "two words"), (5000, "two words")]
    docs = spark.createDataFrame(pairs, "doc_id long, text string").repartition(3)
    dealt = relatives.deal_relatives(docs, 60_000).collect()
    assert len(dealt) == len(pairs)
    shard, sizes = {r.doc_id: r.shard for r in dealt}, Counter()
    for r in dealt:
        sizes[r.shard] += len(r.text or "")
    assert sum(shard[2 * i] == shard[2 * i + 1] for i in range(400)) >= 396
    assert len(sizes) >= 8 and max(sizes.values()) <= 120_000


def test_word_weights_count_every_text(spark):
    texts = [None, *[f"Common common w{i}" for i in range(2500)], "common " * 20_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = relatives.bucket_counts(docs)
    word = relatives.word_counts(pa.array(["common"]))[1]
    assert found[word % relatives.BUCKETS].tolist() == [2501] == [found.max()]


def test_word_cache_agrees_on_odd_spacing():
    with open(packing.default_ranks(), "rb") as file:
        coder = packing.TokenIds(file.read(), most=3)
    for text in ("a  b", "a\n  b", " x ", "a \n b  ", "  ", "\n ", "don't 's", "a   b  c ", "  a", "a　  b"):
        assert coder.encode(text) == coder.plain(text)
        coder.learn([text])
        assert coder.encode(text) == coder.plain(text)


def test_texts_encoded_together_keep_their_own_tokens():
    with open(packing.default_ranks(), "rb") as file:
        coder = packing.TokenIds(file.read())
    texts = ["a b ", " b a", None, "", " ", "x", "é é", "a\n  b", "\u3000 a b", "b\x1f \x1fa", "a b c d e f"]
    for block in (1, 4, 1000):
        assert coder.encode_all(pa.array(texts), block) == [coder.plain(t or "") for t in texts]


def test_quality_learns_from_labels(spark, nothing):
    rng = random.Random(2)
    texts = [" ".join(w + ("$$$" if i % 4 == 0 else "") for w in words(rng, 80)) for i in range(400)]
    texts[3:6] = [None, "", "w"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, None if i % 50 == 1 else int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scored = docs.where("doc_id >= 300").withColumn("score", quality.quality_score("text", model))
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in scored.collect())
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.train_quality(nothing, labels) is None


def test_secrets_are_found_and_masked(spark, nothing):
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=n))
    rows = [(i, f"é identifier_of_something password = \"{draw(24)}\" and plain words only", None, None, None) for i in range(60)]
    odd = draw(40)
    rows += [(100, f"left {odd} right", None, None, None), (101, None, None, None, None), (102, "", None, None, None),
             (103, "token=short AKIA" + "Q" * 12 + " " + "0a" * 16, None, None, None),
             (104, "an_ordinary_identifier_of_many_words", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    listing = credentials._listing("spans").alias("s")
    got = {r.doc_id: r.s for r in credentials.find_secrets(docs).select("doc_id", listing).collect()}
    assert got[100] == "random:5:45" and got[101] == got[102] == got[104] == ""
    assert got[103] == "access:12:28,hex:29:61" and got[0].startswith("assign:26:")
    masked = credentials.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert masked.where("doc_id = 100").first().text == "left [secret] right"
    assert credentials.find_secrets(nothing).count() == 0
    # Made-up secrets in rows without an id and in different texts of one id.
    texts = [(None, f"password = {draw(24)} a"), (None, "plain b"), (7, f"some words, then token = {draw(24)} c"),
             (7, f"secret: {draw(24)} and the other words d"), (7, "plain words that have to stay as they are e")]
    masked = credentials.mask_secrets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r.text for r in masked.collect()) == sorted([
        "[secret] a", "plain b", "some words, then [secret] c", "[secret] and the other words d", texts[4][1]])


def test_secrets_are_counted_by_pattern(spark, tmp_path):
    # Made-up credentials, several of a kind in one text.
    texts = ["token = abcdefgh1 password: abcdefgh2 secret=short", "0a" * 16 + " AKIA" + "Q" * 12 + " " + "1b" * 16, "plain", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in credentials.secret_spans(spark, str(tmp_path)).collect()}
    assert [(found[i].n_assign, found[i].n_access, found[i].n_hex) for i in range(4)] == [(2, 0, 0), (0, 1, 2), (0, 0, 0), (0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:17,assign:18:37").hexdigest()
    values = credentials.scan_patterns(spark.read.parquet(f"{tmp_path}/documents.parquet")).where("doc_id = 0").first().secrets
    assert values == ["abcdefgh1", "abcdefgh2"]


def test_mix_meets_its_targets(docs, nothing):
    assert mixing.source_targets([100, 100, 10], [1, 2, 3], 3) == [60, 120, 30]
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.apply_mixture(sized, mixing.mixture_plan(sized)).cache()
    assert mixed.where("taken > 3 * size").count() == 0 and mixed.count() == docs.count()
    # Documents are taken whole, so a source may miss its target by half of one document.
    assert mixed.where("size > 0 and taken % size != 0").count() == 0
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                         F.max("size").alias("most")).collect():
        assert abs(r.taken - r.target) <= r.most / 2 + 1
    corpus = mixing.mix_documents(docs)
    assert corpus.columns == docs.columns
    assert corpus.agg(F.sum(mixing.word_count("text"))).first()[0] == mixed.agg(F.sum("taken")).first()[0]
    texts = {r.text for r in docs.collect()}
    assert all(r.text in texts for r in corpus.collect())
    assert mixing.mix_documents(nothing).count() == 0


def test_digests_are_of_the_kept_text(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(50))
    spark.createDataFrame([(1, text + " tail"), (2, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in repeats.repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"tail").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_parity_bits_never_overstate_differences():
    rng = np.random.default_rng(3)
    for size, changed in [(1, 1), (40, 0), (40, 5), (600, 90), (5000, 4000)]:
        a = rng.integers(0, 2**64, size, dtype=np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 2**64, changed // 2, dtype=np.uint64)])
        bits = (near_copies.parity(a) ^ near_copies.parity(b)).view(np.uint8)
        assert np.unpackbits(bits).sum() <= len(np.setxor1d(a, b))
