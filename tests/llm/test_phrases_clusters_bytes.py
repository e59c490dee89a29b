"""Collocations, clusters and repeated byte strings against brute force on small rows: nulls, empty and
long texts, ties, repeated rows, clashing column names and empty tables.  All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from fanledger.llm import byte_repeats, clusters, collocations

SCHEMA = "doc_id long, text string, lang string, w1 string, row string, phrase string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)

    def prose(n):
        return " ".join(rng.choice("the of New York city a b Über straße".split()) + rng.choice(["", "", ",", ".\n", "\t"])
                        for _ in range(n))

    passage, longer = prose(60), prose(150)
    texts = [prose(rng.randrange(1, 120)) for _ in range(30)]
    texts += [prose(rng.randrange(9)) + passage + prose(rng.randrange(30)) for _ in range(6)]
    texts += [longer, longer, longer[:400] + "é" + longer[400:], longer[7:], "x" + longer[:-3]]
    texts += [None, "", " \t\n", "...", "one", "z" * 900, "ab" * 150 + "c", "same words " * 60, prose(4000)]
    out = [(i, t, None if i % 9 == 0 else f"l{i % 2}", "clash", "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[31], (None, texts[32], "l1", None, None, None), (3, longer, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def removed(texts, window):
    count = Counter(t[j:j + window] for t in texts for j in range(len(t) - window + 1))
    for t in texts:
        gone = bytearray(len(t))
        for j in range(len(t) - window + 1):
            if count[t[j:j + window]] > 1:
                gone[j:j + window] = b"\1" * window
        yield (bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))))


@pytest.mark.parametrize("window", [200, 96])
def test_repeated_bytes_are_removed(docs, rows, window):
    expected = Counter((r[0], *found) for r, found in zip(rows, removed([(r[1] or "").encode() for r in rows], window)))
    got = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
                  for r in byte_repeats.remove_byte_repeats(docs, window).collect())
    assert got == expected and sum(r[3] for r in got) > 5000
    assert byte_repeats.remove_byte_repeats(docs.where("false")).count() == 0


def stored_bytes(spark):
    """What shuffles and checkpoints of the session hold on disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(files.apply(i).length() for i in range(files.size())) + sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())


def test_repeated_bytes_take_little_disk(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    texts = [" ".join([*rng.choices(words, k=150), passages[i % 300], *rng.choices(words, k=150)]) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = stored_bytes(spark)
    assert byte_repeats.remove_byte_repeats(docs).where("n_removed >= 300").count() == len(texts)
    assert stored_bytes(spark) - before < 2.5 * sum(map(len, texts))


def test_index_levels_find_what_arrives_twice_and_stay_few():
    rng, family, seen = np.random.default_rng(3), byte_repeats.IndexFamily(), Counter()
    for _ in range(200):
        batch = np.unique(rng.integers(0, 40_000, 100))
        seen.update(batch.tolist())
        family.add(batch)
    assert family.seen_twice.tolist() == sorted(k for k, n in seen.items() if n > 1)
    assert len(family.levels) <= 9
    assert [len(x) for x in family.levels] == sorted((len(x) for x in family.levels), reverse=True)


def best_phrases(rows, longest, least, top):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            found[lang].update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        many = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in many.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 50 * f[p[i:i + k]]}
        scored = []
        for p, a in many.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 7), (2, 2, 40)])
def test_phrases_equal_separate_counts(docs, rows, longest, least, top):
    got = [tuple(r) for r in collocations.collocations(docs, longest, least, top=top).collect()]
    assert sorted(got) == sorted(best_phrases(rows, longest, least, top)) and len(got) > 10
    assert collocations.collocations(docs.where("false")).count() == 0


def test_rare_phrases_take_little_disk(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(["new york city", *rng.choices(words, k=300)]) for _ in range(1500)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    before = stored_bytes(spark)
    assert collocations.collocations(docs).where("phrase = 'new york city' and a = 1500").count() == 1
    assert stored_bytes(spark) - before < 2 * sum(map(len, texts))


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 5_000_000_029, 7_000_000_001
    scores = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations.score("a", "l", "r"))
    assert scores.first()[0] == 10**6 * a * a // (left * right)


def clustered(vectors, k, rounds):
    ids = sorted(range(len(vectors)), key=lambda i: (vectors[i][0] is None, hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest(), vectors[i][1]))
    x = np.array([v for _, v in vectors])
    centroids = x[ids[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[own == i].sum(axis=0) // (own == i).sum() if (own == i).any() else c
                                  for i, c in enumerate(centroids)])
    least = distance.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return Counter((v[0], int(c), int(d), int(least[own == c].sum()), int(least.sum()), digests[c])
                   for v, c, d in zip(vectors, own, least))


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    near = [(i, v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (300, 6)))]  # many ties
    far = [(1000 + i, (v * 20_000_000).tolist()) for i, v in enumerate(rng.integers(-3, 4, (20, 6)))]
    vectors = near + far + near[:5] + [(None, [1, 1, 1, 1, 1, 1])]
    table = spark.createDataFrame([(*v, "clash") for v in vectors], "vec_id long, vector array<long>, cluster string")
    assert Counter(map(tuple, clusters.cluster(table, k=12, rounds=3).collect())) == clustered(vectors, 12, 3)
    few = table.where("vec_id < 4").dropDuplicates(["vec_id"])
    assert {r.distance for r in clusters.cluster(few, k=12).collect()} == {0}
    assert clusters.cluster(table.where("false")).count() == 0


def test_unusable_embeddings_are_left_out(spark, tmp_path):
    nan, good = float("nan"), [0.5] * 4
    rows = [(1, good), (2, None), (3, [nan, 1.0, 1.0, 1.0]), (4, [1.0]), (5, [None, 1.0, 1.0, 1.0]), (6, [1e30] * 4), (7, good)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r.vec_id for r in clusters.embedding_clusters(spark, str(tmp_path), width=4).collect()} == {1, 7}
