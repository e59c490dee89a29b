"""Vectors and web archives against brute force on small rows made up for these tests."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fanledger.llm import archives, inner_products, near_vectors
from fanledger.llm.components import connected_components

BAD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]


def vectors(spark, x):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "label") for i, v in enumerate([*x, *BAD])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")


def test_near_vectors_find_nearly_all_links(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([centres[np.arange(300) % 6] + 0.3 * rng.normal(size=(300, 16)), rng.normal(size=(50, 16))])
    x = np.concatenate([x, x[:20]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    for most in (4000, 40):  # buckets whole and in parts
        monkeypatch.setattr(near_vectors, "MOST_IN_GROUP", most)
        got = near_vectors.near_vectors(vectors(spark, x)).toPandas().set_index("vec_id").sort_index()
        assert (got.n_links[:len(x)].to_numpy() <= links.sum(axis=1)).all()
        assert got.n_links.sum() >= 0.99 * links.sum()
        assert (got.n_links[len(x):] == 0).all() and (got.component_id[len(x):] == got.index[len(x):]).all()
    assert near_vectors.near_vectors(vectors(spark, x).limit(0)).count() == 0


def test_longer_vectors_leave_the_buckets_of_others_alone():
    x = np.random.default_rng(4).normal(size=(5, 16)).tolist()
    spread = near_vectors._spread(tables=4, rotations=2)

    def buckets(vectors):
        batch = pa.record_batch({"node": pa.array(range(len(vectors))), "vector": pa.array(vectors)})
        return [(r["node"], r["bucket"]) for b in spread(iter([batch])) for r in b.to_pylist() if r["node"] < 5]

    assert buckets(x) == buckets([*x, [1.0] * 17])


def test_largest_products_are_exact_with_ties(spark):
    x = np.random.default_rng(2).integers(-3, 4, (300, 16))
    x[:30] *= 4
    table = vectors(spark, x).withColumnRenamed("embedding", "vector")
    got = inner_products.largest_products(table, F.col("vec_id") % 20 == 0, k=7, rows_per_block=70, queries_per_block=4)
    full = np.concatenate([x, np.zeros((len(BAD), 16), int)])
    full[-1, :2] = [1, 2]
    ids = np.array([*range(300), 302, 306])
    expected = []
    for q in ids[ids % 20 == 0]:
        score = full[ids] @ full[q]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:7]
        expected += [(q, rank, ids[j], score[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert inner_products.largest_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_queries_are_asked_once_and_rows_without_id_left_out(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0]), (None, [9.0, 9.0])],
                                  "vec_id long, vector array<double>")
    got = inner_products.largest_products(table, F.col("vec_id") == 1, k=3)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 3.0), (1, 2, 3, 2.0)]


def test_revisits_are_described_by_the_page_they_name(spark, tmp_path):
    html = {5: "a" * 150, 3: "a" * 150, 9: "a" * 150, 4: "b" * 99, 6: "b" * 99}
    rows = [(i, "u", h) for i, h in html.items()] + [(None, "u", "a" * 150), (3, "u", "c" * 120), (7, "u", "c" * 120)]
    archives.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = archives.described_pages(archives.read_archive(spark, f"{tmp_path}/warc")).collect()

    def page(i, text, first=None):
        return (i, len(text), hashlib.sha256(text.encode()).hexdigest(), "response" if first is None else "revisit", first)

    expected = [page(3, "a" * 150), page(5, "a" * 150, 3), page(9, "a" * 150, 3), page(None, "a" * 150), page(4, "b" * 99),
                page(6, "b" * 99), page(3, "c" * 120), page(7, "c" * 120, 3)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_archives_survive_record_marks_in_payloads(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["x" * 200, fake * 3 + "tail", "WARC/1.0\r\n", None, "x" * 200, "WARC/1.0\r\nContent-Length: 1000000\r\n\r\n" + fake,
            "é" * 60 + fake, "short", "short", "", "\r\n\r\n" * 40]
    pages = spark.createDataFrame([(i, "u\r\nv", h, "extra") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, first string").coalesce(1)
    archives.write_archive(pages, f"{tmp_path}/warc")
    got = {r.page_id: r for r in archives.read_archive(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = b"" if i == 4 else (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i == 4 else ("response", None))
        assert got[i].stated_digest == hashlib.sha256((h or "").encode()).hexdigest()


def test_long_chains_form_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a != 150")
    got = connected_components(edges).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 151), (151, 150)]
