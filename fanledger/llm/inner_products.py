"""Exact search for the largest inner products.

Vectors are rotated so that the directions in which they vary most come first.  Every query first
scans the longest vectors, which gives it a score to beat.  The rest is searched in blocks by
falling length: after each stretch of coordinates the score so far plus the product of the two
remaining lengths bounds the final score (Cauchy-Schwarz), and vectors that no query of the block
can use any more are dropped.  What is left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.llm.near_vectors import matrix, usable
from fanledger.llm.storage import corpus_table, keep, map_arrow, ship_package

LONGEST = 4096


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from the width x width sums of products
    that Spark adds up."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "s"])

    sums = map_arrow(vectors.select("vector"), products, "cell long, s double").groupBy("cell").agg(F.sum("s").alias("s"))
    gram = np.zeros(width * width)
    for r in sums.collect():
        gram[r.cell] = r.s
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def search_block(queries: np.ndarray, query_ids: np.ndarray, to_beat: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, row index, score) with the ``k`` best rows of each query among them.

    ``to_beat`` is a score that ``k`` rows are known to reach; lower ones are left out, and it rises
    as better rows are found.
    """
    order = np.argsort(-(rows * rows).sum(axis=1), kind="stable")
    turned, asked = rows[order] @ axes, queries @ axes
    width, to_beat = rows.shape[1], to_beat.copy()
    stops = sorted({max(1, width // 4), max(1, width // 2), max(1, 3 * width // 4), width})

    def rest(m: np.ndarray, stop: int) -> np.ndarray:
        return np.sqrt((m[:, stop:] ** 2).sum(axis=1))

    slack = 1e-9 * (1 + rest(asked, 0).max(initial=0) * rest(turned, 0).max(initial=0))
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    for at in range(0, len(order), 1024):
        block = np.arange(at, min(at + 1024, len(order)))
        score, begin = np.zeros((len(asked), len(block))), 0
        for stop in stops:
            score += asked[:, begin:stop] @ turned[block, begin:stop].T
            open_ = score + np.outer(rest(asked, stop), rest(turned[block], stop)) >= to_beat[:, None] - slack
            alive = open_.any(axis=0)
            block, score, open_, begin = block[alive], score[:, alive], open_[:, alive], stop
            if not len(block):
                break
        if not len(block):
            continue
        q, r = np.nonzero(open_)
        r = order[block[r]]
        exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 50_000]], rows[r[i:i + 50_000]])
                                for i in range(0, len(q), 50_000)] or [np.zeros(0)])
        other = query_ids[q] != row_ids[r]
        found.append((q[other], r[other], exact[other]))
        q, r, exact = (np.concatenate(c) for c in zip(*found))
        best = np.lexsort((row_ids[r], -exact, q))
        q, r, exact = q[best], r[best], exact[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        to_beat[q[rank == k - 1]] = np.maximum(to_beat[q[rank == k - 1]], exact[rank == k - 1])
        found = [(q[rank < k], r[rank < k], exact[rank < k])]
    return found[0]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, rows_per_block: int = 16_000,
                     queries_per_block: int = 2_000) -> DataFrame:
    """query_id, rank, vec_id and score: for each query the ``k`` other rows with the largest inner
    products, ties to the smaller vec_id; all of them if there are fewer.

    ``vectors`` has vec_id and vector.  Null or empty vectors and those with null or non-finite
    components take no part, nor do rows without vec_id.  A query that comes again is asked once, with
    its smallest vector; other rows are listed as often as they come.  Of vectors of different lengths the shorter counts as padded with
    zeros.  Scores are exact while they stay below 2**53 for whole numbers.
    """
    rows = keep(vectors.where(usable("vector")).where("vec_id is not null").select("vec_id", F.col("vector").cast("array<double>").alias("vector")))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    axes = principal_axes(rows, width)
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = rows.orderBy(squared.desc(), "vec_id").limit(LONGEST).toArrow()
    head_ids = longest.column("vec_id").to_numpy()
    head = matrix(longest.column("vector").combine_chunks(), width) if n else np.zeros((0, width))

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            ids = batch.column("vec_id").to_numpy()
            score = matrix(batch.column("vector"), width) @ head.T
            score[ids[:, None] == head_ids] = -np.inf
            low = np.full(len(ids), -np.inf) if len(head) < k else np.partition(score, len(head) - k, axis=1)[:, len(head) - k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], ["vec_id", "vector", "to_beat"])

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, row_ids = asked.column("vec_id").to_numpy(), block.column("vec_id").to_numpy()
        q, r, score = search_block(matrix(asked.column("vector").combine_chunks(), width), ids, asked.column("to_beat").to_numpy(),
                                   matrix(block.column("vector").combine_chunks(), width), row_ids, axes, k)
        return pa.table({"query_id": ids[q], "vec_id": row_ids[r], "score": score})

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    ship_package(vectors.sparkSession)
    row_blocks, query_blocks = n // rows_per_block + 1, queries.count() // queries_per_block + 1
    asked = map_arrow(queries, first_scores, "vec_id long, vector array<double>, to_beat double")
    found = (dealt(asked, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
             .cogroup(dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = corpus_table(spark, folder, "embeddings").where(usable()).select("vec_id", steps.alias("vector"))
    found = largest_products(vectors, F.col("vec_id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("bigint"))
