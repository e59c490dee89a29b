"""Prepares a corpus for training a language model, stage by stage.

``run(spark, folder)`` reads the folder's documents, drops poor text, keeps one of each group of
near copies, masks secrets, mixes the sources to their target weights and packs what is left into
training sequences.  Every stage works on all that its predecessor kept, and its result is written
before the next one starts, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fanledger.llm.credentials import mask_secrets
from fanledger.llm.mixing import mix_documents
from fanledger.llm.near_copies import drop_near_copies
from fanledger.llm.packing import default_ranks, pack_documents
from fanledger.llm.quality import keep_good
from fanledger.llm.storage import corpus_table
from fanledger.session import job_folder


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as good text, judged by the folder's labels."""
    return keep_good(docs, corpus_table(spark, folder, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its word shingles."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mixed documents, placed in training sequences."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicate removal", without_near_copies),
    ("secret masking", without_secrets),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs, out = corpus_table(spark, folder, "documents"), job_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage_{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
