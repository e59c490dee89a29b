"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from fanledger.session import storage_root

_SHIPPED: set[str] = set()


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the session's checkpoint folder, so that later steps
    read it instead of repeating its work, also after an executor is lost."""
    storage_root(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, for sessions that were not
    started with it on their Python path."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())  # goes when the application ends
        source = Path(__file__).resolve().parents[1]
        sc.addPyFile(shutil.make_archive(f"{folder}/{source.name}", "zip", source.parent, source.name))
        _SHIPPED.add(sc.applicationId)


def free_memory() -> None:
    """Give memory that is no longer used back to the system.  A Python worker lives on after its
    task, and all that the workers hold counts as the executor's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Sorted Arrow batches joined and cut so that no group of equal ``keys`` is split; each table
    has about ``rows`` rows or one larger group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in (batch.slice(at, rows) for at in range(0, batch.num_rows, rows)):
            held.append(part)
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            last = np.flatnonzero(np.logical_or.reduce([np.diff(table.column(k).to_numpy()) != 0 for k in keys]))
            if len(last):
                yield table.slice(0, int(last[-1]) + 1)
                held = table.slice(int(last[-1]) + 1).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
