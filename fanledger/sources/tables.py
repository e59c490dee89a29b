"""The table catalogue jobs read from.

``Tables`` maps table names to DataFrames.  Built from a folder, each table is
read lazily from ``<folder>/<name>.parquet`` with its declared schema, so
Catalyst prunes columns and pushes filters into the Parquet scan.  Built from
DataFrames, it serves hand-made inputs in tests and staged batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame to a table's declared columns; absent columns become null."""
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Named tables of one data set."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """Accept a folder of Parquet tables or an existing catalogue."""
        if isinstance(source, Tables):
            return source
        return cls(spark, folder=source)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        """A catalogue of given DataFrames, conformed to the declared schemas.

        Tables not given are empty.
        """
        full = {}
        for name, schema in SCHEMAS.items():
            if name in frames:
                full[name] = conform(frames[name], name)
            else:
                full[name] = spark.createDataFrame([], schema)
        return cls(spark, frames=full)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of the catalogue with one table replaced."""
        frames = {n: self[n] for n in self._frames}
        frames[name] = df
        out = Tables(self.spark, folder=self.folder, frames=frames)
        return out
