"""Stored tables that jobs write: where they live and how they are written.

Every store sits under the session's shared storage root (see
:func:`fanledger.session.storage_root`), in a folder named after the source
data set, so stores built from different inputs never mix.  Writes replace
whole folders or, with dynamic partition overwrite, only the partitions a
batch touches (Spark moves a partition into place when its job commits), so
a rerun after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fanledger.session import dataset_key, job_folder
from fanledger.sources.tables import Tables


# Version of the stored layouts; a change of layout starts new stores.
STORE_LAYOUT = "layout-3"


def store_folder(spark: SparkSession, source: "str | Tables", job: str) -> str:
    """The folder for one job's stored tables over ``source``."""
    folder = source if isinstance(source, str) else (source.folder or "frames")
    return job_folder(spark, "fanledger", STORE_LAYOUT, dataset_key(folder), job)


def write_replace(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  only_touched_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``only_touched_partitions``, only partitions present in ``df`` are
    replaced (dynamic partition overwrite); others are kept.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_touched_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; the result's lineage starts at the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path`` (any Hadoop file system)."""
    fs, p, _ = file_system(spark, path)
    return fs.exists(p)


def file_system(spark: SparkSession, path: str):
    """(file system, path, JVM view) for a path, through Hadoop's API so
    any storage the cluster mounts works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


class BatchStore:
    """Tables that named batches add rows to.

    Every batch owns one folder per table, so batches never replace each other, and a rerun of an
    unfinished batch replaces only its own rows.  A batch is finished when its ``outcomes`` are
    written, which therefore come last; running it again then adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str, batch: str):
        self.spark, self.path, self.batch = spark, path.rstrip("/"), batch

    def _folder(self, table: str) -> str:
        return f"{self.path}/{table}/batch={self.batch}"

    def finished(self) -> bool:
        return exists(self.spark, self._folder("outcomes") + "/_SUCCESS")

    def latest(self, table: str) -> str | None:
        """The finished batch with the last name among those that stored ``table``."""
        fs, folder, _ = file_system(self.spark, f"{self.path}/{table}")
        names = [s.getPath().getName().removeprefix("batch=") for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((n for n in names if BatchStore(self.spark, self.path, n).finished()), default=None)

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Store this batch's rows of a table and return them as stored."""
        write_replace(df, self._folder(table))
        return self.read(table, df.schema)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """This batch's rows of a table."""
        return self.spark.read.schema(schema).parquet(self._folder(table))

    def outcomes(self) -> DataFrame:
        return self.spark.read.parquet(self._folder("outcomes"))

    def extended(self, base: DataFrame, table: str, own: bool = False) -> DataFrame:
        """``base`` with the rows that all batches stored, this one's only if ``own``."""
        if not exists(self.spark, f"{self.path}/{table}"):
            return base
        schema = StructType([*base.schema.fields, StructField("batch", StringType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        return base.unionByName((rows if own else rows.where(F.col("batch") != self.batch)).drop("batch"))
