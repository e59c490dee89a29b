"""Tables merged from deliveries of a feed.

Every merge writes one part: ``<path>/<first>-<last>/rows`` and then ``files``, the deliveries whose
rows it holds.  ``first`` and ``last`` number the merges it covers.  A part counts once its ``files``
are complete, and a part that covers others takes their place.  So readers see a merge or a
compaction whole or not at all, and one that stopped half-way is written again by the next run.
Parts that were replaced stay on disk, unread.  One merge or compaction may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanledger.sources.store import exists, file_system, write_replace


class MergedFeed:
    """The stored table at ``path``.  ``merge`` brings rows of several deliveries to one per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def parts(self) -> list[tuple[int, int]]:
        """First and last merge of every part that readers need."""
        fs, folder, _ = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        spans = [tuple(map(int, n.split("-"))) for n in names if n.replace("-", "", 1).isdigit()]
        spans = [s for s in spans if exists(self.spark, f"{self._folder(s)}/files/_SUCCESS")]
        return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))

    def _folder(self, part: tuple[int, int]) -> str:
        return f"{self.path}/{part[0]}-{part[1]}"

    def _write(self, part: tuple[int, int], rows: DataFrame, files: DataFrame) -> None:
        write_replace(rows, f"{self._folder(part)}/rows")
        write_replace(files, f"{self._folder(part)}/files")

    def _files(self, parts: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema("file string").parquet(*[f"{self._folder(p)}/files" for p in parts])

    def read(self) -> DataFrame:
        """One row per key.  A single part has no repeated key, so it is read as it is."""
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*[f"{self._folder(p)}/rows" for p in parts])
        return rows if len(parts) == 1 else self.merge(rows)

    def add(self, feed: DataFrame, reduce: Callable[[DataFrame], DataFrame], name: str | None = None) -> DataFrame:
        """Merge what is new in ``feed``, reduced to one row per key, and return the table.

        Of a feed read from files, only files not merged before are opened; any other feed is one
        delivery, known by its name or else by its content."""
        parts = self.parts()
        listed = _deliveries(feed, name)
        if parts:
            listed = listed.join(self._files(parts), "file", "left_anti")
        new = listed.collect()
        if new:
            if new[0].path is not None:
                feed = feed.where(_short("_metadata.file_path").isin([r.path for r in new]))
            number = max((last for _, last in parts), default=0) + 1
            files = self.spark.createDataFrame([(r.file,) for r in new], "file string")
            self._write((number, number), reduce(feed), files.coalesce(1))
        return self.read()

    def compact(self) -> DataFrame:
        """Rewrite the table as one part with one row per key, so that reads open no older part."""
        parts = self.parts()
        if len(parts) > 1:
            self._write((parts[0][0], parts[-1][1]), self.read(), self._files(parts))
        return self.read()


def _short(path: str) -> F.Column:
    # Spark writes local paths with one slash or three.
    return F.regexp_replace(path, "^file:/+", "file:/")


def _deliveries(feed: DataFrame, name: str | None) -> DataFrame:
    """file and path of a feed's files; file changes with size and time of change.  A feed that is
    not read from files has one row with a null path."""
    spark = feed.sparkSession
    try:
        feed.select("_metadata.file_path")
        paths = [] if name else feed.inputFiles()
    except AnalysisException:
        paths = []
    if paths:
        listed = spark.read.format("binaryFile").load(paths)  # lists the files without reading them
        return listed.select(F.concat_ws("|", _short("path"), "length", "modificationTime").alias("file"), _short("path").alias("path"))
    if not name:
        n, content = feed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)"))).first()
        name = f"{n} rows {content}"
    return spark.createDataFrame([(name, None)], "file string, path string")
