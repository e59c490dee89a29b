"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI semantics, zone-free timestamps
# pinned to UTC, and adaptive execution to coalesce small shuffles and split
# skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "fanledger", cores: int | str = "*",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with the cluster's own settings and pass
    it to the jobs instead; they only read ``spark.checkpoint.dir`` from it.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    This is ``spark.checkpoint.dir`` as the session sets it.  Only when it is
    unset (a local run) is a ``_fanledger`` folder under the SQL warehouse
    directory used, and registered as the checkpoint directory so that
    ``checkpoint()`` works as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fanledger"
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


# Optional session setting naming a run; stores of different runs are kept
# apart (for example repeated timing runs that must each do the full work).
RUN_SETTING = "spark.fanledger.run"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root for one job's stored tables."""
    run = spark.conf.get(RUN_SETTING, None)
    prefix = [storage_root(spark)] + ([f"run={run}"] if run else [])
    return "/".join([*prefix, *[p.strip("/") for p in parts]])


def dataset_key(path: str) -> str:
    """A short stable name for a source folder, so stores of different
    inputs never mix."""
    import hashlib

    norm = os.path.abspath(path) if "://" not in path else path
    tail = os.path.basename(norm.rstrip("/")) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe}-{digest}"
