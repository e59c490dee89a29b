"""Repeatable surrogate keys for new rows.

New ids continue a table's identity sequence: the row ranked r by an
integer ordering key gets ``start + r``.  Ranks come from key-range buckets:
approximate quantiles of the keys cut the batch into about equal buckets,
each bucket's row count is turned into an offset by a running sum over the
(bounded) bucket table, and rows are numbered inside their bucket.  The
result depends only on the data, never on partitioning or task order, and
no single task numbers the whole batch, however uneven the keys are.  The
batch is read three times (quantiles, bucket counts, numbering), so an
expensive batch should be written or checkpointed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(batch: DataFrame, order_col: str, start_after: int,
               id_col: str = "id", max_buckets: int = 128,
               then_by: list[str] | None = None) -> DataFrame:
    """``batch`` with ``id_col`` = start_after + rank by ``order_col``
    (integral, non-null), ties broken by ``then_by``."""
    shares = [i / max_buckets for i in range(1, max_buckets)]
    edges = batch.agg(F.percentile_approx(F.col(order_col).cast("bigint"), shares, 10_000)).first()[0]
    if edges is None:
        return batch.withColumn(id_col, F.lit(None).cast("bigint"))
    below = F.filter(F.array(*[F.lit(e) for e in sorted(set(edges))]), lambda e: e < F.col(order_col))
    b = batch.withColumn("_bucket", F.size(below))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most max_buckets rows: the running sum runs on a bounded table,
    # which is also small enough to broadcast.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(order_col, *(then_by or []))
    return (b.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, (F.lit(int(start_after)) + F.col("_offset") + F.row_number().over(w))
                        .cast("bigint"))
            .drop("_bucket", "_offset"))
