"""Loading all tables together, so that what is stored is consistent."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.functions.rules import AS_OF
from fanledger.plans.components import connected_components
from fanledger.sources.loading import content_rows, typed_rows
from fanledger.sources.schemas import CONTENT_PARENTS, FOREIGN_KEYS, REACTION_TYPE_IDS, SCHEMAS, TABLE_NAMES
from fanledger.sources.store import read_back, store_folder, write_replace
from fanledger.sources.tables import Tables

# Feeds in which a key may come again, with the columns whose largest values win.
FEEDS = {"invoices": (["id"], []), "comments": (["id"], []), "post_tags": (["post_id", "tag_id"], []),
         "reactions": (["user_id", "post_id"], ["reacted_at", "reaction_type_id"])}
ROWS_PER_TASK = 100_000


def _first_of_nickname(users: DataFrame) -> DataFrame:
    """Refuses users whose nickname, but for case and trailing spaces, belongs to a smaller id."""
    first = (users.where("reason is null").groupBy(F.lower(F.rtrim("nickname"))).agg(F.min("id").alias("id"))
             .select("id", F.lit(True).alias("first")).distinct())
    taken = F.when(F.col("first").isNull(), "repeated:nickname")
    return users.join(first, "id", "left").withColumn("reason", F.coalesce("reason", taken)).drop("first")


def orphaned_replies(comments: DataFrame) -> DataFrame:
    """The ids of replies (id, parent_id) that hang, at any depth, below a comment that isn't there.

    A comment has one parent at most, so comments that links join share one root, or else form a
    circle.  Where a missing comment is that root, all others are below it."""
    replies = comments.where("parent_id is not null")
    missing = replies.select(F.col("parent_id").alias("node")).distinct().join(
        comments.select(F.col("id").alias("node")), "node", "left_anti")
    if missing.isEmpty():
        return missing.select(F.col("node").alias("id"))
    groups = connected_components(replies.select(F.col("id").alias("a"), F.col("parent_id").alias("b")))
    lost = groups.join(missing, "node", "left_semi").select("component").distinct()
    return groups.join(lost, "component", "left_semi").select(F.col("node").alias("id"))


def _one_per_key(rows: DataFrame, key: list[str], largest: list[str], tasks: int) -> DataFrame:
    """Keeps one fine row per key and counts the others as repeats.  Equal rows are first brought
    together as one with their number, so a row delivered very often doesn't fill a task.  Whole
    rows are then put in order by ``tasks`` tasks."""
    columns = [c for c in rows.columns if c != "rows"]
    apart = F.when(F.col("load_status") != "stored", F.xxhash64(*columns))
    order = Window.partitionBy(*key, "apart").orderBy(*[F.desc(c) for c in largest], *columns)
    chosen = (F.col("load_status") == "stored") & (F.row_number().over(order) == 1)
    rows = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).withColumn("apart", apart)
            .repartition(tasks, *key, "apart").withColumn("chosen", chosen))
    again = F.col("rows") - F.col("chosen").cast("bigint")
    stored = F.col("load_status") == "stored"
    parts = F.array(*[F.struct(status.alias("load_status"), reason.alias("reason"), n.alias("rows")) for status, reason, n in (
        (F.lit("stored"), F.lit(None).cast("string"), F.col("chosen").cast("bigint")),
        (F.when(stored, "repeat").otherwise(F.col("load_status")),
         F.when(stored, "repeated:" + ",".join(key)).otherwise(F.col("reason")), again))])
    kept = [c for c in columns if c not in ("reason", "load_status")]
    return rows.select(*kept, F.inline(parts)).where("rows > 0")


def load_consistent_platform(spark: SparkSession, source: str | Tables, as_of: _dt.datetime = AS_OF,
                             out: str | None = None) -> DataFrame:
    """Load all fifteen tables, parents first, so that every stored reference leads to a stored row.

    ``<out>/<table>/load_status=stored`` is the typed table.  Next to it are the rows set aside, with
    ``reason`` and ``rows`` (how many equal ones): ``refused`` for breaking a load rule or for a taken
    nickname, ``orphan`` for referring to a row that isn't stored, ``repeat`` for a key that came
    before.  A rerun replaces the load.  Returns the number of rows of each kind per table."""
    t = Tables.of(spark, source)
    out = out or store_folder(spark, source, "load_consistent_platform")
    references = [(c, column, parent) for c, column, parent, _ in FOREIGN_KEYS if parent not in ("reaction_types", c)]
    references += [(c, column, parent) for c, (column, parent) in CONTENT_PARENTS.items()]
    parents, reports = {parent for _, _, parent in references}, []
    for name in [*TABLE_NAMES, *CONTENT_PARENTS]:
        rows = content_rows(t, name) if name in CONTENT_PARENTS else typed_rows(t[name], name, as_of)
        rows = rows.withColumnRenamed("quarantine_rule", "reason")
        if name == "users":
            rows = _first_of_nickname(rows)
        rows = rows.withColumn("load_status", F.when(F.col("reason").isNotNull(), "refused").otherwise("stored"))

        def without(rows: DataFrame, missing: F.Column, column: str) -> DataFrame:
            lost = (F.col("load_status") == "stored") & F.col(column).isNotNull() & missing
            return rows.withColumn("reason", F.when(lost, f"missing:{column}").otherwise(F.col("reason"))).withColumn(
                "load_status", F.when(F.col("reason").startswith("missing:") & (F.col("load_status") == "stored"), "orphan")
                .otherwise(F.col("load_status")))

        for column, parent in [r[1:] for r in references if r[0] == name]:
            known = read_back(spark, f"{out}/_ids/{parent}").select(F.col("id").alias(column), F.lit(True).alias("known"))
            rows = without(rows.join(known, column, "left"), F.col("known").isNull(), column).drop("known")
        if name == "reactions":
            rows = without(rows, ~F.col("reaction_type_id").isin(REACTION_TYPE_IDS), "reaction_type_id")
        if name == "comments":
            write_replace(rows.where("load_status = 'stored'").select("id", "parent_id").distinct(), f"{out}/_ids/comments")
            lost = orphaned_replies(read_back(spark, f"{out}/_ids/comments")).withColumn("lost", F.lit(True))
            rows = without(rows.join(lost, "id", "left"), F.col("lost"), "parent_id").drop("lost")
        rows = rows.select(*SCHEMAS[name].names, "reason", "load_status", F.lit(1).cast("bigint").alias("rows"))
        if name in FEEDS:
            rows = _one_per_key(rows, *FEEDS[name], 1 + t[name].count() // ROWS_PER_TASK)
        write_replace(rows, f"{out}/{name}", partition_by=["load_status"])
        loaded = read_back(spark, f"{out}/{name}", rows.schema)
        if name in parents:
            key = SCHEMAS[name].names[0]
            write_replace(loaded.where("load_status = 'stored'").select(F.col(key).alias("id")).distinct(), f"{out}/_ids/{name}")

        def total(*status: str) -> F.Column:
            return F.coalesce(F.sum(F.when(F.col("load_status").isin(*status), F.col("rows"))), F.lit(0))

        reports.append(loaded.agg(
            total("stored", "refused", "orphan", "repeat").alias("rows_read"), total("refused").alias("refused"),
            total("orphan").alias("orphans"), total("repeat").alias("repeats"), total("stored").alias("rows_stored"))
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
