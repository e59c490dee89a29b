"""Web archives (WARC 1.0): writing pages with revisit records, and reading them back safely.

Archives are read in parallel by cutting files at the record mark.  A payload may hold that mark
too, so every cut is only a candidate: each one names the offset at which its successor would
start, and only candidates reached from the start of the file by following those offsets are
records.  Unbroken runs of candidates are followed as one step, and the steps are doubled by
pointer jumping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanledger.llm.storage import corpus_table, keep
from fanledger.session import job_folder

MARK = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z",
                  records_per_file: int = 20_000) -> None:
    """Write one record per page (page_id, url, html) into gzip files under the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest page_id is
    stored; the others are revisit records that name it.  A null html is an empty payload.  Pages
    without page_id, and rows that repeat the smallest page_id, are stored as well.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    copies = (pages.select("page_id", payload.alias("payload")).where(F.octet_length("payload") >= least_bytes)
              .groupBy(F.sha2("payload", 256).alias("copied"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first") != F.col("page_id")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    fields = [("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
              ("WARC-Record-ID", name), ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
              ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
              ("Content-Type", F.lit("application/http;msgtype=response")),
              ("Content-Length", F.octet_length(block).cast("string"))]
    head = F.concat(*[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in fields])
    # The writer adds the last line feed of each record.
    record = F.concat(F.lit(MARK), head, F.lit("\r\n"), block, F.lit(END[:-1]))
    (rows.join(copies.hint("shuffle_hash"), F.col("digest") == F.col("copied"), "left")
     .select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
     .option("lineSep", "\n").text(path, compression="gzip"))


def _field(head: str, name: str, value: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*{value}[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch between record marks with its file and its place in reading order."""
    return (spark.read.option("lineSep", MARK).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")))


def _place(pieces: DataFrame) -> DataFrame:
    """Adds ``at``, the offset in the file at which a stretch starts, from the lengths before it."""
    before = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("size") + len(MARK)
    return pieces.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0))).drop("block", "row")


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, claimed length and payload digest of candidates; ``value`` is not kept."""
    split = pieces.withColumn("head", F.substring_index("value", END, 1))
    http = F.coalesce(_field("head", "Content-Type", r"(application/http)\b.*"), F.lit("")) != ""
    lead = F.octet_length(F.when(http, F.substring_index("value", END, 2)).otherwise(F.col("head"))) + len(END)
    length = _field("head", "Content-Length", r"(\d{1,18})").cast("bigint")
    claimed = split.select(
        "*", F.octet_length("value").cast("bigint").alias("size"), lead.cast("bigint").alias("lead"),
        (F.octet_length("head") + 2 * len(END) + length).alias("claimed"))
    payload = F.substring(F.col("value").cast("binary"), F.col("lead").cast("int") + 1,
                          (F.col("claimed") - len(END) - F.col("lead")).cast("int"))
    whole = F.col("claimed") <= F.col("size")
    others = [c for c in pieces.columns if c != "value"]
    return claimed.select(
        *others, "size", "claimed", whole.alias("whole"), _field("head", "WARC-Type", r"(\S+)").alias("record_type"),
        _field("head", "WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        _field("head", "WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        _field("head", "WARC-Payload-Digest", r"sha256:(\w+)").alias("stated_digest"),
        F.when(whole, F.octet_length(payload)).cast("bigint").alias("payload_bytes"),
        F.when(whole, F.sha2(payload, 256)).alias("payload_digest"))


def _reached(candidates: DataFrame) -> DataFrame:
    """The candidates that following successors from the start of each file arrives at."""
    order = Window.partitionBy("file").orderBy("at")
    linked = F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False))
    runs = keep(candidates.withColumn("next", F.col("at") + F.col("claimed") + len(MARK))
                .withColumn("run", F.sum(F.when(linked, 0).otherwise(1)).over(order)))
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("entry"))
    target = runs.select("file", F.col("at").alias("entry"), F.col("run").alias("to"))
    steps = keep(ends.join(target, ["file", "entry"]).select("file", "run", "to", "entry"))
    found = runs.where(F.col("at") == len(MARK)).select("file", "run", F.col("at").alias("entry"))
    while not steps.isEmpty():
        ahead = found.select("file", "run").join(steps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        found = keep(found.unionByName(ahead).distinct())
        later = steps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("later"))
        steps = keep(steps.join(later, ["file", "to"]).select(
            "file", "run", F.col("beyond").alias("to"), F.col("later").alias("entry")))
    first = found.groupBy("file", "run").agg(F.min("entry").alias("entry"))
    return runs.join(first, ["file", "run"]).where("at >= entry").drop("run", "entry")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: file, at (offset behind the record mark),
    page_id, record_type, refers_to, stated_digest, payload_bytes and payload_digest.

    Payloads may hold record marks, whole records included.  A record cut off at the end of its
    file has null payload columns; what no record reaches is left out.
    """
    columns = ["file", "at", "page_id", "record_type", "refers_to", "stated_digest", "payload_bytes", "payload_digest"]
    records = keep(_reached(_place(_parsed(_pieces(spark, path))).where("at > 0")))
    broken = records.where(~F.col("whole")).select("file", F.col("at").alias("start"), "next")
    if broken.isEmpty():
        return records.select(columns)
    # Records whose payload holds the mark: join their stretches again and parse the whole.
    pieces = _place(_pieces(spark, path).join(broken.select("file").distinct(), "file", "semi")
                    .withColumn("size", F.octet_length("value").cast("bigint")))
    joined = (pieces.join(broken, "file").where("at >= start and at < next").groupBy("file", "start")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .select("file", F.col("start").alias("at"), F.array_join("parts.value", MARK).alias("value")))
    return records.where("whole").select(columns).unionByName(_parsed(joined).select(columns))


def described_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of records read back; revisit
    records get size and digest from the stored record they name, so both are of the full payload.

    Only revisits are joined, and to a written table, so that many revisits of one page can be split."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = records.where("record_type = 'revisit'")
    stored = keep(records.where("record_type = 'response'").join(
        revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"), "payload_bytes",
        "payload_digest").distinct())
    full = revisits.drop("payload_bytes", "payload_digest").join(stored, ["refers_to", "stated_digest"], "left")
    return records.where("not record_type <=> 'revisit'").select(columns).unionByName(full.select(columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and describe each page's record."""
    path = job_folder(spark, "archives", uuid.uuid4().hex)
    write_archive(corpus_table(spark, folder, "pages"), path)
    return described_pages(keep(read_archive(spark, path)))
