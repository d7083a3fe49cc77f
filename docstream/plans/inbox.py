"""Jobs and reports over the inbox file table (``inbox_files``).

Rows are delivered files: ``path`` (``<inbox root><station>/<yyyy>/<mm>/<dd>/<name>``),
``modification_time``, ``length`` and ``content``. Exact re-deliveries are
recognised by (path, time, length, SHA-256 of content), computed next to the
scan so content bytes never cross a shuffle for de-duplication; expensive
per-file work runs before the de-duplication, on narrow partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.times import utc_date
from docstream.functions import names
from docstream.functions.binary import sha256_hex
from docstream.operators import documents, frames, pages, records, sessions
from docstream.operators.parallel import spread
from docstream.session import shared_dir
from docstream.sources.files import admit_files as admit
from docstream.sources.tables import read_table
from docstream.streaming.ingest import property_log

INBOX_ROOT = "file:/data/scan/in/"
# Reference instant for file ages in the admission report.
ADMISSION_NOW = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)
SESSION_GAP_SECONDS = 600
PROPERTY_OUTPUT = ["path", "route", "error", "page_count", "title", "author", "subject", "keywords", "creator",
                   "producer", "created_at", "modified_at", "trapped"]


def _inbox(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_files")


def station(path: Column, root: str = INBOX_ROOT) -> Column:
    """The path segment right after the inbox root."""
    return F.nullif(F.regexp_extract(path, "^" + root.replace(".", r"\.") + "([^/]+)/", 1), F.lit(""))


def version_key(df: DataFrame) -> DataFrame:
    """Add ``content_sha256``: with path, time and length it identifies a delivery."""
    return df.withColumn("content_sha256", sha256_hex("content"))


def distinct_deliveries(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per exact delivery, shuffling only ``keep`` and the version key."""
    return (version_key(df).select(*keep, "content_sha256")
            .dropDuplicates(["path", "modification_time", "length", "content_sha256"]))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Paths delivered more than once: deliveries, distinct versions, time span, lengths."""
    inbox = version_key(_inbox(spark, base)).drop("content")
    return (inbox.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("modification_time", "content_sha256").alias("versions"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"),
        F.count_distinct("length").alias("lengths"))
        .where(F.col("deliveries") > 1))


def inbox_intake_daily(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes and empty files arriving per station and UTC day."""
    rows = distinct_deliveries(_inbox(spark, base), ["path", "modification_time", "length"])
    return (rows.groupBy(station(F.col("path")).alias("station"), utc_date("modification_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                     F.count_if(F.col("length") == 0).alias("empty_files")))


def inbox_scan_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Scanning sessions per station, split by gaps of more than ten minutes."""
    rows = distinct_deliveries(_inbox(spark, base), ["path", "modification_time", "length"])
    rows = rows.withColumn("station", station(F.col("path")))
    marked = sessions.session_starts(rows, "station", "modification_time", SESSION_GAP_SECONDS)
    return (marked.groupBy("station", "session_start")
                  .agg(F.max("modification_time").alias("session_end"), F.count(F.lit(1)).alias("files"),
                       F.sum("length").alias("bytes"))
                  .select("station", "session_start", "session_end", "files", "bytes"))


def inbox_mime_types(spark: SparkSession, base: str) -> DataFrame:
    """MIME type and preferred extension from each path's name, never from the bytes."""
    paths = _inbox(spark, base).select("path").distinct()
    ext = F.lower(names.filename_parts(names.base_name("path"))["ext"])
    mime = names.mime_from_extension(ext)
    return paths.select("path", ext.alias("ext"), mime["mime_type"].alias("mime_type"),
                        mime["mime_extension"].alias("mime_extension"))


def admit_files(spark: SparkSession, base: str) -> DataFrame:
    """Admission decision and first failed check for every inbox row."""
    listed = _inbox(spark, base).select("path", "modification_time", "length")
    return (admit(listed, INBOX_ROOT, now=ADMISSION_NOW)
            .select("path", "modification_time", "length", "admitted", "reason"))


def pdf_inputs(inbox: DataFrame) -> DataFrame:
    return inbox.where(documents.is_pdf_name(names.base_name("path")))


def pdf_properties(spark: SparkSession, base: str) -> DataFrame:
    """Page count and document properties of every PDF version in the table, routed.

    Failures and successes are written once to separate folders and read back.
    """
    inbox = spread(pdf_inputs(_inbox(spark, base)))
    props = documents.pdf_metadata(version_key(inbox)).drop("content")
    unique = props.dropDuplicates(["path", "modification_time", "length", "content_sha256"])
    target = shared_dir(spark, "pdf_properties")
    records.write_by_route(unique, target)
    return spark.read.schema(unique.schema).parquet(target).select("path", "modification_time", *PROPERTY_OUTPUT[1:])


def latest_versions(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each path, ``columns`` of its row with the latest modification time."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("modification_time"))
    return df.groupBy("path").agg(latest.alias("_v")).select("path", "_v.*")


def batch_properties(inbox: DataFrame) -> DataFrame:
    """Properties of the metadata job: latest version per path, admitted by name, plus its triage kind."""
    files = spread(inbox)
    admitted = admit(files, INBOX_ROOT).where(F.col("admitted")).drop("admitted", "reason")
    props = (documents.pdf_triage(documents.pdf_metadata(admitted))
             .withColumn("record_id", records.file_record_id()).drop("content"))
    columns = [c for c in props.columns if c != "path"]
    return latest_versions(props, columns)


def pdf_backend_triage(spark: SparkSession, base: str) -> DataFrame:
    """Sort each path's latest PDF into plain files and files needing a PDF library."""
    triaged = documents.pdf_triage(pdf_inputs(_inbox(spark, base))).drop("content")
    return latest_versions(triaged, ["modification_time", "kind", "needs_backend"]).select(
        "path", "kind", "needs_backend")


def readable_plain(inbox: DataFrame) -> DataFrame:
    """Readable files of the metadata job that the PDF triage covers (PDF names) and marks plain."""
    props = batch_properties(inbox)
    return props.where((F.col("route") == "success") & (F.col("kind") == "plain")
                       & documents.is_pdf_name(names.base_name("path")))


def pdf_attribute_log(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per non-NULL property of each readable plain PDF, appended to an audit table."""
    props = readable_plain(_inbox(spark, base))
    target = shared_dir(spark, "pdf_attribute_log")
    property_log(props).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("path", "key", "value")


def pdf_producer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Readable PDFs, pages and titled documents per producing software."""
    props = readable_plain(_inbox(spark, base))
    return props.groupBy("producer").agg(F.count(F.lit(1)).alias("files"), F.sum("page_count").alias("pages"),
                                         F.count_if(F.col("title").isNotNull()).alias("with_title"))


def pdf_date_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readable PDFs whose dates are missing, reversed, or later than the file time."""
    props = readable_plain(_inbox(spark, base))
    reasons = F.array(
        F.when(F.col("created_at").isNull() & F.col("modified_at").isNull(), F.lit("no_dates")),
        F.when(F.col("modified_at") < F.col("created_at"), F.lit("modified_before_created")),
        F.when(F.col("created_at") > F.col("modification_time"), F.lit("created_after_file")))
    return (props.select("path", "created_at", "modified_at", F.explode(F.filter(reasons, lambda r: r.isNotNull()))
                         .alias("reason"))
                 .select("path", "reason", "created_at", "modified_at"))


def pdf_metadata_rows(files: DataFrame, inbox_root: str = INBOX_ROOT) -> DataFrame:
    """The metadata job over scanned files: admitted by name, properties read, routed."""
    admitted = admit(spread(files), inbox_root).where(F.col("admitted")).drop("admitted", "reason")
    return documents.pdf_metadata(admitted).withColumn("record_id", records.file_record_id()).drop("content")


SPLIT_OUTPUT = ["path", "modification_time", "route", "page_no", "page_count", "filename", "record_id"]


def split_pdf_documents(inbox: DataFrame) -> DataFrame:
    """Page records (with one-page PDF content) of every distinct PDF delivery."""
    split = documents.split_pdf_pages(spread(pdf_inputs(inbox)))
    return split.dropDuplicates(["record_id", "route"])


def pdf_split_pages(spark: SparkSession, base: str) -> DataFrame:
    """Split every inbox PDF into page records; write pages, originals and failures by route."""
    target = shared_dir(spark, "pdf_split_pages")
    pages = split_pdf_documents(_inbox(spark, base))
    records.write_by_route(pages, target)
    return spark.read.schema(pages.schema).parquet(target).select(*SPLIT_OUTPUT)


def text_split_pages(spark: SparkSession, base: str) -> DataFrame:
    """Split inbox text files on form feeds into page records."""
    inbox = _inbox(spark, base)
    texts = inbox.where(names.base_name("path").endswith(".txt"))
    split = pages.split_text_pages(texts).dropDuplicates(["record_id", "route"])
    return split.select("path", "modification_time", "route", "page_no", "page_count", "filename", "text")


def inbox_records(inbox: DataFrame) -> DataFrame:
    """Inbox rows as records: stable id, name and the attributes a fetch step sets."""
    name = names.base_name("path")
    return inbox.select(
        records.file_record_id().alias("record_id"), name.alias("filename"), "path", "modification_time",
        "length", "content",
        F.create_map(F.lit("filename"), name, F.lit("path"), F.col("path"),
                     F.lit("file.size"), F.col("length").cast("string")).alias("attributes"))


def apply_user_script(spark: SparkSession, base: str, script=records.pdf_header_script) -> DataFrame:
    """Run a user script on every inbox record; merged attributes, routed success or failure."""
    recs = inbox_records(spread(_inbox(spark, base)))
    out = records.apply_script(recs, script)
    return out.select("record_id", "path", "modification_time", "route", "error", "attributes")


def inbox_failure_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable PDF deliveries per scanner station and failure reason, with their bytes.

    Each distinct delivery counts once; the reason is the PDF job's error.
    """
    inbox = spread(pdf_inputs(_inbox(spark, base)))
    props = documents.pdf_metadata(version_key(inbox)).drop("content")
    # Filter after the de-duplication: a filter on the route would otherwise be
    # pushed into the parsing projections and inline every parsing step.
    failed = (props.dropDuplicates(["path", "modification_time", "length", "content_sha256"])
                   .where(F.col("route") == "failure"))
    return (failed.groupBy(station(F.col("path")).alias("station"), "error")
                  .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


FRAME_OUTPUT = ["path", "modification_time", "route", "page_no", "page_count", "filename", *frames.PAGE_FIELDS]


def tiff_split_frames(spark: SparkSession, base: str) -> DataFrame:
    """Split every multi-page TIFF of the inbox; write pages, originals and failures by route."""
    target = shared_dir(spark, "tiff_split_frames")
    scans = _inbox(spark, base).where(frames.is_tiff_name(names.base_name("path")))
    pages_ = frames.split_tiff_frames(scans)
    records.write_by_route(pages_, target)
    return spark.read.schema(pages_.schema).parquet(target).select(*FRAME_OUTPUT)
