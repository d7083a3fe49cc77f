"""Page splitting and page-text operators.

Page texts have ``record_id``, ``split_source`` (source document id and
name), ``filename``, ``page_no``, ``page_count``, ``ocr_language``, ``text``
and ``recognized_at``. A document page may be recognised more than once; the
*current* version is the latest, ties broken by the smallest record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.functions import names
from docstream.operators.records import (ROUTE_FAILURE, ROUTE_FILES, ROUTE_ORIGINAL, file_record_id,
                                         stable_id)

FORM_FEED = "\f"
PAGE_KEY = ["source_record_id", "page_no"]


def with_source_key(df: DataFrame) -> DataFrame:
    """Expose ``split_source.record_id`` as ``source_record_id``."""
    return df.withColumn("source_record_id", F.col("split_source.record_id"))


def current_pages(df: DataFrame, whole_documents: bool = False) -> DataFrame:
    """One row per (source_record_id, page_no): the current recognition plus ``versions``.

    A grouped ``min`` over ``(-recognized_at, record_id, row)`` picks the
    latest version and drops exact repeats; it is partially aggregated before
    the shuffle, so superseded versions mostly never leave their partition.
    With ``whole_documents`` the pages of a document meet in one partition, so
    that later groupings by document and more need no shuffle of their own.
    """
    keyed = with_source_key(df)
    if whole_documents:
        keyed = keyed.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_record_id")
    payload = [c for c in keyed.columns if c not in ("source_record_id", "page_no")]
    order = F.struct(
        (-F.unix_micros("recognized_at")).alias("_neg_time"),
        F.col("record_id").alias("_rid"),
        F.struct(*payload).alias("row"))
    picked = keyed.groupBy(*PAGE_KEY).agg(F.min(order).alias("_best"),
                                          F.collect_set("record_id").alias("_ids"))
    return picked.select(*PAGE_KEY, "_best.row.*", F.size("_ids").cast("bigint").alias("versions"))


def merge_documents(current: DataFrame, *more: Column) -> DataFrame:
    """One row per source document: its current pages joined in page order by form feeds.

    ``complete`` is true when the page numbers are exactly 1 to ``page_count``.
    ``more`` are further named aggregates of the pages. The text of a document is
    one value, so its pages meet in one task; the collected list is partially
    aggregated per input partition first.
    """
    pages = F.array_sort(F.collect_list(F.struct("page_no", F.coalesce("text", F.lit("")).alias("text"))))
    grouped = current.groupBy("source_record_id").agg(
        F.min("split_source.filename").alias("source_filename"),
        F.max("page_count").alias("page_count"),
        F.count(F.lit(1)).alias("pages_present"),
        pages.alias("_pages"), *more)
    numbers = F.transform("_pages", lambda p: p["page_no"])
    complete = F.coalesce(
        (F.col("page_count") >= 1) & (numbers == F.sequence(F.lit(1), F.greatest(F.col("page_count"), F.lit(1)))),
        F.lit(False))
    text = F.array_join(F.transform("_pages", lambda p: p["text"]), FORM_FEED)
    return grouped.select("source_record_id", "source_filename", "page_count", "pages_present",
                          complete.alias("complete"), text.alias("text"),
                          F.length(text).cast("bigint").alias("characters"),
                          *grouped.columns[5:])


def page_completeness(df: DataFrame) -> DataFrame:
    """Per source document: expected pages, distinct totals, present, missing,
    out-of-range and re-recognised page numbers, and an ``ok`` flag.

    Pages are first reduced per (document, page); document totals are then
    joined back by key, so no document's pages are gathered into one row.
    """
    keyed = with_source_key(df)
    per_page = keyed.groupBy(*PAGE_KEY).agg(F.size(F.collect_set("record_id")).alias("_ids"))
    totals = (keyed.select("source_record_id", "page_count").distinct()
                   .groupBy("source_record_id")
                   .agg(F.max("page_count").alias("expected"), F.count("page_count").alias("page_count_values")))
    joined = per_page.join(totals, "source_record_id")
    in_range = (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("expected"))
    result = joined.groupBy("source_record_id").agg(
        F.max("expected").alias("expected"),
        F.max("page_count_values").alias("page_count_values"),
        F.count_if(in_range).alias("present"),
        F.count_if(~F.coalesce(in_range, F.lit(False))).alias("out_of_range"),
        F.count_if(F.col("_ids") > 1).alias("re_recognised"))
    missing = F.col("expected") - F.col("present")
    ok = F.coalesce((missing == 0) & (F.col("out_of_range") == 0) & (F.col("page_count_values") == 1), F.lit(False))
    return result.select("source_record_id", "expected", "page_count_values", "present",
                         missing.alias("missing"), "out_of_range", "re_recognised", ok.alias("ok"))


def language_changes(df: DataFrame) -> DataFrame:
    """Consecutive versions of a document page whose recognition language differs."""
    versions = with_source_key(df).dropDuplicates(["record_id"])
    w = Window.partitionBy(*PAGE_KEY).orderBy("recognized_at", "record_id")
    paired = (versions.withColumn("earlier_record_id", F.lag("record_id").over(w))
                      .withColumn("earlier_language", F.lag("ocr_language").over(w)))
    return (paired.where(F.col("earlier_record_id").isNotNull()
                         & ~F.col("earlier_language").eqNullSafe(F.col("ocr_language")))
                  .select("source_record_id", "page_no", "earlier_record_id",
                          F.col("record_id").alias("later_record_id"), "earlier_language",
                          F.col("ocr_language").alias("later_language"),
                          F.col("recognized_at").alias("changed_at")))


def split_text_pages(files: DataFrame, name: Column | None = None) -> DataFrame:
    """Split text files on form feeds into page records plus one original per input.

    ``files`` has ``path``, ``modification_time`` and ``content``. Content is
    UTF-8; an undecodable input gives one ``failure`` row. Every piece between
    form feeds is a page, kept when empty; empty content has no pages. Pages
    are named ``<stem>_<page_no, 5 digits>.txt``. All rows come from one
    generator over each input, so the input is read once.
    """
    name = names.base_name("path") if name is None else name
    staged = (files.withColumn("_name", name)
                   .withColumn("_id", file_record_id())
                   .withColumn("_text", F.col("content").cast("string"))
                   .withColumn("_valid", F.is_valid_utf8(F.col("content").cast("string"))))
    pieces = F.when(F.length("_text") == 0, F.array().cast("array<string>")).otherwise(
        F.split(F.col("_text"), FORM_FEED, -1))
    staged = staged.withColumn("_pieces", F.when(F.col("_valid"), pieces))
    count = F.size("_pieces")

    def child(piece: Column, index: Column) -> Column:
        page_no = index + 1
        return F.struct(F.lit(ROUTE_FILES).alias("route"), page_no.alias("page_no"), count.alias("page_count"),
                        names.page_filename(F.col("_name"), page_no, ext="txt").alias("filename"),
                        piece.alias("text"), F.lit(None).cast("string").alias("error"),
                        stable_id(F.col("_id"), F.lit("split"), page_no).alias("record_id"))

    def whole(route: str, error: Column) -> Column:
        return F.struct(F.lit(route).alias("route"), F.lit(None).cast("int").alias("page_no"),
                        F.lit(None).cast("int").alias("page_count"), F.col("_name").alias("filename"),
                        F.lit(None).cast("string").alias("text"), error.alias("error"),
                        F.col("_id").alias("record_id"))

    rows = F.when(F.col("_valid"), F.concat(F.array(whole(ROUTE_ORIGINAL, F.lit(None).cast("string"))),
                                           F.transform("_pieces", child))
                  ).otherwise(F.array(whole(ROUTE_FAILURE, F.lit("invalid UTF-8"))))
    keep = [c for c in files.columns if c != "content"]
    out = staged.select(*keep, F.col("_id").alias("parent_record_id"), F.explode(rows).alias("_r"))
    return out.select(*keep, "parent_record_id", "_r.*")
