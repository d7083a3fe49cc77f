"""Jobs and reports over the recognition queue (``ocr_queue``).

Queue records are page images with ``record_id``, ``filename``,
``mime_type``, ``content``, ``attributes`` and ``queued_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions import names
from docstream.functions.binary import sniff_mime
from docstream.operators import langid, languages, recognition, records
from docstream.session import shared_dir
from docstream.sources.tables import read_table

SPLIT_SOURCE_KEY = "file.source.split.uuid"
SPLIT_TOTAL_KEY = "file.source.split.page.count"
SPLIT_PAGE_KEY = "file.split.page.count"
_WHOLE_NUMBER = r"^[0-9]+$"


def _queue(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ocr_queue")


def _codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "language_codes")


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return langid.profiles_from_table(read_table(spark, base, "lang_profiles"))


def filename_parts(spark: SparkSession, base: str) -> DataFrame:
    """Stem and extension of each queued file name."""
    parts = names.filename_parts("filename")
    return _queue(spark, base).select("record_id", "filename", parts["stem"].alias("stem"), parts["ext"].alias("ext"))


def lang_from_filename(spark: SparkSession, base: str) -> DataFrame:
    """The language tag each queued page name carries before its page number."""
    return _queue(spark, base).select("record_id", "filename", names.lang_from_filename("filename").alias("tag"))


def content_type_check(spark: SparkSession, base: str) -> DataFrame:
    """Records whose declared MIME type disagrees with their leading bytes."""
    queue = _queue(spark, base).select("record_id", "filename", F.col("mime_type").alias("declared"),
                                       sniff_mime("content").alias("sniffed"))
    return queue.where(~F.lower("declared").eqNullSafe(F.lower("sniffed")))


def _whole_number(value) -> F.Column:
    return F.when(value.rlike(_WHOLE_NUMBER), value.try_cast("int"))


def queue_document_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per source document: queued records, declared total, queued pages and whether all are there.

    Page numbers are reduced per (document, page) before the document totals
    are joined back, so a very long document is not gathered into one row.
    """
    attrs = F.col("attributes")
    queue = _queue(spark, base).select(
        F.try_element_at(attrs, F.lit(SPLIT_SOURCE_KEY)).alias("source_record_id"),
        _whole_number(F.try_element_at(attrs, F.lit(SPLIT_TOTAL_KEY))).alias("_total"),
        _whole_number(F.try_element_at(attrs, F.lit(SPLIT_PAGE_KEY))).alias("_page"))
    per_doc = queue.groupBy("source_record_id").agg(F.count(F.lit(1)).alias("records"),
                                                    F.max("_total").alias("declared"))
    per_page = queue.where(F.col("_page").isNotNull()).select("source_record_id", "_page").distinct()
    in_range = (F.col("_page") >= 1) & (F.col("declared").isNull() | (F.col("_page") <= F.col("declared")))
    queued = (per_page.join(per_doc.select("source_record_id", "declared"), "source_record_id")
                      .groupBy("source_record_id").agg(F.count_if(in_range).alias("queued")))
    result = per_doc.join(queued, "source_record_id", "left")
    queued_col = F.coalesce("queued", F.lit(0)).cast("bigint")
    missing = (F.col("declared") - queued_col).cast("bigint")
    return result.select("source_record_id", "records", "declared", queued_col.alias("queued"),
                         missing.alias("missing"), F.coalesce(missing == 0, F.lit(False)).alias("complete"))


def ocr_child_records(spark: SparkSession, base: str) -> DataFrame:
    """The text record recognition will emit for each queued image."""
    return records.ocr_child_records(_queue(spark, base))


def ocr_row_options(spark: SparkSession, base: str) -> DataFrame:
    """Recognition options of each record from its attributes; invalid values fail the record."""
    opts = records.row_options(_queue(spark, base), languages.pack_table(_codes(spark, base)))
    return opts.select("record_id", "page_seg_mode", "engine_mode", "default_language", "data_dir", "route", "error")


def regex_language(df: DataFrame, codes: DataFrame, default: F.Column | str = languages.DEFAULT_LANGUAGE,
                   out: str = "ocr_language") -> DataFrame:
    """The regex-mode language of each record's file name."""
    tagged = languages.filename_tag(df, "filename", "_tag")
    return languages.resolve_language(tagged, "regex", codes, regex_tag="_tag", default=default, out=out,
                                      defaulted="lang_defaulted").drop("_tag")


def ocr_work_units(spark: SparkSession, base: str) -> DataFrame:
    """Records and bytes per (language, page segmentation mode, engine mode) among valid records."""
    codes = _codes(spark, base)
    queue = _queue(spark, base).select("record_id", "filename", "attributes", F.length("content").alias("_bytes"))
    valid = records.row_options(queue, languages.pack_table(codes)).where(F.col("route") == "success")
    resolved = regex_language(valid, codes, default=F.col("default_language"))
    return (resolved.groupBy("ocr_language", "page_seg_mode", "engine_mode")
                    .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes")))


def tag_resolution_audit(spark: SparkSession, base: str) -> DataFrame:
    """Why the regex mode did or did not take each record's language from its name."""
    tagged = languages.filename_tag(_queue(spark, base).select("record_id", "filename"), "filename", "tag")
    status = languages.tag_status(tagged, "tag", _codes(spark, base))
    return (status.groupBy("status", "tag").agg(F.min("code").alias("code"), F.count(F.lit(1)).alias("records"))
                  .select("status", "tag", "code", "records"))


def resolve_language_modes(spark: SparkSession, base: str) -> DataFrame:
    """The recognition language of each record under each of the five selection modes.

    Detection scores the file name's character n-grams against the shipped profiles.
    """
    codes = _codes(spark, base)
    queue = _queue(spark, base).select("record_id", "filename")
    detected = langid.detect_language(queue, _profiles(spark, base), codes, text="filename")
    staged = languages.filename_tag(queue, "filename", "_tag").join(
        detected.select("record_id", F.col("iso3").alias("_detected")), "record_id", "left")
    columns = {"none": "lang_none", "regex": "lang_regex", "textdetection": "lang_detection",
               "regexORtextdetection": "lang_regex_or_detection", "textdetectionORregex": "lang_detection_or_regex"}
    for mode, column in columns.items():
        staged = languages.resolve_language(staged, mode, codes, regex_tag="_tag", detected="_detected",
                                            out=column, defaulted=None)
    return staged.select("record_id", *columns.values())


def attribute_audit_log(spark: SparkSession, base: str) -> DataFrame:
    """Append the audit rows of every queued record's attributes to an audit table and read it back."""
    target = shared_dir(spark, "attribute_audit_log")
    records.attribute_log(_queue(spark, base)).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("record_id", "key", "value")


def recognize_queue(queue: DataFrame, codes: DataFrame, backend, target: str | None = None) -> DataFrame:
    """Options, language, then recognition of every queued image.

    Records with invalid options fail before recognition; those failures and
    the recognition failures form one ``failure`` route. With ``target`` the
    result is written once, one folder per route.
    """
    opts = records.row_options(queue, languages.pack_table(codes))
    bad = opts.where(F.col("route") == "failure")
    good = regex_language(opts.where(F.col("route") == "success").drop("route", "error"), codes,
                          default=F.col("default_language"))
    recognized = recognition.recognize_images(good, backend)
    failed = bad.select("record_id", "filename", "mime_type", "attributes", "page_seg_mode", "engine_mode",
                        "data_dir", "route", "error")
    result = recognized.unionByName(failed, allowMissingColumns=True).drop("queued_at")
    if target is not None:
        records.write_by_route(result, target)
        return result.sparkSession.read.parquet(target)
    return result


def ocr_queue_recognize(spark: SparkSession, base: str, backend) -> DataFrame:
    """Recognise every queued page image with ``backend``; write texts, originals and failures by route."""
    return recognize_queue(_queue(spark, base), _codes(spark, base), backend, shared_dir(spark, "ocr_queue_text"))
