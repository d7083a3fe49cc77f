"""Reports and tables over recognised page texts (``page_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.times import utc_date
from docstream.functions import names
from docstream.functions import text as text_fn
from docstream.operators import accuracy, languages, pages, search
from docstream.plans.langid import best_supported_language
from docstream.session import shared_dir
from docstream.sources.tables import read_table


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_texts")


def _codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "language_codes")


def page_filenames(spark: SparkSession, base: str) -> DataFrame:
    """The page name of every (source document name, page number)."""
    distinct = (_texts(spark, base).select(F.col("split_source.filename").alias("source_filename"), "page_no")
                .distinct())
    return distinct.select("source_filename", "page_no",
                           names.page_filename("source_filename", "page_no", default_ext="pdf").alias("page_name"))


def label_iso3_map(spark: SparkSession, base: str) -> DataFrame:
    """Three-letter code and pack support of every page label."""
    codes = _codes(spark, base)
    labels = _texts(spark, base).where(F.col("lang_label").isNotNull()).select(F.col("lang_label").alias("code")).distinct()
    mapped = languages.map_to_iso3(labels, "code", "iso3", codes)
    return languages.flag_supported(mapped, "iso3", "supported", codes).select("code", "iso3", "supported")


def current_page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The latest recognition of every document page, with its number of versions."""
    current = pages.current_pages(_texts(spark, base))
    return current.select("source_record_id", "page_no", "record_id", "recognized_at", "ocr_language", "text",
                          "versions")


def merge_document_text(spark: SparkSession, base: str) -> DataFrame:
    """One text per source document from its current pages; written as a table and read back."""
    documents = pages.merge_documents(pages.current_pages(_texts(spark, base)))
    target = shared_dir(spark, "document_texts")
    documents.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def page_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Missing, out-of-range and re-recognised pages and disagreeing totals per document."""
    return pages.page_completeness(_texts(spark, base))


def page_text_stats(spark: SparkSession, base: str) -> DataFrame:
    """Pages, blank pages, characters and words of current pages per recognition language."""
    current = pages.current_pages(_texts(spark, base))
    blank = F.col("text").isNull() | F.coalesce(text_fn.is_blank("text"), F.lit(False))
    return current.groupBy("ocr_language").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(blank).alias("blank_pages"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("bigint").alias("characters"),
        F.sum(text_fn.word_count("text")).cast("bigint").alias("words"))


def text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact page counts and approximate text-length percentiles per recognition language."""
    current = pages.current_pages(_texts(spark, base)).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], 10000)
    return (current.groupBy("ocr_language").agg(F.count(F.lit(1)).alias("pages"), q.alias("_q"))
                   .select("ocr_language", "pages", F.col("_q")[0].cast("int").alias("p50"),
                           F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def blank_page_report(spark: SparkSession, base: str) -> DataFrame:
    """Current pages whose text is missing, blank or without letters."""
    current = pages.current_pages(_texts(spark, base))
    reason = (F.when(F.col("text").isNull(), F.lit("null"))
              .when(text_fn.is_blank("text"), F.lit("blank"))
              .when(~text_fn.has_letter("text"), F.lit("no_letters")))
    return (current.select("source_record_id", "page_no", "record_id", "filename", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def daily_recognition_volume(spark: SparkSession, base: str) -> DataFrame:
    """Recognised records and characters per UTC day and language, superseded ones included."""
    records = _texts(spark, base).select("record_id", "recognized_at", "ocr_language", "text").dropDuplicates(["record_id"])
    return (records.groupBy(utc_date("recognized_at").alias("day"), "ocr_language")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("bigint").alias("characters")))


def reocr_language_changes(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive recognitions of a page with a different language pack."""
    return pages.language_changes(_texts(spark, base))


def detected_current_pages(spark: SparkSession, base: str) -> DataFrame:
    """Current pages, without their texts, and ``detected``: the best supported language found in the text.

    Pages are picked by keys and times alone, so a text moves once, to where it is scored. The few
    texts that were recognised again since are scored too.
    """
    current = pages.current_pages(_texts(spark, base).drop("text"))
    return current.join(best_supported_language(spark, base).withColumnRenamed("iso3", "detected"), "record_id", "left")


def ocr_language_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Current pages recognised with a pack other than the language detected in their text."""
    pages_ = detected_current_pages(spark, base)
    return (pages_.where(F.col("detected").isNotNull() & (F.col("detected") != F.col("ocr_language")))
                  .select("record_id", "source_record_id", "page_no", "ocr_language", "detected"))


def document_language_vote(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language by a vote of its current pages' detected languages."""
    pages_ = detected_current_pages(spark, base)
    votes = (pages_.where(F.col("detected").isNotNull()).groupBy("source_record_id", "detected")
                   .agg(F.count(F.lit(1)).alias("n")))
    winner = (votes.groupBy("source_record_id")
                   .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("detected").alias("language"))).alias("_w")))
    totals = pages_.groupBy("source_record_id").agg(F.count(F.lit(1)).alias("pages"))
    return (totals.join(winner, "source_record_id", "left")
                  .select("source_record_id", F.col("_w.language").alias("language"),
                          F.coalesce(-F.col("_w.neg"), F.lit(0)).cast("bigint").alias("votes"), "pages"))


def paged_text_summary(files: DataFrame, codes: DataFrame, default: str = languages.DEFAULT_LANGUAGE) -> DataFrame:
    """Documents, pages and characters per regex-mode recognition language.

    ``files`` has ``doc_id``, ``filename`` and ``text`` whose pages are
    separated by form feeds. Each page is named like a split PDF page, its tag
    lower-cased and resolved (unknown or unsupported codes fall back to
    ``default`` with ``lang_defaulted``).
    """
    split = files.select("doc_id", "filename", F.posexplode(F.split("text", pages.FORM_FEED, -1)).alias("_i", "page"))
    named = split.select("doc_id", F.length("page").alias("_chars"),
                         names.page_filename("filename", F.col("_i") + 1, default_ext="pdf").alias("_page_name"))
    tagged = languages.filename_tag(named, "_page_name", "_tag")
    resolved = languages.resolve_language(tagged, "regex", codes, regex_tag="_tag", default=default)
    return (resolved.groupBy("ocr_language", "lang_defaulted")
                    .agg(F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("pages"),
                         F.sum("_chars").cast("bigint").alias("characters")))


def text_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index of the current page texts; written as a table and read back."""
    target = shared_dir(spark, "search_index")
    # Texts are composed first: Spark forgets how rows are dealt when they pass through Python.
    texts = _texts(spark, base).withColumn("text", text_fn.composed("text"))
    search.write_index(pages.current_pages(texts, whole_documents=True), target, is_composed=True)
    return spark.read.parquet(target)


def document_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Up to ten words that set each document apart from the rest of the archive."""
    return search.keywords(text_search_index(spark, base))


def recognition_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Character error rate per language pack, from the pages that were proofread."""
    return accuracy.error_rates(pages.current_pages(_texts(spark, base)), read_table(spark, base, "page_proofs"))
