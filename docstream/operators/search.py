"""Full-text index of recognised pages, and what it answers.

An index row says how often a document holds a term and on which pages. Documents are found by
joining the rows of a few terms, so a search never reads page texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.functions.text import copied_word, copies, has_letter, terms
from docstream.operators.lookups import MAX_BROADCAST_ROWS

KEYWORDS = 10


def index_rows(pages: DataFrame, is_composed: bool = False) -> DataFrame:
    """``term, source_record_id, occurrences, pages`` for every term of ``pages``.

    ``pages`` has one row per ``source_record_id`` and ``page_no``, with ``text``. Terms are counted
    where the pages lie, before they are sent on, so a frequent word costs a row per task and document.
    If the texts are composed already and a document's pages share a partition, nothing is sent on.
    """
    found = pages.select("source_record_id", "page_no", F.explode(copies(terms("text", is_composed))).alias("_copies"))
    term, occurrences = copied_word("_copies")
    counted = found.select("source_record_id", "page_no", term.alias("term"), occurrences.alias("_n"))
    return counted.groupBy("term", "source_record_id").agg(
        F.sum("_n").alias("occurrences"), F.array_sort(F.collect_set("page_no")).alias("pages"))


def write_index(pages: DataFrame, target: str, is_composed: bool = False) -> None:
    """Write the index of ``pages``; each file is in order of terms, so a search skips most of it."""
    index_rows(pages, is_composed).sortWithinPartitions("term", "source_record_id").write.parquet(target)


def find_documents(index: DataFrame, words: str) -> DataFrame:
    """Documents that hold every word of ``words``: ``source_record_id, occurrences, pages``.

    ``pages`` are those that hold all of them, maybe none. Words are cut and written like the
    indexed texts; without any word nothing is found.
    """
    spark = index.sparkSession
    wanted = sorted(set(spark.createDataFrame([(words,)], "words string").select(terms("words")).first()[0]))
    rows = index.where(F.col("term").isin(wanted))
    common = F.reduce("_all", F.col("_all")[0], F.array_intersect)
    return (rows.groupBy("source_record_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("occurrences").alias("occurrences"),
                                                 F.collect_list("pages").alias("_all"))
                .where(F.col("_n") == len(wanted)).select("source_record_id", "occurrences", F.array_sort(common).alias("pages")))


def keywords(index: DataFrame, most: int = KEYWORDS, looked_up: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The terms with a letter that score highest in each document: frequent there and rare elsewhere.

    The score is ``occurrences * ln(documents / documents with the term)``, rounded to 6 decimals.
    Terms that all documents hold score 0 and are left out. Most rows belong to frequent terms, of which
    at most ``looked_up`` are sent to every task; only the rows of rarer terms are shuffled to count their documents.
    """
    rows = index.where(has_letter("term")).select("source_record_id", "term", "occurrences")
    holders = rows.groupBy("term").agg(F.count(F.lit(1)).alias("_holders"))
    # No more than this many terms can have more rows than their share.
    share = index.count() // looked_up
    frequent = F.broadcast(holders.where(F.col("_holders") > share))
    held = rows.join(frequent, "term")
    if share:
        held = held.unionByName(rows.join(frequent, "term", "left_anti").join(holders, "term"))
    total = rows.select(F.count_distinct("source_record_id").alias("_documents"))
    score = F.round(F.col("occurrences") * F.ln(F.col("_documents") / F.col("_holders")), 6)
    order = Window.partitionBy("source_record_id").orderBy(F.desc("score"), "term")
    return (held.crossJoin(F.broadcast(total)).withColumn("score", score).where(F.col("score") > 0)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
                .select("source_record_id", "rank", "term", "occurrences", "score"))
