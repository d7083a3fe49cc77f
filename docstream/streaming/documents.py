"""Streaming document assembly: upsert each document's text as its pages arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docstream.operators.pages import current_pages, merge_documents

PAGE_COLUMNS = ["split_source", "page_no", "page_count", "record_id", "recognized_at", "text"]
BUCKETS = 64


def assemble_batch(pages: DataFrame, batch_id: int, kept: str) -> DataFrame:
    """The documents that the pages of a micro-batch change, assembled from all pages so far.

    Pages are kept as files below ``kept``, by batch and bucket of documents; a replay overwrites its own. Only
    the buckets that the batch touches are read. Later recognitions replace earlier ones whatever their arrival order.
    """
    bucket = F.pmod(F.xxhash64("split_source.record_id"), F.lit(BUCKETS)).cast("int")
    (pages.select(*PAGE_COLUMNS, bucket.alias("bucket")).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(posixpath.join(kept, f"batch={batch_id}")))
    schema = pages.select(*PAGE_COLUMNS, F.lit(0).alias("bucket"), F.lit(0).cast("long").alias("batch")).schema
    stored = pages.sparkSession.read.schema(schema).parquet(kept).where(F.col("batch") <= batch_id)
    touched = [row[0] for row in stored.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
    # Of equal pages the earliest stays, so a document without a page of this batch has not changed.
    current = current_pages(stored.where(F.col("bucket").isin(touched)).select("batch", *PAGE_COLUMNS), whole_documents=True)
    return merge_documents(current, F.max("batch").alias("batch")).where(F.col("batch") == batch_id).drop("batch")


def start_document_assembly(spark: SparkSession, pages: DataFrame, checkpoint: str, output: str,
                            trigger_seconds: float = 1.0) -> StreamingQuery:
    """Upsert assembled documents into ``output``.

    Each micro-batch writes the documents it changed into ``batch=<id>``
    (overwritten on replay); :func:`read_documents` keeps the latest version
    of each document. The pages so far are kept below ``checkpoint``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        documents = assemble_batch(batch, batch_id, posixpath.join(checkpoint, "pages"))
        documents.write.mode("overwrite").parquet(posixpath.join(output, f"batch={batch_id}"))

    return (pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", posixpath.join(checkpoint, "query"))
            .trigger(processingTime=f"{trigger_seconds} seconds").start())


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """The document table: the latest upsert of every document."""
    versions = spark.read.parquet(output)
    latest = Window.partitionBy("source_record_id").orderBy(F.col("batch").desc())
    return (versions.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
                    .drop("_n", "batch"))
