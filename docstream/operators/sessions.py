"""Gap-based sessions over a time column, without one task per key.

A plain window ordered by time per key sends all of a key's rows to one
task, and one scanner station may hold a large share of all files. Rows are
instead windowed per (key, time bucket); only one summary row per bucket is
ordered per key to link sessions that cross bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def session_starts(df: DataFrame, key: str, time: str, gap_seconds: int,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start``: the time of the first row of the row's session.

    A session starts at a key's first row and wherever the gap to the
    previous row of the key exceeds ``gap_seconds`` (a gap of exactly
    ``gap_seconds`` continues the session).
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time))
    staged = df.withColumn("_t", t).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_t")
    staged = staged.withColumn("_prev", F.lag("_t").over(in_bucket))

    summary = staged.groupBy(key, "_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(per_key))
    staged = staged.join(summary.select(key, "_bucket", "_prev_last"), [key, "_bucket"])
    previous = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    staged = staged.withColumn("_starts", previous.isNull() | ((F.col("_t") - previous) > gap_us))

    # Latest session start per bucket, carried across buckets that start none.
    starts = (staged.where("_starts").groupBy(key, "_bucket").agg(F.max("_t").alias("_bucket_start")))
    carried = (summary.select(key, "_bucket").join(starts, [key, "_bucket"], "left")
               .withColumn("_carry", F.last("_bucket_start", ignorenulls=True).over(
                   per_key.rowsBetween(Window.unboundedPreceding, -1))))
    staged = staged.join(carried.select(key, "_bucket", "_carry"), [key, "_bucket"])
    running = F.max(F.when(F.col("_starts"), F.col("_t"))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start_us = F.coalesce(running, F.col("_carry"))
    return (staged.withColumn("session_start", F.timestamp_micros(start_us))
                  .drop("_t", "_bucket", "_prev", "_prev_last", "_starts", "_carry"))
