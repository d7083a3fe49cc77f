"""Streaming counts of routing events per hour of event time."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docstream.functions.times import utc_date
from docstream.plans.events import compact_event_log


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per (UTC hour of ``event_time``, processor, route), each ``event_id`` once."""
    return (events.dropDuplicates(["event_id"]).groupBy(F.window("event_time", "1 hour").alias("w"), "processor", "route")
                   .agg(F.count(F.lit(1)).alias("events"))
                   .select(F.col("w.start").alias("window_start"), "processor", "route", "events"))


def start_hourly_counts(spark: SparkSession, events: DataFrame, checkpoint: str, output: str,
                        trigger_seconds: float = 1.0) -> StreamingQuery:
    """Keep the counts of a stream in ``output``/current, one folder per day.

    Every micro-batch is merged by ``event_id`` into a table of events partitioned by day, and
    the days it touches are counted again. So an event counts once, however late or often it
    arrives, and a replayed batch changes nothing.
    """
    table = posixpath.join(output, "events")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        compact_event_log(batch, table)
        days = [row[0] for row in batch.select(utc_date("event_time")).distinct().collect()]
        touched = session.read.parquet(table).where(F.col("event_day").isin(days))
        (hourly_event_counts(touched).withColumn("event_day", utc_date("window_start"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_day").parquet(posixpath.join(output, "current")))

    return (events.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(processingTime=f"{trigger_seconds} seconds").start())
