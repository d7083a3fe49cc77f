"""Queues between processing steps: who waits, for how long, and how many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each step and the steps that take what it passes on.
QUEUES = [("FetchFile", "ExtractPdfAttributes"), ("ExtractPdfAttributes", "LogAttributes"),
          ("ExtractPdfAttributes", "SplitPdf"), ("SplitPdf", "ConvertTiff"), ("ConvertTiff", "RecognizeText")]
PASSED_ON, TAKEN = ["success", "files"], ["success", "original", "failure"]
# Back-pressure stops the step before a queue of this many records.
LIMIT = 10_000


def waiting_times(events: DataFrame, queues: list[tuple[str, str]] = QUEUES) -> DataFrame:
    """``processor, record_id, entered_at, left_at``: when each record waited before ``processor``.

    ``events`` holds each event once. ``left_at`` is NULL for records that still wait. Records that the
    step took before they entered its queue, or at that moment, are left out.
    """
    after = F.create_map(*[F.lit(x) for first in dict(queues) for x in
                           (first, F.array(*[F.lit(then) for step, then in queues if step == first]))])
    entered = events.where(F.col("route").isin(PASSED_ON)).select(
        F.explode(F.try_element_at(after, F.col("processor"))).alias("processor"), "record_id", "event_time", F.lit(True).alias("_in"))
    left = events.where(F.col("route").isin(TAKEN)).select("processor", "record_id", "event_time", F.lit(False).alias("_in"))
    times = entered.unionByName(left).groupBy("processor", "record_id").agg(
        F.min(F.when(F.col("_in"), F.col("event_time"))).alias("entered_at"),
        F.min(F.when(~F.col("_in"), F.col("event_time"))).alias("left_at"))
    return times.where("entered_at is not null and (left_at is null or left_at > entered_at)")


def hourly_backlog(waits: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Records that entered, left and waited per step and UTC hour, for hours in which any moved.

    Counts are swept minute by minute: each minute of a queue is a group of its own, with a running
    total that starts at 0. Only the totals of the minutes are then added up along the whole queue.
    """
    moves = waits.select("processor", F.explode(F.array(
        F.struct(F.col("entered_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("step")))).alias("_m")).select("processor", "_m.*")
    # What moves at the same moment counts as one change.
    changes = (moves.where("at is not null").groupBy("processor", F.unix_micros("at").alias("at"))
                    .agg(F.count_if(F.col("step") > 0).alias("entered"), F.count_if(F.col("step") < 0).alias("left"))
                    .withColumn("minute", F.floor(F.col("at") / 60_000_000)))
    inside = Window.partitionBy("processor", "minute").orderBy("at")
    minutes = (changes.withColumn("level", F.sum(F.col("entered") - F.col("left")).over(inside))
                      .groupBy("processor", "minute")
                      .agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"), F.max("level").alias("top"),
                           F.min("at").alias("first")))
    queue = Window.partitionBy("processor").orderBy("minute")
    hours = (minutes.withColumn("after", F.sum(F.col("entered") - F.col("left")).over(queue))
                    .withColumn("before", F.col("after") - F.col("entered") + F.col("left"))
                    .withColumn("hour", F.floor(F.col("minute") / 60)))
    # Those who waited when the hour began count too, unless they moved at its very first moment.
    early = F.when(F.col("first") > F.col("hour") * 3_600_000_000, F.col("before")).otherwise(0)
    peak = F.max(F.greatest(F.col("before") + F.col("top"), early))
    return (hours.groupBy("processor", "hour")
                 .agg(F.sum("entered").alias("entered"), F.sum("left").alias("left"),
                      F.max_by("after", "minute").alias("waiting"), peak.alias("peak"))
                 .select("processor", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "entered", "left", "waiting", "peak",
                         (F.col("peak") >= limit).alias("at_limit")))
