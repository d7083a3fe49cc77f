"""Values at the edges of the formats: final line breaks, 4-byte letters, long and nested PDF strings, late events."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from docstream.functions.text import word_grams
from docstream.operators.records import _int_option
from docstream.streaming.events import start_hourly_counts


def test_option_with_final_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("6",), ("6\n",), ("-1",), ("",)], "v string").select(_int_option(F.col("v")))
    assert [r[0] for r in rows.collect()] == [6, None, -1, None]


def test_grams_step_by_whole_characters(spark):
    letter = "\U00010400"
    grams = spark.createDataFrame([(letter + "a",)], "w string").select(word_grams(F.col("w"))).first()[0]
    assert sorted(grams) == sorted([letter, "a", " " + letter, letter + "a", "a ", " " + letter + "a", letter + "a "])


def test_events_count_in_any_order_of_arrival(spark, scratch):
    start = dt.datetime(2026, 3, 20, 12)
    schema = "event_id long, processor string, route string, event_time timestamp, stored_at timestamp"
    for part in range(4):
        rows = [(i, "Fetch", "success", start - dt.timedelta(hours=7 * i), start) for i in range(part * 10, part * 10 + 12)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, "in", f"part={part}"))
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "in", "*"))
        query = start_hourly_counts(spark, stream, os.path.join(scratch, "ck"), os.path.join(scratch, "out"), 0.1)
        query.processAllAvailable()
        query.stop()
    counted = spark.read.parquet(os.path.join(scratch, "out", "events"))
    assert counted.count() == 42
    assert spark.read.parquet(os.path.join(scratch, "out", "current")).agg(F.sum("events")).first()[0] == 42
