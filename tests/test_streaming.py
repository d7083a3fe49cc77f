"""Streaming jobs: each equals its batch form, and a restart on the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import shutil

from docstream.operators import pages
from docstream.streaming import documents, events
from docstream.streaming.audit import start_audit_log
from test_events import EVENT_SCHEMA
from test_pages import ROWS as PAGE_ROWS
from test_pages import TEXT_SCHEMA


def drain(query):
    query.processAllAvailable()
    query.stop()


def test_hourly_counts_stream_equals_batch(spark, scratch):
    base = dt.datetime(2026, 3, 1, 9, 30)
    rows = []
    for i in range(60):
        event_time = base + dt.timedelta(minutes=13 * i)
        stored = event_time + dt.timedelta(hours=(i % 7) * 9)        # some arrive days late
        rows.append((i, f"r{i}", None, "ConvertTiff" if i % 2 else "SplitPdf", "success" if i % 3 else "failure",
                     None, "f", event_time, stored, 5))
    rows += rows[:10]                                                # repeats
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    folder = os.path.join(scratch, "events")
    ordered = sorted(rows, key=lambda r: r[8])
    for part in range(6):
        chunk = ordered[part * len(ordered) // 6:(part + 1) * len(ordered) // 6]
        path = os.path.join(folder, f"part-{part:03d}")
        spark.createDataFrame(chunk, EVENT_SCHEMA).coalesce(1).write.parquet(path)
    files = []
    for part in range(6):
        path = os.path.join(folder, f"part-{part:03d}")
        files += [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for i, f in enumerate(files):
        target = os.path.join(watched, f"p{i:03d}.parquet")
        shutil.copyfile(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    checkpoint, output = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for max_files in (2, 100):
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", max_files).parquet(watched)
        drain(events.start_hourly_counts(spark, stream, checkpoint, output, trigger_seconds=0.1))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(output, "current")).drop("event_day").collect())
    want = sorted(tuple(r) for r in events.hourly_event_counts(df).collect())
    assert got == want


def test_document_assembly_stream_equals_batch(spark, scratch):
    df = spark.createDataFrame(PAGE_ROWS, TEXT_SCHEMA)
    watched = os.path.join(scratch, "pages")
    for i, row in enumerate(reversed(PAGE_ROWS)):                   # later versions arrive first
        spark.createDataFrame([row], TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(watched)
    checkpoint, output = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    for max_files in (3, 100):
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", max_files).parquet(watched)
        drain(documents.start_document_assembly(spark, stream, checkpoint, output, trigger_seconds=0.1))
    got = sorted(tuple(r) for r in documents.read_documents(spark, output).collect())
    want = sorted(tuple(r) for r in pages.merge_documents(pages.current_pages(df)).collect())
    assert got == want


def test_assembly_runs_without_python_and_writes_only_changed_documents(spark, scratch):
    """Page texts never go to Python workers, whose memory would grow with them; a page again changes nothing."""
    df = spark.createDataFrame(PAGE_ROWS, TEXT_SCHEMA)
    every = df.select("split_source.record_id").distinct().count()
    for batch_id, changed in ((0, every), (1, 0), (0, every)):
        found = documents.assemble_batch(df, batch_id, scratch)
        assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == changed


def test_audit_stream_equals_batch(spark, scratch):
    from docstream.operators.records import attribute_log
    schema = "record_id string, filename string, content binary, attributes map<string,string>"
    rows = [(f"r{i}", "a", bytearray(b""), {"k": str(i), "x": ""}) for i in range(7)]
    queue = os.path.join(scratch, "queue")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(queue)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(queue)
    output = os.path.join(scratch, "audit")
    drain(start_audit_log(stream, os.path.join(scratch, "ck"), output, trigger_seconds=0.1))
    drain(start_audit_log(spark.readStream.schema(schema).parquet(queue), os.path.join(scratch, "ck"), output,
                          trigger_seconds=0.1))
    got = sorted(tuple(r) for r in spark.read.parquet(output).collect())
    want = sorted(tuple(r) for r in attribute_log(spark.createDataFrame(rows, schema)).collect())
    assert got == want and len(got) == 14


class WrapRenderer:
    """Stand-in renderer for the test: wraps the page PDF behind a marker."""

    def render(self, pdf: bytes, dpi: int) -> bytes:
        if not pdf.startswith(b"%PDF-"):
            raise ValueError("not a PDF page")
        return b"RASTER\n" + pdf


class UnwrapRecognizer:
    """Stand-in recognizer for the test: returns the strings the wrapped page draws."""

    def recognize(self, image: bytes, options: dict) -> str:
        import re
        if not image.startswith(b"RASTER\n"):
            raise ValueError("not an image")
        return " ".join(m.decode("latin-1") for m in re.findall(rb"\((.*?)\) Tj", image))
