"""Pages cut from PDFs with shared resources, and frames of TIFF scans. All files are made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import struct
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from docstream.operators import frames
from docstream.plans import inbox

FILE = "path string, modification_time timestamp, length bigint, content binary"


def as_files(spark, contents):
    return spark.createDataFrame([(f"file:/in/{n}", dt.datetime(2026, 3, 1), len(c), c) for n, c in contents], FILE)


def scan(*sizes: tuple[int, int], order: str = "<", inverted: bool = False) -> bytes:
    """A TIFF with one grey frame per size, two strips each."""
    out = (b"II*\0" if order == "<" else b"MM\0*") + b"\0" * 4
    link = 4
    for width, height in sizes:
        pixels = bytes((x * 7 + len(out)) % 256 for x in range(width * height))
        first = len(out)
        out += pixels
        rows = (height + 1) // 2
        cuts = [(first, rows * width), (first + rows * width, (height - rows) * width)]
        tables = len(out)
        out += b"".join(struct.pack(order + "I", c[i]) for i in (0, 1) for c in cuts)
        fields = [(256, 4, 1, width), (257, 4, 1, height), (258, 4, 1, 8), (259, 4, 1, 1), (262, 4, 1, 0 if inverted else 1),
                  (273, 4, 2, tables), (277, 4, 1, 1), (278, 4, 1, rows), (279, 4, 2, tables + 8)]
        at = len(out)
        out = out[:link] + struct.pack(order + "I", at) + out[link + 4:]
        out += struct.pack(order + "H", len(fields)) + b"".join(struct.pack(order + "HHII", *f) for f in fields) + b"\0" * 4
        link = len(out) - 4
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frames_of_the_inbox(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = Counter()
    seen = set()
    for r in pq.read_table(os.path.join(base, "inbox_files.parquet")).to_pylist():
        key = r["path"], r["modification_time"], r["content"]
        if r["path"].lower().endswith((".tif", ".tiff")) and key not in seen:
            seen.add(key)
            expected["original" if r["content"][:4] == b"II*\0" else "failure"] += 1
    got = inbox.tiff_split_frames(spark, base)
    routes = Counter(r["route"] for r in got.collect())
    assert routes["original"] + routes["failure"] == sum(expected.values()) and routes["files"] >= routes["original"] > 0
