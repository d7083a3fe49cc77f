"""Passages shared between documents, from a sparse suffix array.

Suffixes are kept only where they start at a content-selected word: the anchor of some
50-word windows, so that equal windows keep the same suffixes. Suffixes with the same anchor
are grouped together with the words around it that those windows cover. Where all rows agree
on these words, all of them are shared. Elsewhere every 50-word window around the anchor is
grouped by itself, so a window is found however many rows hold it and wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.passages import WINDOW, anchors, keyed
from docstream.llm.storage import stored
from docstream.llm.words import Words, sequence_hashes, slices
from docstream.session import ship_package


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each row with the range that their windows cover and a hash of its words."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        starts, prefix, at = anchors(words, hashes)
        # The windows of an anchor follow each other.
        first = np.flatnonzero(np.diff(at, prepend=-1))
        start, end = starts[first], starts[np.append(first, len(at))[1:] - 1] + WINDOW
        row = np.searchsorted(words.first, start, side="right") - 1
        yield pa.record_batch([
            batch.column("row_key").take(pa.array(row)), pa.array(prefix[first].view(np.int64)),
            pa.array(sequence_hashes(hashes, start, end).view(np.int64)),
            pa.array((start - words.first[row]).astype(np.int32)), pa.array((end - words.first[row]).astype(np.int32))],
            names=["row_key", "prefix", "around", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each row around the anchors listed in ``prefixes``."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        starts, prefix, _ = anchors(words, hashes)
        windows, _ = words.windows(hashes, WINDOW)
        listed = np.isin(prefix.view(np.int64), batch.column("prefixes").flatten().to_numpy())
        start = starts[listed]
        row = np.searchsorted(words.first, start, side="right") - 1
        yield pa.record_batch([batch.column("row_key").take(pa.array(row)), pa.array(windows[listed].view(np.int64)),
                               pa.array((start - words.first[row]).astype(np.int32))],
                              names=["row_key", "window", "start"])


def shared_passages(documents: DataFrame) -> DataFrame:
    """Find the passages of 50 words or more that each document shares with another.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id, n_passages, n_shared,
    passages``: the merged word ranges as ``start:end`` (end exclusive), comma-joined, with
    their number and the words in them. Null, empty and short texts have none. Equal rows
    (same id and text) count as one.
    """
    ship_package(documents.sparkSession)
    rows = keyed(documents)
    suffixes = stored(rows.select("row_key", "text").mapInArrow(
        _suffixes, "row_key long, prefix long, around long, start int, end int"), "suffixes")
    several = F.min("row_key") < F.max("row_key")
    # Both sides of these joins are stored, so that adaptive execution can deal out the rows of a very common passage.
    shared = stored(suffixes.groupBy("prefix").agg(
        several.alias("several"), (F.min("around") == F.max("around")).alias("alike")).filter("several").drop("several"),
        "shared-anchors")
    found = stored(suffixes.join(shared, "prefix"), "shared-suffixes")
    unlike = found.filter("not alike").groupBy("row_key").agg(F.collect_set("prefix").alias("prefixes"))
    windows = stored(rows.join(unlike, "row_key").select("row_key", "text", "prefixes")
                         .mapInArrow(_windows, "row_key long, window long, start int"), "windows")
    common = stored(windows.groupBy("window").agg(several.alias("several")).filter("several").select("window"),
                    "shared-windows")
    ranges = (found.filter("alike").select("row_key", "start", "end")
                   .union(windows.join(common, "window").select("row_key", "start", F.col("start") + WINDOW)))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, x: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    found = ranges.groupBy("row_key").agg(merged.alias("found"))
    return rows.select("row_key", "doc_id").join(found, "row_key", "left").select(
        "doc_id", F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_passages"),
        F.coalesce(F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]),
                   F.lit(0).cast("long")).alias("n_shared"),
        F.coalesce(F.array_join(F.transform("found", lambda x: F.concat_ws(":", x["start"], x["end"])), ","),
                   F.lit("")).alias("passages"))
