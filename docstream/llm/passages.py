"""Word sequences that several documents share: selection of the places to compare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.storage import stored
from docstream.llm.words import Words, slices

# Repeated passages have at least WINDOW words. Inside each window, the PREFIX words with the
# smallest hash are its anchor: equal windows have equal anchors, wherever they stand.
WINDOW, PREFIX = 50, 25


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, and hash and start of its anchor."""
    prefixes, at = words.windows(hashes, PREFIX)
    _, starts = words.windows(hashes, WINDOW)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    place = np.zeros(len(hashes), np.int64)
    place[at] = np.arange(len(at))
    first = place[starts]
    best, best_at = prefixes[first], first.copy()
    for step in range(1, WINDOW - PREFIX + 1):
        other = prefixes[first + step]
        lower = other < best
        best = np.where(lower, other, best)
        best_at[lower] = first[lower] + step
    return starts, best, at[best_at]


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        _, prefix, at = anchors(words, words.hashes())
        at, own = np.unique(at, return_index=True)
        row = np.searchsorted(words.first, at, side="right") - 1
        yield pa.record_batch([batch.column("row_key").take(pa.array(row)), pa.array(prefix[own].view(np.int64))],
                              names=["row_key", "prefix"])


def keyed(documents: DataFrame) -> DataFrame:
    """``row_key, doc_id, text`` with a key that equal rows share; null texts become empty."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    return documents.select(F.xxhash64(doc_id, text).alias("row_key"), doc_id.alias("doc_id"), text.alias("text"))


def shared_prefixes(rows: DataFrame) -> DataFrame:
    """``row_key, prefixes``: the anchors of each row that other rows have too."""
    found = stored(rows.select("row_key", "text").mapInArrow(_select, "row_key long, prefix long"), "anchors")
    common = (found.groupBy("prefix").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
                   .filter("low < high").select("prefix"))
    return stored(found.join(common, "prefix").groupBy("row_key")
                       .agg(F.collect_set("prefix").alias("prefixes")), "shared-anchors")
