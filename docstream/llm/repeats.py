"""Removal of word passages that an earlier document already holds.

Every word starts a suffix of its document. A tree of suffixes is grown only as deep as
needed: suffixes are first split by a prefix of 25 words, chosen by content; prefixes that
stay in one document are leaves and go no further. The others are extended to 50 words.
The nodes at that depth with several documents are the repeated passages. Nodes are keyed
by a hash of their path and spread over all tasks, so no subtree has to fit in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.passages import WINDOW, anchors, keyed, shared_prefixes
from docstream.llm.storage import stored
from docstream.llm.words import Words, slices
from docstream.session import ship_package


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth-50 nodes below the shared prefixes of each row: path hash and word position."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        starts, prefix, _ = anchors(words, hashes)
        row = np.searchsorted(words.first, starts, side="right") - 1
        shared = np.zeros(len(starts), bool)
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
        for i, own in enumerate(batch.column("prefixes")):
            part = slice(edges[i], edges[i + 1])
            shared[part] = np.isin(prefix[part].view(np.int64), own.values.to_numpy())
        nodes, _ = words.windows(hashes, WINDOW)
        row, starts = row[shared], starts[shared]
        take = pa.array(row)
        yield pa.record_batch([
            batch.column("row_key").take(take), batch.column("doc_id").take(take),
            pa.array(nodes[shared].view(np.int64)), pa.array((starts - words.first[row]).astype(np.int32))],
            names=["row_key", "doc_id", "node", "position"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words covered by the windows listed in ``positions``."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        removed, digests, texts = [], [], []
        data = words.data.tobytes()
        for i, positions in enumerate(batch.column("positions")):
            first, count = words.first[i], words.counts[i]
            change = np.zeros(count + 1, np.int64)
            if positions.is_valid:
                at = np.unique(positions.values.to_numpy())
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            kept = first + np.flatnonzero(np.cumsum(change[:count]) == 0)
            text = b" ".join([data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
            removed.append(count - len(kept))
            digests.append(hashlib.sha256(text).hexdigest())
            texts.append(text)
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(words.counts), pa.array(removed, pa.int64()),
            pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove from each text the words of 50-word passages that a smaller ``doc_id`` holds.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id, n_words, n_removed,
    kept_sha256, kept_text``, where the kept words are joined by one space. Passages are
    judged on the input, not on what is left of it. A null or empty text has no words. Rows
    with the same ``doc_id`` leave each other alone; a null ``doc_id`` counts as the largest.
    """
    ship_package(documents.sparkSession)
    rows = keyed(documents)
    nodes = stored(rows.join(shared_prefixes(rows), "row_key").select("row_key", "doc_id", "text", "prefixes")
                       .mapInArrow(_extend, "row_key long, doc_id long, node long, position int"), "passage-nodes")
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("row_key").alias("high"),
                                      F.min("row_key").alias("low")).filter("low < high").drop("low", "high")
    repeated = (nodes.join(first, "node").filter("first_id < coalesce(doc_id, 9223372036854775807)")
                     .groupBy("row_key").agg(F.collect_set("position").alias("positions")))
    return (rows.join(repeated, "row_key", "left").select("doc_id", "text", "positions")
                .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))
