"""Fingerprints of documents from the phrases of a Lempel-Ziv parse.

A text is cut into phrases, each the shortest string that is not a phrase yet. Texts that
compress well together share phrases; the smallest hashes of the phrase set estimate how many.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.words import range_hashes, slices
from docstream.session import ship_package

KEPT = 64


def parse(data: bytes, start: int, phrases: dict[int, int], cuts: list[int]) -> int:
    """Cut ``data`` from ``start`` on into new phrases; returns where the open last one begins.

    ``phrases`` is a tree: the number of a phrase times 256 plus a byte leads to the longer phrase.
    """
    follow, cut, node, new = phrases.get, cuts.append, 0, (len(phrases) + 1) << 8
    for end, byte in enumerate(data[start:] if start else data, start + 1):
        longer = follow(node | byte)
        if longer is None:
            phrases[node | byte] = new
            new += 256
            node = 0
            cut(end)
        else:
            node = longer
    return cuts[-1] if cuts else 0


def fingerprint(data: bytes, cuts: list[int]) -> list[int]:
    """The smallest 32-bit hashes of the phrases that end at ``cuts``, and of the rest of the text."""
    if not data:
        return []
    ends = np.array(cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)])
    starts = np.concatenate([[0], ends[:-1]])
    hashes = range_hashes(np.frombuffer(data, np.uint8), starts, ends) >> np.uint64(32)
    return sorted(set(np.sort(hashes)[:2 * KEPT].tolist()))[:KEPT]


def likeness(a: list[int], b: list[int]) -> float:
    """Estimated share of common phrases, from the smallest hashes of the union."""
    if not a or not b:
        return float(len(a) == len(b))
    own, other = set(a), set(b)
    least = sorted(own | other)[:KEPT]
    return sum(x in own and x in other for x in least) / len(least)


class Parsed:
    """A text with its fingerprint, and the parse of its first two thirds to continue from."""

    def __init__(self, doc_id: int | None, text: str):
        self.doc_id, self.text, self.replaced = doc_id, text, len(text) // 3
        data, self.head = text.encode(), text[: len(text) - self.replaced].encode()
        self.phrases: dict[int, int] = {}
        self.cuts: list[int] = []
        self.open = parse(self.head, 0, self.phrases, self.cuts)
        cuts = list(self.cuts)
        parse(data, self.open, dict(self.phrases), cuts)
        self.prints = fingerprint(data, cuts)

    def edited(self, following: str) -> tuple[bytes, list[int]]:
        """The text with its last third replaced by the start of another, and its fingerprint."""
        data = self.head + following[: self.replaced].encode()
        parse(data, self.open, self.phrases, self.cuts)
        return data, fingerprint(data, self.cuts)


def _hex(prints: list[int]) -> str:
    return struct.pack(f">{len(prints)}I", *prints).hex()


COLUMNS = {"doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
           "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
_ARROW = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each range followed by the row it borrows from the next range."""
    held = None
    for batch in slices(batches):
        out = []
        for doc_id, text, lent in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lent"))):
            row = Parsed(doc_id, text)
            if held:
                edited, prints = held.edited(text)
                out.append((held.doc_id, len(held.text), hashlib.sha256(edited).hexdigest(), _hex(held.prints),
                            _hex(prints), likeness(held.prints, prints), likeness(held.prints, row.prints)))
            held = None if lent else row
        columns = zip(*out) if out else [[]] * len(COLUMNS)
        yield pa.record_batch([pa.array(c, _ARROW[k]) for c, k in zip(columns, COLUMNS.values())], names=list(COLUMNS))


def fingerprint_documents(documents: DataFrame, range_rows: int = 4000) -> DataFrame:
    """Fingerprint every text and an edited form of it, in which the next document replaces its last third.

    Takes ``doc_id`` and ``text``. The next document has the next smaller ``doc_id``; the last is
    followed by the first. Rows of equal id are ordered by text, a null id comes last, a null
    text counts as empty. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. Two empty texts are alike (1), an empty and
    another text are not (0).

    Rows are dealt into ranges of about ``range_rows`` ids. Each range also gets the text that
    starts the next one, so ranges are independent, and a task reads them as a stream.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    steps = max(2, round(rows.count() / range_rows))
    marks = np.array(rows.agg(F.percentile_approx("doc_id", [i / steps for i in range(1, steps)], 20 * steps)).first()[0]
                     or [], np.int64)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        found = len(marks) - np.searchsorted(marks, ids.fillna(0).to_numpy(np.int64))
        return pd.Series(np.where(ids.isna(), len(marks) + 1, found))

    rows = rows.withColumn("range", place("doc_id"))
    firsts = sorted(tuple(r) for r in rows.select("range", "doc_id").groupBy("range").agg(F.max("doc_id")).collect())
    if not firsts:
        return spark.createDataFrame([], SCHEMA)
    borrowed = spark.createDataFrame(
        [(before[0], *first) for before, first in zip([firsts[-1], *firsts[:-1]], firsts)],
        "borrower int, first_range int, first_id long")
    starts = (rows.join(F.broadcast(borrowed), (F.col("range") == F.col("first_range"))
                        & F.col("doc_id").eqNullSafe(F.col("first_id")))
                  .groupBy("borrower", "doc_id").agg(F.min("text").alias("text"))
                  .select("doc_id", "text", F.col("borrower").alias("range"), F.lit(True).alias("lent")))
    return (rows.withColumn("lent", F.lit(False)).unionByName(starts)
                .repartition("range").sortWithinPartitions("range", "lent", F.desc_nulls_last("doc_id"), "text")
                .select("doc_id", "text", "lent").mapInArrow(_compare, SCHEMA))
