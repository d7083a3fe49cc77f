"""Ranked search over whole texts with bit-sliced signatures.

Every document has a signature, a Bloom filter of its terms. The signatures of a group of
documents are stored across: one row of bits for each position, one column for each document.
The rows of a term, combined by *and*, show which documents may hold it, and a few documents
too many. The weights of a query's terms, added up over these columns, are an upper bound on
every document's score. Only documents whose bound reaches the tenth-best score known so far
are read again and scored exactly, so the result is that of scoring all.

A document also enters how often it holds a term, in powers of two, as further entries. That
keeps the bounds close to the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.passages import keyed
from docstream.llm.storage import likely_in, stored
from docstream.llm.words import Words, byte_rows, mix, slices
from docstream.session import ship_package

# Share of the document's length in the normalisation of term counts, in hundredths.
LENGTH_SHARE = 90
PROBES, BITS_PER_ENTRY, GROUP, SLICE_BYTES = 3, 16, 1024, 4 << 20
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
INDEX = ("keys binary, lengths binary, width long, slices binary, terms binary, counts binary, "
         "documents long, all_terms long")


def document_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z read as a-z, and the number of terms of each row."""
    words = Words(column, _BETWEEN)
    return words.hashes(fold=True), words.counts


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of terms that occur ``2**level`` times or more, PROBES for each."""
    both = mix(terms + np.uint64(level))
    step = both >> np.uint64(32) | np.uint64(1)
    return np.stack([(both + np.uint64(i) * step & np.uint64(width - 1)).astype(np.int64) for i in range(PROBES)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SLICE_BYTES):
        terms, lengths = document_terms(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), lengths)
        _, first, times = np.unique(terms + mix(row.astype(np.uint64)), return_index=True, return_counts=True)
        terms, row = terms[first], row[first]
        vocabulary, counts = np.unique(terms, return_counts=True)
        keys = batch.column("row_key").to_numpy(zero_copy_only=False)
        entries = np.bincount(row, minlength=batch.num_rows) * 2
        width = np.where(lengths > 0, 1 << np.ceil(np.log2(np.maximum(entries * BITS_PER_ENTRY // 2, 64))).astype(np.int64), 0)
        about = [vocabulary.tobytes(), counts.astype("<i8").tobytes(), int((lengths > 0).sum()), int(lengths.sum())]
        out = []
        for size in np.unique(width[width > 0]).tolist():
            members = np.flatnonzero(width == size)
            for members in np.split(members, range(GROUP, len(members), GROUP)):
                place = np.full(batch.num_rows, -1)
                place[members] = np.arange(len(members))
                own = np.flatnonzero(place[row] >= 0)
                bits, level = np.zeros((size, len(members)), bool), 0
                while len(own):
                    bits[_places(terms[own], level, size), place[row[own]]] = True
                    level += 1
                    own = own[times[own] >> level > 0]
                out.append([keys[members].tobytes(), lengths[members].astype("<i8").tobytes(), size,
                            np.packbits(bits, axis=1).tobytes(), *about])
                about = [None] * 4
        if out:
            yield pa.record_batch([pa.array(c, pa.int64() if i in (2, 6, 7) else pa.binary()) for i, c in enumerate(zip(*out))],
                                  names=[part.split()[0] for part in INDEX.split(", ")])


def build_index(documents: DataFrame) -> DataFrame:
    """Signatures, lengths and term counts of all ``documents``, stored in groups for :func:`search`."""
    ship_package(documents.sparkSession)
    return stored(keyed(documents).select("row_key", "text").mapInArrow(_signatures, INDEX), "signatures")


class Queries:
    """A block of queries: their distinct terms with weights, and which query holds which."""

    def __init__(self, texts: list[str]):
        hashes, counts = document_terms(pa.array(texts, pa.string()))
        own = [np.unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])]
        self.terms = np.unique(hashes)
        self.asked = np.flatnonzero([len(x) for x in own])
        self.members = np.searchsorted(self.terms, np.concatenate([*own, self.terms[:0]]))
        self.starts = np.cumsum([0, *(len(own[i]) for i in self.asked)])[:-1].astype(np.int64)
        self.weights, self.documents, self.all_terms = np.zeros(len(self.terms), np.int64), 0, 0

    def weigh(self, found: np.ndarray, documents: int, all_terms: int) -> None:
        """Set the weights from the number of documents that hold each term."""
        self.documents, self.all_terms = documents, all_terms
        self.weights[:] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()]

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.all_terms for n in lengths.tolist()], np.int64)

    def scores(self, times: np.ndarray, norm: int) -> np.ndarray:
        """Exact score of one document, which holds each term ``times`` times, for each query with terms."""
        parts = self.weights * (1_000_000_000 * times // (1000 * times + 8 * norm))
        return np.add.reduceat(parts[self.members], self.starts)

    def bounds(self, slices_: bytes, width: int, lengths: np.ndarray) -> np.ndarray:
        """For each query with terms and each document of a group, a score that it does not exceed."""
        bits = np.frombuffer(slices_, np.uint8).reshape(width, -1)
        most = np.zeros((len(self.terms), len(lengths)), np.float32)
        row, held, level = np.arange(len(self.terms)), None, 0
        while len(row):
            places = _places(self.terms[row], level, width)
            held = np.bitwise_and.reduce(bits[places], axis=0) & (255 if held is None else held)
            some = held.any(axis=1)
            row, held = row[some], held[some]
            most[row] += np.unpackbits(held, axis=1, count=len(lengths)) * np.float32(1 << level)
            level += 1
        used = np.flatnonzero(most.any(axis=1))
        most[used] *= self.weights[used, None] * 1e6 / (most[used] + self.norms(lengths) * 0.008)
        return np.add.reduceat(most[self.members], self.starts, axis=0) * 1.00001


def _holders(terms: np.ndarray):
    """Documents that hold each term, in one row for each term and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, counts in zip(batch.column("terms"), batch.column("counts")):
                own, counts = np.frombuffer(own.as_buffer(), "<u8"), np.frombuffer(counts.as_buffer(), "<i8")
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                totals += np.where(own[at] == terms, counts[at], 0)
        yield pa.record_batch([pa.array(np.arange(len(terms))), pa.array(totals)], names=["term", "held"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for keys, lengths, width, bits in zip(*(batch.column(c) for c in ("keys", "lengths", "width", "slices"))):
            yield (np.frombuffer(keys.as_buffer(), "<i8"),
                   queries.bounds(bits.as_buffer(), width.as_py(), np.frombuffer(lengths.as_buffer(), "<i8")))


def _rows(queries: Queries, asked: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(queries.asked[asked].astype(np.int32)), pa.array(keys), pa.array(bounds.astype(np.float64))],
                           names=["query", "row_key", "bound"])


def _promising(queries: Queries, top: int):
    """The documents of each task with the highest bounds, ``top`` for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.asked), 0), np.float32)
        names = np.zeros((len(queries.asked), 0), np.int64)
        for keys, bounds in _groups(batches, queries):
            best = np.concatenate([best, bounds], axis=1)
            names = np.concatenate([names, np.broadcast_to(keys, bounds.shape)], axis=1)
            if best.shape[1] > top:
                chosen = np.argpartition(-best, top - 1, axis=1)[:, :top]
                best, names = np.take_along_axis(best, chosen, 1), np.take_along_axis(names, chosen, 1)
        asked, at = np.nonzero(best)
        yield _rows(queries, asked, names[asked, at], best[asked, at])
    return run


def _not_excluded(queries: Queries, least: np.ndarray):
    """All pairs of a query and a document whose bound reaches the query's ``least`` score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bounds in _groups(batches, queries):
            asked, at = np.nonzero(bounds >= least[:, None])
            yield _rows(queries, asked, keys[at], bounds[asked, at])
    return run


def _score(queries: Queries):
    place = np.full(int(queries.asked.max(initial=0)) + 1, -1)
    place[queries.asked] = np.arange(len(queries.asked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, lengths = document_terms(batch.column("text"))
            at = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
            known = queries.terms[at] == terms
            norms, ends, asked, scores = queries.norms(lengths), np.cumsum(lengths), [], []
            for end, length, norm, wanted in zip(ends.tolist(), lengths.tolist(), norms.tolist(), batch.column("asked")):
                own = slice(end - length, end)
                wanted = wanted.values.to_numpy()
                times = np.bincount(at[own][known[own]], minlength=len(queries.terms))
                asked.append(wanted)
                scores.append(queries.scores(times, norm)[place[wanted]])
            row = np.repeat(np.arange(batch.num_rows), [len(x) for x in asked])
            yield pa.record_batch([
                pa.array(np.concatenate(asked)), batch.column("doc_id").take(pa.array(row)),
                batch.column("row_key").take(pa.array(row)), pa.array(np.concatenate(scores))],
                names=["query", "doc_id", "row_key", "score"])
    return run


def _best(rows: DataFrame, documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Exact scores above 0 of the given pairs, the ``top`` best for each query."""
    wanted = stored(rows.groupBy("row_key").agg(F.collect_set("query").alias("asked")), "candidates")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row_key")
    return (likely_in(keyed(documents), "row_key", wanted).join(wanted, "row_key")
            .mapInArrow(_score(queries), "query int, doc_id long, row_key long, score long").filter("score > 0")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def search(index: DataFrame, documents: DataFrame, queries: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """The ``top`` documents for every query, by exact score.

    ``index`` comes from :func:`build_index` over the same ``documents`` (``doc_id``, ``text``).
    ``queries`` has ``item_id`` and ``text``; rows that repeat both count once. They are worked off
    in blocks of ``block``. Returns ``item_id, rank, doc_id, score`` for documents that score above 0.
    Equal scores are ordered by ``doc_id``, a null id last. Null and empty texts hold no terms: as
    documents they are never found, as queries they find nothing. Repeated documents each take a rank.
    """
    spark = documents.sparkSession
    totals = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("all_terms"), F.lit(0))).first()
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    held: list[tuple[int | None, str]] = []

    def answer() -> DataFrame:
        asked = Queries([text for _, text in held])
        if not len(asked.asked) or not totals[0]:
            return out
        found = (index.filter("terms is not null").select("terms", "counts").mapInArrow(_holders(asked.terms), "term long, held long")
                      .groupBy("term").agg(F.sum("held").alias("held")).toArrow().sort_by("term").column("held").to_numpy())
        asked.weigh(found, *totals)
        groups, pairs = index.select("keys", "lengths", "width", "slices"), "query int, row_key long, bound double"
        first = Window.partitionBy("query").orderBy(F.desc("bound"), "row_key")
        seeds = (groups.mapInArrow(_promising(asked, top), pairs).withColumn("n", F.row_number().over(first)).filter(F.col("n") <= top))
        # ``top`` rows for each query of the block at most.
        known = {r["query"]: r["score"] for r in _best(seeds, documents, asked, top).filter(F.col("rank") == top).collect()}
        least = np.array([known.get(i, 1) for i in asked.asked.tolist()], np.float64)
        best = _best(groups.mapInArrow(_not_excluded(asked, least), pairs), documents, asked, top)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(held)], "query int, item_id long")
        return out.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))

    for row in queries.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).distinct().orderBy("item_id").toLocalIterator():
        held.append(tuple(row))
        if len(held) == block:
            out, held = answer(), []
    return answer() if held else out
