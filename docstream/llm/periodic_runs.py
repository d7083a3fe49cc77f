"""Stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats its first ``period`` words, and that no neighbouring
word continues. Two places start a *maximal pair* if the same words follow both for some
length, while the words after that, and the words before the places, differ. A maximal pair
whose places are closer than the length of what they share is a run already: it needs no
extension in either direction.

The pairs come from the tree of LCP intervals, the groups of neighbours in the suffix array
that share a beginning. It is built from the leaves up. Each interval lists its places in
order, together with the class of the word to the left of each. When two intervals are joined,
only places that become neighbours can be one period apart.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.words import Words, mix, slices
from docstream.session import ship_package

# A run has LEAST_WORDS words at least and LEAST_TIMES times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, and how much of it each shares with the next place."""
    size = len(values)
    rank = np.unique(values, return_inverse=True)[1].astype(np.int32)
    levels, width, order = [], 1, np.argsort(rank, kind="stable")
    while rank[order[-1]] < size - 1:
        levels.append(rank)
        key = rank * np.int64(size + 1)
        key[: max(size - width, 0)] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int32)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        width *= 2
    shared = np.zeros(size, np.int64)
    left, right = order[:-1], order[1:]
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + shared[:-1], right + shared[:-1]
        inside = np.flatnonzero((a < size) & (b < size))
        same = inside[levels[level][a[inside]] == levels[level][b[inside]]]
        shared[same] += 1 << level
    return order, shared


def maximal_runs(values: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of a sequence, by start, then period."""
    if len(values) < LEAST_WORDS:
        return []
    order, shared = suffix_array(values)
    classes = [None, *values.tolist()]
    shortest = min(max(LEAST_WORDS - p, (LEAST_TIMES - 1) * p) for p in range(1, LEAST_WORDS + 1))
    found: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, length: int) -> None:
        period = second - first
        if length >= max(LEAST_WORDS - period, (LEAST_TIMES - 1) * period) and classes[first] != classes[second]:
            run = first, length + period
            found[run] = min(found.get(run, period), period)

    def join(one: list[int], other: list[int], length: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for place in small:
            at = bisect_left(large, place)
            if at:
                pair(large[at - 1], place, length)
            if at < len(large):
                pair(place, large[at], length)
        if len(small) * 8 < len(large):
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    waiting: list[tuple[int, list[int]]] = []
    for place, length in zip(order.tolist(), np.where(shared < shortest, 0, shared).tolist()):
        places = [place]
        while waiting and waiting[-1][0] >= length:
            depth, before = waiting.pop()
            places = join(before, places, depth)
        if length:
            waiting.append((length, places))
    return sorted((start, length, period) for (start, length), period in found.items())


def recurring(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs; all runs lie in one of them.

    In a run of period p, each word but the last p has its like within p words. So for every
    power of two, runs of up to that period show as long series of words with a near like.
    """
    key = hashes + mix(row.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    near = np.full(len(key), len(key) + 1)
    same = np.flatnonzero((key[order[1:]] == key[order[:-1]]) & (row[order[1:]] == row[order[:-1]]))
    near[order[same]] = order[same + 1] - order[same]
    starts, ends, reach = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    row_end = np.searchsorted(row, row, side="right")
    while reach < 2 * len(key):
        least = max(LEAST_WORDS - reach, (LEAST_TIMES - 1) * (reach // 2 + 1))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near <= reach, [False]]).astype(np.int8)))
        long = edges[1::2] - edges[::2] >= least
        if long.any():
            starts.append(edges[::2][long])
            ends.append(np.minimum(edges[1::2][long] + reach, row_end[edges[::2][long]]))
        elif not len(edges) or reach > len(key):
            break
        reach *= 2
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(order) else end
    new = np.concatenate([[True], start[1:] >= end[:-1]])[: len(start)]
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)] if len(end) else end


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        row = np.repeat(np.arange(batch.num_rows), words.counts)
        runs, counts = [], np.zeros(batch.num_rows, np.int64)
        change = np.zeros(len(hashes) + 1, np.int64)
        for start, end in zip(*(x.tolist() for x in recurring(hashes, row))):
            first = int(words.first[row[start]])
            for at, length, period in maximal_runs(hashes[start:end]):
                runs.append((start + at - first, length, period))
                counts[row[start]] += 1
                change[start + at + period] += 1
                change[start + at + length] -= 1
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        fields = [pa.array(x, pa.int64()) for x in (zip(*runs) if runs else ([], [], []))]
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(words.counts),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUN))),
            words.joined(np.cumsum(change[:-1]) == 0)], names=["doc_id", "n_words", "runs", "collapsed"])


def find_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text, and the text with each run cut down to one period.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_words, runs, collapsed`` for every row.
    ``runs`` lists ``start, length, period`` in words by start, then period; words count from 0, and
    the period is the smallest. ``collapsed`` joins the words that are left by one space. A null or
    empty text has no words and no runs. Each row stands alone, so repeated ids do not matter.
    """
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
