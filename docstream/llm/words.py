"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. Hashes of words
and of word sequences come from prefix sums of a polynomial, so a column costs a
few vector operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n (at least)."""
    key = int(base)
    if key not in _powers or len(_powers[key][0]) < n:
        size = 1 << max(16, n.bit_length())
        inverse = np.uint64(pow(key, -1, 1 << 64))
        tables = []
        for factor in (base, inverse):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > 1 << 22:
            return tables[0], tables[1]
        _powers[key] = (tables[0], tables[1])
    return _powers[key]


def _sequence_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Position-independent polynomial of ``values[start:end]`` for each range."""
    up, down = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte range of ``data``; equal bytes have equal hashes."""
    return mix(_sequence_sums(_CODES[data], starts, ends, _BYTE_BASE))


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of words, given by their ``hashes``; equal words have equal hashes."""
    return mix(_sequence_sums(hashes, starts, ends, _WORD_BASE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def byte_rows(values: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """A binary or string column whose rows are the bytes of ``values`` up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    large = pa.large_string() if pa.types.is_string(kind) else pa.large_binary()
    return pa.Array.from_buffers(large, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(kind)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes, one text at least."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        totals, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = totals[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(totals, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


class Words:
    """Words of a text column: byte ranges, and ``first[i]:first[i + 1]`` as the words of row i.

    ``between`` tells for every byte value whether it separates words.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = _SPACE):
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(between[self.data], out=inside[:-1])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (edge | ~before))
        self.ends = np.flatnonzero(before & (edge | ~inside))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, fold: bool = False) -> np.ndarray:
        """One hash per word; ``fold`` reads A-Z as a-z."""
        codes, out, at = (_FOLDED if fold else _CODES), np.empty(len(self.starts), np.uint64), 0
        while at < len(out):
            low = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, low + (1 << 18), side="right")))
            part = codes[self.data[low: self.ends[end - 1]]]
            out[at:end] = _sequence_sums(part, self.starts[at:end] - low, self.ends[at:end] - low, _BYTE_BASE)
            at = end
        return mix(out)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one row, and the word each starts at."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(hashes))
        at = at[at + size <= last]
        return mix(_sequence_sums(hashes, at, at + size, _WORD_BASE)), at

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Case-folded shingles of all rows in row order, and the offsets of the rows.

        A row with fewer words than ``size`` gives its whole sequence as one shingle.
        """
        hashes = self.hashes(fold=True)
        counts = np.where(self.counts == 0, 0, np.maximum(self.counts - size + 1, 1))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        row = np.repeat(np.arange(len(counts)), counts)
        starts = self.first[:-1][row] + np.arange(len(row)) - offsets[:-1][row]
        ends = np.minimum(starts + size, self.first[1:][row])
        return mix(_sequence_sums(hashes, starts, ends, _WORD_BASE)), offsets

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The text of each row's words for which ``kept`` is true, joined by one space."""
        starts, ends = self.starts[kept], self.ends[kept]
        stops = np.cumsum(ends - starts + 1)
        source = np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends + 1 - stops, ends - starts + 1)
        text = np.append(self.data, np.uint8(32))[source]
        text[stops - 1] = 32
        words = np.concatenate([[0], np.cumsum(kept)])[self.first]
        last = words[1:][np.diff(words) > 0] - 1
        rows = np.concatenate([[0], stops])[words[1:]] - np.cumsum(np.diff(words) > 0)
        return byte_rows(np.delete(text, stops[last] - 1), rows, pa.string())
