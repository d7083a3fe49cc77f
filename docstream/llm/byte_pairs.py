"""Byte-pair encoding of whole texts by dynamic programming over byte prefixes.

For every prefix of a piece of text, exactly one token can stand last in its encoding. The
table of these last tokens is built from left to right: a token that ends at a position is
right if merging would leave it beside the last token of the prefix before it. Appending
bytes extends the table without touching it; the encoding is read off backwards.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import threading
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from docstream.llm.words import slices
from docstream.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered per Python worker: a bound on memory only; others are encoded each time.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64
# Workers outlive a job. After so many seconds without a task that encodes, they free what they remember.
IDLE_SECONDS = 5.0


class BytePairs:
    """Encoder and decoder for a rank table ``bytes -> id``, where lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.follows: dict[tuple[bytes, bytes], bool] = {}

    @classmethod
    def load(cls, lines: str) -> BytePairs:
        """Read a rank file: a base64 token and its id on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines()) if token})

    def merged(self, parts: list[bytes], whole: bytes) -> list[bytes]:
        """Join neighbours with the lowest rank, leftmost first, until only ``whole`` could follow."""
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60 or parts[i] + parts[i + 1] == whole:
                break
            parts = parts[:i] + [parts[i] + parts[i + 1]] + parts[i + 2:]
        return parts

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge completes ``token``; None if merging never makes it whole."""
        if token not in self.parts:
            parts = self.merged([token[i:i + 1] for i in range(len(token))], token)
            self.parts[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.parts[token]

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can stand in an encoding, next to ``left`` unless that is empty."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        fits = (len(right) == 1 or self.halves(right) is not None) and (not left or self.compatible(left, right))
        self.follows[left, right] = fits
        return fits

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undoes their merges from the last one back. Whenever two parts met at the border, their
        own merge must not have been due before one of them was taken up into its token.
        """
        ranks, taken = self.ranks, 1 << 60
        while ranks.get(left + right, taken) >= taken:
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                taken, left = left_rank, self.halves(left)[1]
            elif right_rank >= 0:
                # Of equal merges the leftmost comes first, which is the one at the border.
                taken, right = right_rank + 1, self.halves(right)[0]
            else:
                return True
        return False

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Append to ``last`` the last token of every prefix of ``data`` that it lacks.

        ``last[i]`` belongs to the prefix of i bytes. After an edit, keep the entries up to
        the edit and extend from there.
        """
        if not last:
            last.append(b"")
        ranks, follows = self.ranks, self.follows
        for end in range(len(last), len(data) + 1):
            for start in range(end - self.longest if end > self.longest else 0, end):
                token = data[start:end]
                if token in ranks:
                    fits = follows.get((last[start], token))
                    if fits or fits is None and self.can_follow(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token ends at byte {end}")
        return last

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks and self.can_follow(b"", data):
            return [self.ranks[data]]
        last, end, ids = self.extend(data, []), len(data), []
        while end:
            ids.append(self.ranks[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(1)
def _worker_tables(lines: str) -> tuple[BytePairs, dict[str, str], dict[str, bytes]]:
    """The coder, and by piece its ids as text and the bytes decoded from them; kept between tasks."""
    return BytePairs.load(lines), {}, {}


_idle = threading.Timer(0, _worker_tables.cache_clear)


def _keep_tables() -> None:
    _idle.cancel()


def _free_when_idle() -> None:
    """Free the tables of this worker unless another task begins soon."""
    global _idle
    _idle.cancel()
    _idle = threading.Timer(IDLE_SECONDS, _worker_tables.cache_clear)
    _idle.daemon = True
    _idle.start()


def _encode(lines: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_tables()
        try:
            yield from encoded(batches)
        finally:
            _free_when_idle()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (coder, known, decoded), split = _worker_tables(lines), regex.compile(SPLIT).findall
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                pieces = split(text or "")
                new = set(pieces).difference(known)
                for piece in new:
                    ids = coder.encode_piece(piece.encode())
                    known[piece], decoded[piece] = ",".join(map(str, ids)), coder.decode(ids)
                line = ",".join(map(known.__getitem__, pieces))
                rows.append((line, line.count(",") + 1 if line else 0, hashlib.sha256(line.encode()).hexdigest(),
                             hashlib.sha256(b"".join(map(decoded.__getitem__, pieces))).hexdigest()))
                full = len(known) > REMEMBERED
                for piece in new:
                    if full or len(piece) > REMEMBERED_LENGTH:
                        del known[piece], decoded[piece]
            line, count, *digests = zip(*rows)
            columns = [batch.column("doc_id"), pa.array(count, pa.int64()), *(pa.array(d, pa.string()) for d in digests)]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array([np.array(x.split(",") if x else [], np.int32) for x in line], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.record_batch(columns, names=names)
    return run


def encode_texts(documents: DataFrame, rank_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, with digests of the ids and of the text decoded from them.

    Takes ``doc_id`` and ``text``; returns ``doc_id, n_tokens, ids_sha256,
    decoded_sha256`` and, unless left out, ``ids``. ``rank_file`` names a byte-level rank file on the driver; the default is
    the multilingual one in ``TOKENIZER_DIR``. Special tokens are ordinary text. A null text
    counts as empty and has no tokens.
    """
    ship_package(documents.sparkSession)
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, encoding="ascii") as file:
        lines = file.read()
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(lines, with_ids),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
