"""Token ids of a corpus in compact binary files, ordered by document.

Ids are replaced by their frequency rank, so that common ones are small numbers, and written
with as many bytes as each needs. The byte counts stand apart, four to a control byte: a
reader finds all positions with one table lookup and a running sum, without a loop over ids.

A file is a series of blocks, each followed by a line feed. A block holds, in little-endian order:

- the numbers of documents and of data bytes, 64 bits each,
- the id of each document (64 bits), then one byte for each: 1 if the document has an id,
- the token count of each document (32 bits),
- one control byte for every four tokens of a document, the last filled up, then all data bytes.

The folder also holds the table ``ranks``, which leads from ranks back to token ids.
"""

from __future__ import annotations

import functools
import os
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.llm.words import Words, byte_rows, slices
from docstream.session import shared_dir, ship_package

END = 1
# Encodings kept per Python worker, of up to LONGEST ids each: a bound on memory only.
REMEMBERED, LONGEST = 1 << 22, 8
CODED = ["doc_id", "tie", "n_tokens", "control", "data"]
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def _slots(counts: np.ndarray) -> np.ndarray:
    """Places of all numbers if each row takes up whole control bytes, of four places each."""
    ends = np.cumsum(-(-counts // 4) * 4)
    return np.arange(counts.sum()) + np.repeat(ends - np.cumsum(counts) - (-counts % 4), counts)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of rows of numbers below 2**32, and where each row's data bytes end."""
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.zeros((-(-counts // 4)).sum() * 4, np.uint8)
    control[_slots(counts)] = extra
    control = control[0::4] | control[1::4] << 2 | control[2::4] << 4 | control[3::4] << 6
    used = np.arange(4) <= extra[:, None]
    ends = np.concatenate([[0], np.cumsum(extra, dtype=np.int64)])[np.cumsum(counts)] + np.cumsum(counts)
    return control, np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)[used], ends


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all rows, one after the other, from what :func:`pack` made of them."""
    lengths = _LENGTHS[control].reshape(-1)[_slots(counts)]
    starts = np.cumsum(lengths) - lengths
    values = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


class WordEncoder:
    """Encodes text columns word by word and remembers the encodings.

    White space must separate tokens and have none itself, as in tokenizers that mark word
    ends. Then a text's encoding is that of its words, one after the other.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if self._ids("a") * 2 != self._ids(" a\n\ta "):
            raise ValueError("this tokenizer keeps white space; its texts can't be encoded word by word")
        self.words = np.zeros(REMEMBERED, np.uint64)
        self.counts = np.zeros(REMEMBERED, np.uint8)
        self.ids = np.zeros((REMEMBERED, LONGEST), np.min_scalar_type(self.tokenizer.get_vocab_size()))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in row order, and the number of ids of each row."""
        words = Words(column)
        hashes = words.hashes()
        place = (hashes & np.uint64(REMEMBERED - 1)).astype(np.int64)
        missing = np.flatnonzero(self.words[place] != hashes)
        counts, ids = self.counts[place].astype(np.int64), self.ids[place]
        longer = {}
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            data, at = words.data.tobytes(), missing[first]
            texts = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.array([len(x) for x in found])
            rows = np.array([(x + [0] * LONGEST)[:LONGEST] for x in found], self.ids.dtype)
            longer = {i: found[i] for i in np.flatnonzero(lengths > LONGEST).tolist()}
            counts[missing], ids[missing] = lengths[which], rows[which]
            short = lengths <= LONGEST
            keep = (new[short] & np.uint64(REMEMBERED - 1)).astype(np.int64)
            keep, last = np.unique(keep, return_index=True)
            self.words[keep], self.counts[keep], self.ids[keep] = new[short][last], lengths[short][last], rows[short][last]
        totals = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(totals[-1], self.ids.dtype)
        for i in range(LONGEST):
            has = np.flatnonzero(counts > i)
            out[totals[has] + i] = ids[has, i]
        if longer:
            for at, i in zip(missing.tolist(), which.tolist()):
                if i in longer:
                    out[totals[at]: totals[at] + len(longer[i])] = longer[i]
        return out, np.diff(totals[words.first])


@functools.lru_cache(1)
def _worker_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(definition)
        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END)
            ends = np.cumsum(counts + 1) * ids.itemsize
            yield pa.record_batch([batch.column("doc_id"), batch.column("tie"), byte_rows(ids, ends)], names=["doc_id", "tie", "ids"])
    return run


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of bytes, and the number of values in each row."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].view(kind), np.diff(offsets) // kind.itemsize


def _count(kind: np.dtype, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                totals += np.bincount(_flat(batch.column("ids"), kind)[0], minlength=size)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(totals[used])], names=["token", "times"])
    return run


def _recode(kind: np.dtype, ranks: np.ndarray):
    """Coded ranks of each document, so that only these bytes are sent to the task that writes them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            values, counts = _flat(batch.column("ids"), kind)
            control, data, ends = pack(ranks[values], counts)
            yield pa.record_batch([batch.column("doc_id"), batch.column("tie"), pa.array(counts.astype(np.int32)),
                                   byte_rows(control, np.cumsum(-(-counts // 4))), byte_rows(data, ends)], names=CODED)
    return run


def _block(documents: list[tuple[int | None, int, bytes, bytes]]) -> bytes:
    doc_ids, counts, control, data = zip(*documents)
    return b"".join([
        np.array([len(documents), sum(map(len, data))], "<i8").tobytes(), np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
        np.array([x is not None for x in doc_ids], np.uint8).tobytes(), np.array(counts, "<u4").tobytes(), *control, *data])


def _blocks(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "control", "data"))):
                if held and size + row[1] > limit:
                    yield pa.record_batch([pa.array([_block(held)], pa.binary())], names=["block"])
                    held, size = [], 0
                held.append(row)
                size += row[1]
        if held:
            yield pa.record_batch([pa.array([_block(held)], pa.binary())], names=["block"])
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str | None = None, *,
                      block_ids: int = 1 << 20, blocks_per_file: int = 32) -> None:
    """Encode every whole text and write the ids to ``folder``, by ascending ``doc_id``.

    Takes ``doc_id`` and ``text``. Each document ends with the id ``END``, also if its text is
    null or empty. Rows of equal id are ordered by a hash of their text; a null id comes last.
    ``tokenizer_file`` names a definition for the tokenizers library on the driver; it must
    drop white space. The default is the word tokenizer in ``TOKENIZER_DIR``. A block holds
    ``block_ids`` ids at most, or one document; a file holds ``blocks_per_file`` blocks at most.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    kind = np.dtype(np.min_scalar_type(size))
    encoded = shared_dir(spark, "token-ids")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
              .mapInArrow(_encode(definition), "doc_id long, tie long, ids binary")
              .write.option("compression", "zstd").parquet(encoded))
    rows = spark.read.schema("doc_id long, tie long, ids binary").parquet(encoded)
    # One row for each id of the vocabulary at most.
    counts = (rows.select("ids").mapInArrow(_count(kind, size), "token int, times long")
                  .groupBy("token").agg(F.sum("times").alias("times")).toArrow())
    by_rank = counts.sort_by([("times", "descending"), ("token", "ascending")]).column("token").to_numpy()
    ranks = np.zeros(size, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame([(by_rank.tolist(),)], "tokens array<int>").coalesce(1).write.parquet(posixpath.join(folder, "ranks"))
    (rows.mapInArrow(_recode(kind, ranks), "doc_id long, tie long, n_tokens int, control binary, data binary")
         .repartitionByRange(F.asc_nulls_last("doc_id"), "tie").sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie")
         .mapInArrow(_blocks(block_ids), "block binary").select(F.col("block").cast("string"))
         .write.option("maxRecordsPerFile", blocks_per_file).text(posixpath.join(folder, "ids")))


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a file: document ids, whether they are set, token counts, control and data bytes."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        n, size = take("<i8", 2).tolist()
        doc_ids, known, counts = take("<i8", n), take("u1", n), take("<u4", n).astype(np.int64)
        yield doc_ids, known, counts, take("u1", int((-(-counts // 4)).sum())), take("u1", size)
        at += 1


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            total = sum(int(counts.sum()) for _, _, counts, _, _ in read_blocks(content.as_buffer()))
            yield pa.record_batch([pa.array([path.as_py()]), pa.array([total])], names=["path", "total"])


def _decode(tokens: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content")):
                for doc_ids, known, counts, control, data in read_blocks(content.as_buffer()):
                    ends, ids = np.cumsum(counts), tokens[unpack(control, data, counts)]
                    yield pa.record_batch([pa.array(doc_ids, mask=known == 0), pa.array(start + ends - counts), pa.array(counts),
                                           byte_rows(ids, ends * 4)], names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that :func:`write_token_files` filled.

    Returns ``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before
    it, and ``ids`` holds the document's ids as little-endian 32-bit numbers.
    """
    ship_package(spark)
    tokens = np.array(spark.read.parquet(posixpath.join(folder, "ranks")).first()[0], "<u4")
    files = spark.read.format("binaryFile").load(posixpath.join(folder, "ids")).select("path", "content")
    place = [F.regexp_extract("path", pattern, 1).try_cast("long") for pattern in (r"part-(\d+)", r"-c(\d+)\D*$")]
    # One row for each file, not for each document.
    starts = files.mapInArrow(_totals, "path string, total long").select(
        "path", (F.sum("total").over(Window.orderBy(*place)) - F.col("total")).alias("start"))
    return (files.join(F.broadcast(starts), "path").select("start", "content")
                 .mapInArrow(_decode(tokens), "doc_id long, start long, n_tokens long, ids binary"))
