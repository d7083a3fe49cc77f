"""Near-duplicate documents by a multi-index Hamming join of minimum-hash signatures.

Documents are linked when the Jaccard similarity of their word shingles reaches a
threshold. Each distinct shingle set gets a signature whose first 32 symbols are cut
into 8 chunks of 4; a pair that differs in at most 15 symbols has, by the pigeonhole
principle, a chunk with at most one error, and agrees on one of the four ways to leave a
symbol of that chunk out. A pair at similarity 0.85 exceeds 15 differences with a
probability of about one in a million.

A bucket (documents that agree on such a key) may hold a large part of the corpus, so its
pairs are never listed. Tasks compare its members by parity sketches, which can't miss a
link, and return a spanning forest of the possible links. Where a link of a forest turns
out too weak, the possible links between different groups are all examined. Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.components import components
from docstream.llm.storage import likely_in, stored
from docstream.llm.words import Words, mix, slices
from docstream.session import ship_package

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 8, 4, 16
# The second half of a signature is not bucketed; it sharpens the estimate within a bucket.
SYMBOLS = 2 * CHUNKS * CHUNK_SYMBOLS
# Differing symbols of a whole signature that a link may have; only sets too large for the sketch need this test.
ERRORS, LARGE_SETS = 24, 2000
SKETCH_BITS = 1024
# Distinct texts of a bucket that one task compares with each other (or with as many others).
BLOCK = 1024
_UNLINKED = np.float32(2)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Symbols of every row's minimum-hash signature, as big-endian 16-bit numbers."""
    symbols = np.empty((len(offsets) - 1, len(_FACTORS)), ">u2")
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, offsets[:-1])
        symbols[:, i] = mix(least) >> np.uint64(64 - SYMBOL_BITS)
    return symbols


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` hash values occurs an odd number of times, as packed bits.

    Two sketches differ in at most as many bits as the sets have shingles that are not shared.
    """
    places = (mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS).astype(np.uint8) & 1)


def bucket_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of every signature: one for each symbol that its chunk can leave out."""
    keys = np.empty(symbols.shape, np.int64)
    for left_out in range(symbols.shape[1]):
        first = left_out - left_out % CHUNK_SYMBOLS
        key = np.full(len(symbols), left_out, np.uint64)
        for i in range(first, first + CHUNK_SYMBOLS):
            if i != left_out:
                key = (key << np.uint64(SYMBOL_BITS)) | symbols[:, i].astype(np.uint64)
        keys[:, left_out] = mix(key).view(np.int64)
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 64-bit identity, signature and sketch of each text's shingle set."""
    for batch in slices(batches):
        shingles, offsets = Words(batch.column("text")).shingles(SHINGLE_WORDS)
        full = np.flatnonzero(np.diff(offsets))
        sketch: list = [None] * batch.num_rows
        sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
        for i in full:
            own = np.unique(shingles[offsets[i]: offsets[i + 1]])
            sizes[i], nodes[i] = len(own), mix(own).sum(dtype=np.uint64)
            sketch[i] = parity_sketch(own).tobytes()
        signature: list = [None] * batch.num_rows
        if len(full):
            for i, row in zip(full, signatures(shingles, np.append(offsets[full], offsets[-1]))):
                signature[i] = row.tobytes()
        yield pa.record_batch([
            batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
            pa.array(nodes.view(np.int64), mask=sizes == 0), pa.array(signature, pa.binary()),
            pa.array(sketch, pa.binary())],
            names=["doc_id", "text_key", "n_shingles", "node", "signature", "sketch"])


def _bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each bucket of each signature."""
    for batch in batches:
        if batch.num_rows:
            symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2")
            keys = bucket_keys(symbols.reshape(batch.num_rows, -1)[:, :CHUNKS * CHUNK_SYMBOLS])
            yield pa.record_batch([
                pa.array(np.repeat(batch.column("node").to_numpy(), keys.shape[1])), pa.array(keys.ravel())],
                names=["node", "key"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key`` and ``part`` together; input comes sorted by them."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        key, part = held.column("key").to_numpy(), held.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield held.slice(start, end - start)
        held = held.slice(cuts[-1])
    if held is not None:
        yield held


def _bytes(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _distances(cell: pa.RecordBatch, percent: int) -> np.ndarray:
    """Share of shingles in which two sets seem to differ, or ``_UNLINKED`` where they can't be linked."""
    size, root = cell.column("n_shingles").to_numpy().astype(np.float32), cell.column("root").to_numpy()
    bits = np.unpackbits(_bytes(cell.column("sketch"), "u1"), axis=1).astype(np.float32)
    ones, total = bits.sum(axis=1), size[:, None] + size
    distance = (ones[:, None] + ones - 2 * (bits @ bits.T)) / total
    # 100 * shared >= percent * united, written for the shingles that are not shared.
    linked = (distance <= (100 - percent) / (100 + percent) + 1e-6) & (root[:, None] != root)
    linked &= 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
    if size.max() > LARGE_SETS:
        symbols = _bytes(cell.column("signature"), ">u2")
        for i in np.flatnonzero(size > LARGE_SETS):
            others = np.flatnonzero(linked[i])
            linked[i, others] = linked[others, i] = (symbols[others] != symbols[i]).sum(axis=1) <= ERRORS
    return np.where(linked, distance, _UNLINKED)


def _forest(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the links of a shortest spanning forest."""
    reach, source = np.full(len(distance), _UNLINKED), np.full(len(distance), -1)
    waiting = np.ones(len(distance), bool)
    for _ in range(len(distance)):
        i = reach.argmin()
        reach[i], waiting[i] = np.inf, False
        closer = waiting & (distance[i] < reach)
        reach[closer], source[closer] = distance[i, closer], i
    ends = np.flatnonzero(source >= 0)
    return ends, source[ends]


def _possible_links(percent: int, every: bool):
    """Links that the sketches allow between members of different groups: ``every`` one or a spanning forest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            distance = _distances(cell, percent)
            if (distance < _UNLINKED).any():
                a, b = np.nonzero(np.triu(distance < _UNLINKED)) if every else _forest(distance)
                node = cell.column("node").to_numpy()
                yield pa.record_batch([
                    pa.array(np.maximum(node[a], node[b])), pa.array(np.minimum(node[a], node[b])),
                    pa.array(np.full(len(a), cell.column("key")[0].as_py()))], names=["a", "b", "key"])
    return run


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "a_text"), "b_text"):
            sets = []
            for name in ("a_text", "b_text"):
                shingles, offsets = Words(batch.column(name)).shingles(SHINGLE_WORDS)
                sets.append([np.unique(shingles[i:j]) for i, j in zip(offsets[:-1], offsets[1:])])
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)])
            total = np.array([len(a) + len(b) for a, b in zip(*sets)])
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * (total - shared)))
    return run


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough.

    Texts are read again from the input, and only those that a pair needs leave their task.
    """
    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    needed = stored(nodes.select("node", "text_key").join(ends, "node", "left_semi"), "compared-sets")
    found = stored(likely_in(texts, "text_key", needed).dropDuplicates(["text_key"]).join(needed, "text_key")
                   .select("node", "text"), "compared-texts")
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
                 .join(found.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b"))
    return stored(both.select("a", "b", "a_text", "b_text").mapInArrow(_compare(percent), "a long, b long"),
                  "similar-pairs")


def _bucket_links(members: DataFrame, nodes: DataFrame, percent: int, every: bool) -> DataFrame:
    """Possible links ``a, b, key`` between members of a bucket that are in different groups (``root``).

    A bucket of many members is dealt to several tasks by blocks. For ``every`` link each
    two blocks meet; for a forest, each block meets the first.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("node"), "blocks"))
    if every:
        meets = F.expr("transform(sequence(0L, blocks - 1), i -> least(i, block) * blocks + greatest(i, block))")
    else:
        meets = F.expr("if(block = 0, sequence(0L, blocks - 1), array(block))")
    return (dealt.select("key", "node", F.explode(meets).alias("part")).join(nodes, "node")
                 .select("key", "part", "node", "root", "n_shingles", "signature", "sketch")
                 .repartition("key", "part").sortWithinPartitions("key", "part", "node")
                 .mapInArrow(_possible_links(percent, every), "a long, b long, key long"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """:func:`duplicate_groups` without the keys of texts and groups."""
    return duplicate_groups(documents, percent).drop("text_key", "group")


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that with the smallest ``doc_id``.

    Texts without words are no duplicates of each other. Rows that repeat both ``doc_id`` and text count as
    one; different texts under one ``doc_id``, or without any, are judged by their texts alone.
    """
    group = F.coalesce("group", F.xxhash64("doc_id", "text_key"))
    kept = (duplicate_groups(documents, percent).filter("kept").groupBy(group.alias("group"))
            .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.doc_id", "first.text_key").alias("kept"))
    rows = documents.withColumn("text_key", F.xxhash64("text")).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("rows.text_key") == F.col("kept.text_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).drop("text_key")


def duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Takes ``doc_id`` and ``text``. Returns for each input row ``doc_id, n_shingles,
    component_id, kept``: the size of the text's set of case-folded 5-word shingles, the
    smallest ``doc_id`` that links of at least ``percent`` percent Jaccard similarity
    reach, and whether that is the row's own. ``text_key`` is a hash of the text, and ``group`` one of the
    whole group (NULL without words).

    A null text counts as empty; a text without words is linked with nothing. A text of
    fewer than five words is one shingle. Rows that repeat a ``doc_id`` are all returned. A
    null ``doc_id`` is kept only where its group has no other id. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    described = "doc_id long, text_key long, n_shingles long, node long, signature binary, sketch binary"
    texts = documents.select("text", F.xxhash64("text").alias("text_key"))
    rows = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
                           .mapInArrow(_describe, described), "shingle-sets")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("text_key", "n_shingles", "signature", "sketch"))),
        "distinct-sets")
    buckets = nodes.select("node", "signature").mapInArrow(_bucket, "node long, key long")
    shared = stored(buckets.groupBy("key").agg(
        F.count("*").alias("size"), F.max("node").alias("a"), F.min("node").alias("b")).filter("size > 1"), "buckets")
    members = stored(buckets.join(shared.filter("size > 2").select("key", "size"), "key"), "bucket-members")
    forest = stored(_bucket_links(members, nodes.withColumn("root", F.col("node")), percent, False), "forests")
    pairs = shared.filter("size = 2").select("a", "b").union(forest.select("a", "b")).distinct()
    links = _linked(stored(pairs, "possible-links"), nodes, texts, percent)
    roots = stored(components(links), "components")
    # A forest of true links leaves nothing open; else, or across blocks, links may be left.
    open_keys = (forest.join(links, ["a", "b"], "left_anti").select("key")
                       .union(members.filter(F.col("size") > BLOCK).select("key")).distinct())
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    left = _bucket_links(members.join(open_keys, "key", "left_semi"), grouped, percent, True)
    left = stored(left.select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"), "possible-links")
    links = roots.toDF("a", "b").unionByName(_linked(left, nodes, texts, percent))
    groups = (nodes.select("node", "first_id").join(stored(components(links), "components"), "node", "left")
                   .withColumn("root", F.coalesce("root", "node")))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(least, "root").select("node", "component_id", F.col("root").alias("group"))
    return (rows.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
                .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id"))
                                             .otherwise(F.col("component_id")))
                .select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key", "group"))
