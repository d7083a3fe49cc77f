"""Hidden Markov language model over words, scored exactly.

States emit word classes. The most frequent words are classes of their own, the others share
classes by hash, so the emission table has a fixed size. A word's probability is that of its
class in the current state times its smoothed share of the class, from counts over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.llm.storage import stored
from docstream.llm.words import Words, slices
from docstream.session import ship_package

STATES, OWN_CLASSES, SHARED_CLASSES = 6, 8192, 1024
END = OWN_CLASSES + SHARED_CLASSES
CLASSES = END + 1
# Counts of this many frequent words travel to every task; those of all others are joined.
LOOKED_UP = 400_000
SEGMENT, SMOOTHING = 64, 0.1
# Passes over all training texts, and segments that one stored row holds.
PASSES, PACKED = 27, 32
# Chances shrink by less than a factor of 1e-30 a step, so doubles hold the product of this many.
RESCALED = 8


@dataclass
class Vocabulary:
    """Sorted hashes of frequent words, their counts and classes, and sizes of the shared classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    shared_tokens: np.ndarray
    shared_words: np.ndarray
    tokens: int
    distinct: int
    ends: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its place among the frequent words or -1."""
        place = np.searchsorted(self.words, hashes)
        place[place == len(self.words)] = 0
        known = self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        shared = OWN_CLASSES + (hashes.view(np.uint64) % np.uint64(SHARED_CLASSES)).astype(np.int32)
        classes = np.where(known, self.classes[place], shared) if len(self.words) else shared
        return classes, np.where(known, place, -1)


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # classes x states


def _segments(batch: pa.RecordBatch, vocabulary: Vocabulary):
    """Classes of all words and ends, cut into segments (time x segments, -1 after the end of a text)."""
    words = Words(batch.column("text"))
    hashes = words.hashes(fold=True).view(np.int64)
    classes, place = vocabulary.find(hashes)
    lengths = words.counts + 1
    ends = np.cumsum(lengths)
    line = np.empty(ends[-1], np.int32)
    line[ends - 1] = END
    inside = np.ones(len(line), bool)
    inside[ends - 1] = False
    line[inside] = classes
    per_row = -(-lengths // SEGMENT)
    first = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(lengths)), per_row)
    number = np.arange(len(row)) - first[row]
    places = (ends - lengths)[row] + number * SEGMENT + np.arange(SEGMENT)[:, None]
    return words, hashes, place, np.where(places < ends[row], line[np.minimum(places, len(line) - 1)], -1), row, number


def expected_counts(model: Model, segments: np.ndarray, first: np.ndarray) -> Model:
    """Forward-backward over all segments: expected starts, moves and emissions.

    Arrays hold one long row per state. Long segments come first, so those that reach a step are
    the first ones of each row and ended texts cost nothing.
    """
    lengths = (segments >= 0).sum(0)
    order = np.argsort(-lengths, kind="stable")
    segments, first = segments[:, order], first[order]
    steps, batch = segments.shape
    reach = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    places = segments.ravel() + 1
    emits = np.vstack([np.ones(STATES), model.emits]).T.astype(np.float32, order="C")
    likely = np.empty((STATES, steps, batch), np.float32)
    for state in range(STATES):
        np.take(emits[state], places, out=likely[state].reshape(-1), mode="clip")
    moves = model.moves.astype(np.float32)
    chance, scale = np.zeros_like(likely), np.empty((steps, batch), np.float32)
    flat = model.start @ np.linalg.matrix_power(model.moves, 50)
    now = np.where(first, model.start[:, None], flat[:, None]).astype(np.float32) * likely[:, 0]
    chance[:, 0] = now / now.sum(0)
    for t in range(1, steps):
        live = reach[t]
        now = moves.T @ chance[:, t - 1, :live]
        now *= likely[:, t, :live]
        now.sum(0, out=scale[t, :live])
        np.divide(now, scale[t, :live], out=chance[:, t, :live])
    counts = Model(np.zeros(STATES), np.zeros((STATES, STATES)), np.empty((CLASSES, STATES)))
    back = np.ones((STATES, batch), np.float32)
    for t in range(steps - 1, 0, -1):
        live = reach[t]
        ahead = likely[:, t, :live] * back[:, :live]
        ahead /= scale[t, :live]
        counts.moves += chance[:, t - 1, :live] @ ahead.T
        chance[:, t, :live] *= back[:, :live]
        np.matmul(moves, ahead, out=back[:, :live])
    chance[:, 0] *= back
    counts.moves *= model.moves
    counts.start = chance[:, 0, first].sum(1, dtype=np.float64)
    for state in range(STATES):
        counts.emits[:, state] = np.bincount(places, chance[state].ravel(), CLASSES + 1)[1:]
    return counts


def improved(counts: Model) -> Model:
    """The model of the expected counts, smoothed so that nothing is impossible."""
    emits = counts.emits + SMOOTHING * counts.emits.sum(1, keepdims=True) / max(1.0, counts.emits.sum()) + 1e-3
    moves, start = counts.moves + 0.1, counts.start + 0.1
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def sequence_scores(model: Model, segments: np.ndarray, row: np.ndarray, number: np.ndarray, rows: int) -> np.ndarray:
    """Natural log-likelihood of the class sequence of each row, by the scaled forward recursion.

    The recursion is linear, so every segment first becomes a matrix; a row's matrices are
    then applied in order.
    """
    lengths = (segments >= 0).sum(0)
    longest = np.argsort(-lengths, kind="stable")
    segments, row, number, lengths = segments[:, longest], row[longest], number[longest], lengths[longest]
    emits, moves = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    matrix, logs = np.repeat(np.eye(STATES)[..., None], len(row), axis=2), np.zeros(len(row))
    for t in range(len(segments)):
        live = np.searchsorted(-lengths, -t)
        part = matrix[..., :live]
        part = (moves @ part if t else part) * emits[:, segments[t, :live]]
        if t % RESCALED == RESCALED - 1:
            size = part.max(axis=(0, 1))
            part /= size
            logs[:live] += np.log(size)
        matrix[..., :live] = part
    matrix = matrix.transpose(2, 0, 1)
    state, total = np.tile(model.start, (rows, 1)), np.zeros(rows)
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(number.max() + 2))
    for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        at = order[low:high]
        own = state[row[at]] if not k else state[row[at]] @ model.moves
        own = np.einsum("bi,bij->bj", own, matrix[at])
        size = own.sum(1)
        state[row[at]] = own / size[:, None]
        total[row[at]] += np.log(size) + logs[at]
    return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with counts, summed over a task's texts as far as a bounded table holds them."""
    words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def table():
        return pa.record_batch([pa.array(words), pa.array(counts)], names=["word", "n"])

    for batch in slices(batches):
        own, n = np.unique(Words(batch.column("text")).hashes(fold=True).view(np.int64), return_counts=True)
        words, at = np.unique(np.concatenate([words, own]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n]), len(words)).astype(np.int64)
        if len(words) > 1 << 20:
            yield table()
            words, counts = words[:0], counts[:0]
    yield table()


def _pack(vocabulary):
    """Segments as 16-bit numbers, each after a flag for the start of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *_, segments, _, number = _segments(batch, vocabulary.value)
            lines = np.column_stack([number == 0, segments.T]).astype("<i2")
            yield pa.record_batch([pa.array([lines[i:i + PACKED].tobytes() for i in range(0, len(lines), PACKED)],
                                            pa.binary())], names=["segments"])
    return run


def _expect(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                packed = b"".join(batch.column("segments").slice(low, 256).to_pylist())
                lines = np.frombuffer(packed, "<i2").reshape(-1, SEGMENT + 1)
                counts = expected_counts(model.value, lines[:, 1:].T.astype(np.intp), lines[:, 0] == 1)
                own = np.concatenate([counts.start, counts.moves.ravel(), counts.emits.ravel()])
                total = own if total is None else total + own
        if total is not None:
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["at", "n"])
    return run


def _score(vocabulary, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        floor = np.log10(v.tokens + 0.1 * (v.distinct + 1))
        own_share = np.log10(v.shared_tokens + 0.1 * (v.shared_words + 1))
        seen = np.log10(v.counts + 0.1)
        for batch in slices(batches):
            words, hashes, place, segments, row_of, number = _segments(batch, v)
            row, known = np.repeat(np.arange(batch.num_rows), words.counts), place >= 0
            rank = np.where(known, seen[place] if len(seen) else 0.0, 0.0)
            classes = v.classes[place] if len(seen) else np.zeros(len(place), np.int32)
            shared = ~known | (classes >= OWN_CLASSES)
            group = (hashes.view(np.uint64) % np.uint64(SHARED_CLASSES)).astype(np.int64)
            within = np.where(shared, rank - own_share[group], 0.0)
            likely = sequence_scores(model.value, segments, row_of, number, batch.num_rows) / np.log(10)
            base = np.bincount(row, rank, batch.num_rows) - (words.counts + 1) * floor + np.log10(v.ends + 0.1)
            rare = np.split(hashes[~known], np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))[:-1])
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("held_out"), pa.array(words.counts + 1),
                pa.array(np.bincount(row, known, batch.num_rows).astype(np.int64) + int(v.ends > 0)), pa.array(base),
                pa.array(likely + np.bincount(row, within, batch.num_rows)), pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
    return run


def _vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    frequent = counts.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow().to_pandas()
    words, numbers = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    group = F.pmod("word", F.lit(SHARED_CLASSES))
    sums = counts.groupBy(group.alias("g")).agg(F.sum("n"), F.count("*")).toArrow().to_pandas().to_numpy(np.int64).reshape(-1, 3)
    tokens, distinct = np.zeros(SHARED_CLASSES, np.int64), np.zeros(SHARED_CLASSES, np.int64)
    tokens[sums[:, 0]], distinct[sums[:, 0]] = sums[:, 1], sums[:, 2]
    groups = (words.view(np.uint64) % np.uint64(SHARED_CLASSES)).astype(np.int32)
    total, kinds = int(tokens.sum()) + ends, int(distinct.sum()) + int(ends > 0)
    np.subtract.at(tokens, groups[:OWN_CLASSES], numbers[:OWN_CLASSES])
    np.subtract.at(distinct, groups[:OWN_CLASSES], 1)
    classes = np.where(np.arange(len(words)) < OWN_CLASSES, np.arange(len(words)), OWN_CLASSES + groups).astype(np.int32)
    order = np.argsort(words)
    return Vocabulary(words[order], numbers[order], classes[order], tokens, distinct, total, kinds, ends)


def score_texts(documents: DataFrame) -> DataFrame:
    """Probability of every whole text under a model learned from nine tenths of the documents.

    Takes ``doc_id`` and ``text``. Learns from the rows whose CRC-32 of the id does not leave
    remainder 0 by 10 (a null id is learned from). Tokens are the words, A-Z read as a-z,
    and one end. Returns for every row ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``: tokens, those seen in training, the number of training tokens, and
    the base-10 log-probability of the text by smoothed word counts and by the model. A null
    text counts as empty and has only an end.
    """
    spark = documents.sparkSession
    ship_package(spark)
    fold = F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % 10
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    learned = rows.filter("not held_out").select("text")
    counts = stored(learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    vocabulary = _vocabulary(counts, learned.count())
    shared = spark.sparkContext.broadcast(vocabulary)
    packed = stored(learned.mapInArrow(_pack(shared), "segments binary"), "segments")
    # Random emissions tell the states apart at first.
    model = improved(Model(np.ones(STATES), np.ones((STATES, STATES)) + 50 * np.eye(STATES),
                           np.random.default_rng(11).random((CLASSES, STATES)) + 0.5))
    for _ in range(PASSES):
        sums = packed.mapInArrow(_expect(spark.sparkContext.broadcast(model)), "at int, n double") \
                      .groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        flat = np.zeros(STATES + STATES * STATES + CLASSES * STATES)
        flat[sums["at"].to_numpy(np.int64)] = sums["n"]
        start, moves, emits = np.split(flat, [STATES, STATES + STATES * STATES])
        model = improved(Model(start, moves.reshape(STATES, STATES), emits.reshape(CLASSES, STATES)))
    scored = stored(rows.mapInArrow(
        _score(shared, spark.sparkContext.broadcast(model)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
                  .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("seen")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("seen", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("seen", F.lit(0.0))).alias("score"))
