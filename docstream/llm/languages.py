"""Language of whole texts by a recurrent network over their bytes."""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.gated_network import Network, descend, label_positions, train
from docstream.llm.words import slices, text_bytes
from docstream.session import ship_package

# The network reads windows of this many bytes, and shorter ones in training.
WINDOW, TRAIN_WINDOW = 128, 64
# Windows of a training step over all texts, and its pace.
STEP_WINDOWS, PACE = 1024, 0.005
# Parts of a weight that are told apart when networks are averaged: whole numbers add up to the same in any order.
WEIGHT_PARTS = 1 << 20
RANKED_PARTS = 256
UNKNOWN = "und"
LABELLED = r"lang is not null and text rlike '\\p{L}'"


def fit(labelled: DataFrame, per_language: int = 1500) -> tuple[Network, list[str]] | None:
    """A first network, trained on at most ``per_language`` different texts of each ``lang``, picked by a hash of the text.

    Each gives one window of ``TRAIN_WINDOW`` bytes, from a place picked by a hash as well.
    """
    length = F.octet_length("text")
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(length - TRAIN_WINDOW, F.lit(1)))
    window = F.substring(F.col("text").cast("binary"), start.cast("int") + 1, F.lit(TRAIN_WINDOW))
    # Copies of a text have the same hash and window; they count once, so that they can't fill the sample.
    texts = (labelled.filter(LABELLED)
                     .select("lang", F.xxhash64("text").alias("hash"), window.alias("window")).distinct())
    # The texts of a common language are first ranked in parts, so that no task sorts them all.
    texts = texts.withColumn("part", F.pmod("hash", F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("hash", "window")
        texts = texts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).drop("place")
    sample = texts.select("lang", "window").toArrow().to_pandas()
    if sample.empty:
        return None
    names = sorted(set(sample["lang"]))
    windows = np.stack([np.frombuffer(w.ljust(TRAIN_WINDOW), np.uint8) for w in map(bytes, sample["window"])])
    order_ = np.lexsort([windows[:, i] for i in range(8)])
    labels = np.array([names.index(x) for x in sample["lang"]])
    return train(windows[order_], labels[order_], len(names)), names


def _text_windows(batch: pa.RecordBatch, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every byte of each text, and the labels of their texts."""
    data, offsets = text_bytes(batch.column("text"))
    lengths = np.diff(offsets)
    counts = -(-lengths // TRAIN_WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    # The last window of a text ends with it; what a short text lacks is filled with spaces.
    start = np.minimum(number * TRAIN_WINDOW, np.maximum(lengths[row] - TRAIN_WINDOW, 0)) + offsets[:-1][row]
    places = start[:, None] + np.arange(TRAIN_WINDOW)
    windows = np.where(places < offsets[1:][row][:, None], data[np.minimum(places, len(data) - 1)], np.uint8(32))
    return windows, np.array([names.index(x) for x in batch.column("lang").to_pylist()])[row]


def _go_on(net: Network, names: list[str]):
    """Train ``net`` further on whole texts; returns its weights times the number of windows read, and that number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw, read = np.random.default_rng(1), 0

        def steps() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            nonlocal read
            for batch in slices(batches, size=1 << 19):
                windows, labels = _text_windows(batch, names)
                read += len(windows)
                for pick in np.array_split(draw.permutation(len(windows)), -(-len(windows) // STEP_WINDOWS)):
                    yield windows[pick], labels[pick], PACE
        own = descend(copy.deepcopy(net), steps())
        if read:
            weights = np.concatenate([p.ravel() for p in own.parameters()]).astype(float)
            values = np.append(np.rint(weights * WEIGHT_PARTS).astype(np.int64) * read, read)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])
    return run


def learn(labelled: DataFrame, per_language: int = 1500) -> tuple[Network, list[str]] | None:
    """Train on the whole of every text with a ``lang``.

    :func:`fit` gives a first network. Then the texts are dealt to tasks by hashes, so that each gets a
    mixture, and every task trains that network further on its texts. The mean of the tasks' networks is
    the result; each counts by the windows that it has read.
    """
    model = fit(labelled, per_language)
    if model is None:
        return None
    ship_package(labelled.sparkSession)
    net, names = model
    # Copies of a text differ in the part of the input that they come from, so they don't all meet in one task.
    texts = (labelled.filter(LABELLED).select("lang", "text", F.xxhash64("text", F.spark_partition_id()).alias("hash"))
                     .repartition("hash").sortWithinPartitions("hash", "lang"))
    sums = texts.mapInArrow(_go_on(net, names), "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    *weights, read = [row["value"] for row in sorted(sums.collect())]
    mean, at = np.array([w / read / WEIGHT_PARTS for w in weights], np.float32), 0
    for values in net.parameters():
        values[...] = mean[at:at + values.size].reshape(values.shape)
        at += values.size
    return net, names


def _predict(net: Network, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 19):
            data, offsets = text_bytes(batch.column("text"))
            lengths = np.diff(offsets)
            counts = -(-lengths // WINDOW)
            first = np.concatenate([[0], np.cumsum(counts)])
            row = np.repeat(np.arange(len(counts)), counts)
            start = offsets[:-1][row] + (np.arange(len(row)) - first[:-1][row]) * WINDOW
            inside = np.minimum(offsets[1:][row] - start, WINDOW)
            total = np.zeros((len(lengths), len(names)))
            for low in range(0, len(row), 4096):
                part = slice(low, low + 4096)
                places = start[part] + np.arange(WINDOW)[:, None]
                used = np.arange(WINDOW)[:, None] < inside[part]
                chance = label_positions(net, np.where(used, data[np.minimum(places, len(data) - 1)], 32).astype(np.intp))
                np.add.at(total, row[part], np.einsum("tlb,tb->bl", chance, used.astype(np.float32)))
            pooled = total / np.maximum(lengths, 1)[:, None]
            best = pooled.argmax(axis=1)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [*(batch.column(c) for c in batch.schema.names if c != "has_letter"),
                 pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, np.clip(pooled[np.arange(len(best)), best], 0, 1), 0.0))],
                names=[*(c for c in batch.schema.names if c != "has_letter"), "lang_pred", "score"])
    return run


def predict_languages(documents: DataFrame, model: tuple[Network, list[str]] | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents.

    Every byte of the whole text gets label probabilities; their mean over the text decides.
    A null text, a text without a letter, or any text if there was nothing to learn from, is
    ``und`` with score 0. Only ``text`` is read; existing columns with these names are replaced.
    """
    rows = documents.drop("lang_pred", "score", "has_letter")
    if model is None:
        return rows.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    ship_package(documents.sparkSession)
    ready = rows.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return ready.mapInArrow(_predict(*model), f"{fields}, lang_pred string, score double")


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict all: ``doc_id, held_out, lang_pred, score``.

    The quarter whose CRC-32 of the id leaves remainder 2 is held out. A null id is neither
    learned from nor held out.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = learn(rows.filter(fold != 2))
    held_out = F.coalesce(fold == 2, F.lit(False))
    return predict_languages(rows.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
