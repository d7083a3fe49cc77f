"""Word-count baseline and model scores against direct computations."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from docstream.llm.markov_model import CLASSES, END, SEGMENT, STATES, Model, expected_counts, improved, score_texts, sequence_scores

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def model():
    draw = np.random.default_rng(0)
    return improved(Model(draw.random(STATES), draw.random((STATES, STATES)), draw.random((CLASSES, STATES))))


def test_scores_equal_sum_over_all_paths(model):
    line = [3, 8000, 9000, END]
    total = 0.0
    for path in itertools.product(range(STATES), repeat=len(line)):
        chance = model.start[path[0]]
        for t, state in enumerate(path):
            chance *= model.emits[line[t], state] * (model.moves[path[t - 1], state] if t else 1)
        total += chance
    segments = np.full((SEGMENT, 1), -1)
    segments[:4, 0] = line
    one = sequence_scores(model, segments, np.array([0]), np.array([0]), 1)
    assert one[0] == pytest.approx(math.log(total))
    halves = np.full((SEGMENT, 2), -1)
    halves[:2, 0], halves[:2, 1] = line[:2], line[2:]
    assert sequence_scores(model, halves, np.array([0, 0]), np.array([0, 1]), 1) == pytest.approx(one)


def test_training_raises_the_likelihood(model):
    segments = np.random.default_rng(1).integers(0, 50, (SEGMENT, 20))
    row, number = np.arange(20), np.zeros(20, int)
    before = sequence_scores(model, segments, row, number, 20).sum()
    better = improved(expected_counts(model, segments, number == 0))
    assert sequence_scores(better, segments, row, number, 20).sum() > before
    counts = expected_counts(model, segments, number == 0)
    assert counts.emits.sum() == pytest.approx(segments.size) and counts.moves.sum() == pytest.approx(segments.size - 20)


def test_baseline_equals_direct_counts(documents, corpus, nothing):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD)), None]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 10 == 0 for r in corpus]
    counts = Counter(t for r, h in zip(corpus, held) if not h for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(r[0]), h, len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), total,
                   round(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(r[1])), 6))
                  for r, h in zip(corpus, held))
    got = score_texts(documents).collect()
    assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"],
                   round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)
    assert score_texts(nothing).collect() == []


def test_every_pass_reads_whole_texts(spark, monkeypatch):
    read = []
    monkeypatch.setattr("docstream.llm.markov_model.improved", lambda counts: read.append(counts.emits.sum()) or improved(counts))
    rows = [(i, "a " * 4000 + "b c d " * 1500) for i in range(1, 4)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).first()
    # The first model comes from random numbers, not from texts.
    assert len(read) > 2 and read[1:] == pytest.approx([got["train_tokens"]] * (len(read) - 1), rel=1e-4)
