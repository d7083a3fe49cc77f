"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re

import pytest

from docstream.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def plain_search(documents, queries, top=10):
    texts = [(doc_id, terms(text)) for doc_id, text in documents]
    n_docs, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    sets = [set(t) for _, t in texts]
    out = []
    for item, text in set(queries):
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in s for s in sets) + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, own in texts:
            norm = 10 + 90 * len(own) * n_docs // total if total else 0
            score = sum(w * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 8 * norm)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def found(documents, queries, **options):
    return sorted(map(tuple, search(build_index(documents), documents, queries, **options).collect()), key=str)


@pytest.fixture(scope="module")
def questions(corpus):
    draw = random.Random(8)
    texts = [r[1] for r in corpus if r[1]]
    rows = [(i, " ".join(draw.choices(draw.choice(texts).split() or ["x"], k=12))) for i in range(30)]
    return [*rows, rows[0], (1, "One two, THREE"), (40, None), (41, ""), (42, "not-a_word q9q"), (43, "ÉÈ éè 中文"), (None, "one")]


def test_same_as_scoring_everything(spark, documents, corpus, questions):
    expected = plain_search([(r[0], r[1]) for r in corpus], [(i, t or "") for i, t in questions])
    asked = spark.createDataFrame(questions, "item_id long, text string")
    assert found(documents, asked) == expected and len(expected) > 250
    assert found(documents, asked, block=7) == expected


def test_copies_and_a_very_long_text(spark):
    """Equal scores go by id, whatever the number of copies; a long text has a group of its own."""
    draw = random.Random(4)
    rows = [(3000 - i, "the quick brown fox") for i in range(2500)] + [(9000, "fox " * 40_000 + " ".join(f"u{i}" for i in range(60_000)))]
    rows += [(10_000 + i, " ".join(f"c{draw.randrange(900)}" for _ in range(60))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = found(documents, spark.createDataFrame([(1, "Quick fox"), (2, "u77 u78"), (3, "fox c5 c6 c7")], "item_id long, text string"))
    assert [r[2] for r in sorted(got) if r[0] == 1] == list(range(501, 511))
    assert [r[2] for r in got if r[0] == 2] == [9000]
    assert [r for r in got if r[0] == 3] == [r for r in plain_search(rows[2500:] + rows[:2500], [(3, "fox c5 c6 c7")])]


def test_empty_tables(spark, documents, nothing):
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert found(nothing, asked) == [] and found(documents, asked.limit(0)) == []
