"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest

from docstream.llm.periodic_runs import find_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    """Made-up words that repeat with many periods, also inside and next to each other."""
    draw, out = random.Random(11), ["", " ", "a", "a a a a a", "a a a a a a", "ab " * 7, "a b " * 4, "a b " * 3 + "a"]
    for size in (2, 3, 5, 40):
        for _ in range(60):
            words = []
            while len(words) < draw.choice([10, 60, 200]):
                part = [f"w{draw.randrange(size)}" for _ in range(draw.randint(1, 12))]
                words += part * draw.choice([1, 1, 3, 4, 5, 9]) + part[: draw.randint(0, len(part))]
            out.append(draw.choice([" ", "\n", " \t"]).join(words))
    nested = ("x " * 6 + "y ") * 5
    return [*out, nested * 5, "z " * 3000, " ".join(f"v{i % 700}" for i in range(3000)), "é 中 " * 6]


def test_same_runs_as_a_plain_search(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None), (3, texts[5]), (3, texts[6])]
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
           for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()]
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        expected.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(len(r[2]) for r in got) > 300


def test_long_text(spark):
    """A period of 40,000 words among 260,000 others, and one word 200,000 times."""
    draw = random.Random(2)
    words = [f"{draw.randrange(1 << 40):x}" for _ in range(300_000)]
    text = " ".join([*words[:130_000], *words[-40_000:] * 5, *words[130_000:260_000], *["again"] * 200_000])
    row = find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(130_000, 200_000, 40_000), (460_000, 200_000, 1)]
    assert len(row["collapsed"].split(" ")) == 300_001


def test_documents_without_runs(documents, corpus, nothing):
    got = {r["doc_id"]: r["collapsed"] for r in find_runs(documents).collect()}
    assert got[0] == corpus[0][1] and find_runs(nothing).collect() == []
