"""Small document tables with odd rows, shared by the tests of corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, node string"


@pytest.fixture(scope="session")
def words():
    draw = random.Random(3)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="session")
def corpus(words) -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, and rows with nulls and odd white space."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=70))
    for base in texts[:8]:
        own = base.split(" ")
        for _ in range(3):
            edited = list(own)
            for _ in range(draw.randint(0, 4)):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            texts.append(" ".join(edited))
    texts += [a + " " + passage + "\n" + b for a, b in zip(texts[10:16], texts[20:26])]
    texts += [passage, None, "", " \t\n", "one", "One", "a b c d", "one two three four", "\U0001d518 éè 中文!",
              "x" * 5000, " ".join(words * 20), texts[3], texts[3].upper()]
    rows = [(i, text, "en", f"s{i % 4}" if i % 9 else None, 0, 1, "x") for i, text in enumerate(texts)]
    return rows + [rows[5], (None, texts[7], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
