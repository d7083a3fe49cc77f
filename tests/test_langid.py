"""Language identification against brute-force Python versions on texts built here."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
import regex

from docstream.functions import text as text_fn

LETTER_RUN = regex.compile(r"\p{L}+")


def python_grams(text: str) -> list[str]:
    out = []
    for word in LETTER_RUN.findall(text):
        padded = f" {word} "
        for n in (1, 2, 3):
            out += [padded[i:i + n] for i in range(len(padded) - n + 1)]
    return [g for g in out if g != " "]


TEXTS = [
    ("d1", "en", "the cat sat on the mat, and then the cat ran"),
    ("d2", "en", "then the rat and the cat met at the gate"),
    ("d3", "fr", "le chat était là, et le chien aussi; où est-il?"),
    ("d4", "fr", "les élèves étaient là avec le chat noir"),
    ("d5", "de", "der Hund läuft über die Straße und die Katze schläft"),
    ("d6", "de", "die Straße ist lang und der Hund ist müde"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(TEXTS, "record_id string, lang string, text string")


def python_train(rows, min_count=2):
    counts = {}
    for _, lang, text in rows:
        counts.setdefault(lang, Counter()).update(python_grams(text))
    out = {}
    for lang, c in counts.items():
        kept = {g: n for g, n in c.items() if n >= min_count}
        totals = Counter()
        for g, n in kept.items():
            totals[len(g)] += n
        for g, n in kept.items():
            out[(lang, g)] = (len(g), n, totals[len(g)])
    return out


def python_candidates(text, profile, max_chars=10000, min_prob=0.1):
    weights = {}
    for (lang, gram), (n, count, total) in profile.items():
        weights.setdefault(gram, []).append((lang, math.floor(1e6 * math.log1p((count / total) / 5e-5) + 0.5)))
    langs = sorted({lang for lang, _ in profile})
    scores = Counter()
    for gram in python_grams(text[:max_chars]):
        for lang, w in weights.get(gram, []):
            scores[lang] += w
    if not scores:
        return []
    every = {lang: scores.get(lang, 0) for lang in langs}
    top = max(every.values())
    z = sum(math.exp((s - top) / 1e6) for s in every.values())
    ranked = sorted(((lang, s, math.exp((s - top) / 1e6) / z) for lang, s in every.items()), key=lambda x: (-x[1], x[0]))
    kept = [c for c in ranked if c[2] > min_prob]
    return [(lang, s, round(p, 9), i + 1) for i, (lang, s, p) in enumerate(kept)]


def test_counted_runs(spark):
    texts = ["b a b, ab a b1b", "", "12", None, "\U00010400 é \U00010400"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_fn.counted_runs("t")).collect()
    assert [r[0] for r in rows] == [["a a ", "ab ", "b b b b "], [], [], None, ["é ", "\U00010400 \U00010400 "]]
