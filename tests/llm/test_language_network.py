"""Language prediction: gradients against finite differences, and accuracy on texts held out."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from docstream.llm.gated_network import gradients, new_network
from docstream.llm.languages import _text_windows, fit, held_out_languages, learn

# Made-up syllables that stand for three languages.
SYLLABLES = {"xa": ["the", "ing", "wh", "ed", "an"], "xb": ["sch", "ung", "ei", "er", "zu"], "xc": ["eau", "qué", "é", "ion", "le"]}


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(0)
    data, labels = draw.integers(97, 100, (5, 4)), np.array([0, 1, 2, 1])
    net = new_network(3, 2, 4)
    for name in ("inputs", "gates", "states", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    _, grads = gradients(net, data, labels)
    for values, grad in zip(net.parameters(), grads):
        for at in map(tuple, np.argwhere(np.abs(grad) > 1e-4)[:10]):
            kept, losses = values[at], []
            for step in (1e-3, -1e-3):
                values[at] = kept + step
                losses.append(gradients(net, data, labels)[0])
            values[at] = kept
            assert abs((losses[0] - losses[1]) / 2e-3 - grad[at]) < 2e-3


def test_held_out_accuracy_and_odd_rows(spark):
    draw, rows = random.Random(2), []
    for i in range(600):
        lang = draw.choice(sorted(SYLLABLES))
        text = " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(5, 200)))
        rows.append((i, text, lang if i % 10 else None, lang))
    rows += [(900, None, "xa", None), (901, "12 34 !", "xa", None), (902, "", None, None), (None, "the whing", "xa", None)]
    got = held_out_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()
    truth = {r[0]: r[3] for r in rows}
    assert len(got) == len(rows)
    tested = [r for r in got if r["held_out"] and truth.get(r["doc_id"])]
    assert len(tested) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in tested) > 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert {r["lang_pred"] for r in got if r["doc_id"] in (900, 901, 902)} == {"und"}


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    """Each of 20 texts has 50 copies; a sample of 15 holds 15 different ones."""
    seen = []
    monkeypatch.setattr("docstream.llm.languages.train", lambda windows, labels, n: seen.append(windows))
    rows = [(f"{chr(97 + i)} made up", "xa") for i in range(20) for _ in range(50)]
    fit(spark.createDataFrame(rows, "text string, lang string"), per_language=15)
    assert len(seen[0]) == 15 and len({w.tobytes() for w in seen[0]}) == 15


def test_learns_from_texts_outside_the_first_sample(spark):
    """The first network knows one text of each language; all texts together are labelled better after the rest is read."""
    draw = random.Random(4)
    rows = [("".join(draw.choices(SYLLABLES[lang], k=700)), lang) for lang in sorted(SYLLABLES) for _ in range(60)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    windows, labels = _text_windows(pa.RecordBatch.from_pylist([{"text": t, "lang": x} for t, x in rows]), sorted(SYLLABLES))
    assert len(windows) == sum(-(-len(t.encode()) // 64) for t, _ in rows)
    first, all_texts = (gradients(f(texts, per_language=1)[0], windows.T, labels)[0] for f in (fit, learn))
    assert all_texts < 0.9 * first


def test_nothing_to_learn_from(nothing, spark):
    assert held_out_languages(nothing).collect() == []
    got = held_out_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")).first()
    assert (got["lang_pred"], got["score"]) == ("und", 0.0)
