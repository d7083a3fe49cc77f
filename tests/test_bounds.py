"""Queries whose results are approximate or learned, checked against exact computations and bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from docstream.plans import langid, texts
from oracle import duck


def exact_rank_window(values, q, slack):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - slack * n)), min(n, math.ceil(target + slack * n))
    return set(ordered[lo - 1:hi])


def test_text_length_quantiles_within_rank_error(spark, sf001):
    rows = {r["ocr_language"]: r for r in texts.text_length_quantiles(spark, sf001).collect()}
    current = {(r["source_record_id"], r["page_no"]): r for r in texts.current_page_texts(spark, sf001).collect()}
    lengths = {}
    for r in current.values():
        if r["text"] is not None:
            lengths.setdefault(r["ocr_language"], []).append(len(r["text"]))
    assert set(rows) == set(lengths)
    for lang, values in lengths.items():
        assert rows[lang]["pages"] == len(values)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rows[lang][column] in exact_rank_window(values, q, 0.01)


def test_distinct_grams_within_five_percent(spark, sf001):
    got = {r["lang_label"]: r for r in langid.approx_distinct_grams(spark, sf001).collect()}
    exact = duck(sf001).execute(r"""
        WITH t AS (SELECT record_id, lang_label, text FROM page_texts WHERE lang_label IS NOT NULL AND text IS NOT NULL),
        w AS (SELECT lang_label, ' ' || unnest(regexp_extract_all(text, '\p{L}+')) || ' ' AS p FROM t),
        g AS (SELECT lang_label, substr(p, i, n) AS gram
              FROM w CROSS JOIN range(1, 4) AS r1(n) CROSS JOIN LATERAL range(1, length(p) - n + 2) AS r2(i))
        SELECT lang_label, count(DISTINCT gram) FILTER (WHERE gram <> ' '),
               (SELECT count(DISTINCT record_id) FROM t WHERE t.lang_label = g.lang_label)
        FROM g GROUP BY 1""").fetchall()
    assert set(got) == {lang for lang, _, _ in exact}
    for lang, distinct, pages in exact:
        assert abs(got[lang]["distinct_grams"] - distinct) <= 0.05 * distinct
        assert got[lang]["pages"] == pages


def test_holdout_accuracy(spark, sf001):
    rows = langid.langid_holdout_accuracy(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["accuracy"] == r["n_correct"] / r["n_test"]
        if r["n_test"] >= 20:
            assert r["accuracy"] >= 0.9, r


def test_failure_breakdown_agrees_with_properties(spark, sf001):
    from collections import Counter

    from docstream.plans import inbox
    breakdown = {(r["station"], r["error"]): r["files"] for r in inbox.inbox_failure_breakdown(spark, sf001).collect()}
    failures = Counter()
    for r in inbox.pdf_properties(spark, sf001).collect():
        if r["route"] == "failure":
            failures[(r["path"].split("/")[4], r["error"])] += 1
    assert breakdown == dict(failures)
