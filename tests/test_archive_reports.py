"""Search index, keywords, recognition accuracy and queue backlog against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from docstream.operators import accuracy, backlog, search
from docstream.operators.pages import current_pages
from docstream.plans import texts

WORD = regex.compile(r"\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+", regex.V1)


def plain_terms(text):
    return WORD.findall(unicodedata.normalize("NFC", text or "").lower())


def plain_index(pages):
    """``pages``: (document, page number, text) of current pages."""
    counts, places = Counter(), defaultdict(set)
    for document, page, text in pages:
        for term in plain_terms(text):
            counts[term, document] += 1
            places[term, document].add(page)
    return sorted((*key, n, sorted(places[key])) for key, n in counts.items())


# Made-up page texts: decomposed accents, Han characters inside words, numbers, marks and junk.
PAGES = [("d1", 1, "Éte E\u0301TE\u0301 été ete\u0302"), ("d1", 3, "in中文a b2b 3.5 中"), ("d1", 2, "the the The"),
         ("d2", 1, None), ("d2", 2, "~~ -- ..."), ("d3", 7, "the 中 x_y don't \u0301lone \U00020000z"), ("d4", 1, "")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "source_record_id string, page_no int, text string")


def test_index_equals_a_plain_index(pages):
    assert sorted(map(tuple, search.index_rows(pages).collect())) == plain_index(PAGES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_of_the_archive(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    current = [tuple(r) for r in texts.current_page_texts(spark, base).select("source_record_id", "page_no", "text").collect()]
    index = texts.text_search_index(spark, base)
    expected = plain_index(current)
    assert sorted(map(tuple, index.collect())) == expected
    lettered = [r for r in expected if regex.search(r"\p{L}", r[0])]
    documents, holders = len({r[1] for r in lettered}), Counter(r[0] for r in lettered)
    scores = defaultdict(list)
    for term, document, n, _ in lettered:
        score = round(n * math.log(documents / holders[term]), 6)
        if score > 0:
            scores[document].append((-score, term, n))
    got = defaultdict(list)
    for r in sorted(search.keywords(index).collect(), key=lambda r: r["rank"]):
        got[r["source_record_id"]].append((r["term"], r["occurrences"], r["score"]))
    for document, rows in scores.items():
        best = sorted(rows)[:10]
        assert [x[2] for x in got[document]] == pytest.approx([-x[0] for x in best], abs=2e-6)
    assert set(got) == set(scores)


def test_find_documents(pages):
    index = search.index_rows(pages)
    assert [tuple(r) for r in search.find_documents(index, "THE").orderBy("source_record_id").collect()] == [("d1", 3, [2]), ("d3", 1, [7])]
    assert [tuple(r) for r in search.find_documents(index, "été 中").collect()] == [("d1", 4, [])]
    assert [tuple(r) for r in search.find_documents(index, "the 中 x").collect()] == [("d3", 3, [7])]
    assert search.find_documents(index, " .").collect() == []


def table_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance_equals_the_textbook_table():
    draw = random.Random(6)
    for _ in range(600):
        a = "".join(draw.choices("abcé中\U0001f600", k=draw.choice([0, 1, 5, 70, 130])))
        b = list(a) if draw.random() < 0.7 else draw.choices("abcé", k=draw.randint(0, 90))
        for _ in range(draw.randint(0, 9)):
            b[draw.randint(0, len(b)):draw.randint(0, len(b))] = draw.choices("abx", k=draw.randint(0, 3))
        assert accuracy.edit_distance(a, "".join(b)) == table_distance(a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_error_rates(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    proofs = {}
    for r in pq.read_table(os.path.join(base, "page_proofs.parquet")).to_pylist():
        key = r["source_record_id"], r["page_no"]
        if r["transcript"] is not None and (r["proofread_at"], r["proof_id"]) > proofs.get(key, (dt.datetime.min.replace(tzinfo=r["proofread_at"].tzinfo), 0))[:2]:
            proofs[key] = r["proofread_at"], r["proof_id"], r["transcript"]
    expected = defaultdict(lambda: [0, 0, 0])
    for r in texts.current_page_texts(spark, base).collect():
        if (r["source_record_id"], r["page_no"]) in proofs:
            a, b = accuracy.prepared(r["text"]), accuracy.prepared(proofs[r["source_record_id"], r["page_no"]][2])
            if len(a) * len(b) > 4_000_000:
                return
            row = expected[r["ocr_language"]]
            row[0], row[1], row[2] = row[0] + 1, row[1] + len(b), row[2] + table_distance(a, b)
    got = {r["ocr_language"]: [r["pages"], r["characters"], r["edits"]] for r in texts.recognition_accuracy(spark, base).collect()}
    assert got == dict(expected) and got


def test_prepared_texts():
    assert accuracy.prepared(" a\n e\u0301\x1f b\u3000") == "a é\x1f b" and accuracy.prepared(None) == ""


def test_backlog_of_a_small_queue(spark):
    def at(clock):
        return dt.datetime.fromisoformat(f"2026-03-01T{clock}+00:00")

    waits = [("S", "a", at("10:00:00"), at("12:00:00")), ("S", "b", at("10:59:59.999999"), None), ("S", "c", at("12:00:00"), at("12:00:01")),
             ("S", "d", at("12:00:00.500000"), at("12:30:00")), ("T", "a", at("10:10:00"), at("13:00:00"))]
    rows = backlog.hourly_backlog(spark.createDataFrame(waits, "processor string, record_id string, entered_at timestamp, left_at timestamp"), 3)
    got = sorted((r["processor"], r["hour"].astimezone(dt.timezone.utc).hour, *r[2:]) for r in rows.collect())
    # At 12:00:00 one record leaves and one enters, so three never wait at once before half a second later.
    assert got == [("S", 10, 2, 0, 2, 2, False), ("S", 12, 2, 3, 1, 3, True), ("T", 10, 1, 0, 1, 1, False), ("T", 13, 0, 1, 0, 0, False)]


def test_index_sends_texts_on_once(spark):
    """Dealt by document, the pages need no second shuffle for their much longer list of terms."""
    schema = "record_id string, split_source struct<record_id:string>, page_no int, recognized_at timestamp, text string"
    current = current_pages(spark.createDataFrame([], schema), whole_documents=True)
    plan = search.index_rows(current, is_composed=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_keywords_do_not_depend_on_how_terms_are_looked_up(pages):
    """With a short list of frequent terms, the rare ones are counted by a join and score the same."""
    index = search.index_rows(pages).localCheckpoint()
    everything = sorted(map(tuple, search.keywords(index).collect()))
    assert everything and sorted(map(tuple, search.keywords(index, looked_up=index.count() // 2).collect())) == everything


def test_terms_are_counted_within_their_page(spark):
    """A task groups the different terms of a page, not each occurrence."""
    schema = "source_record_id string, page_no int, text string"
    frame = spark.createDataFrame([("d", 1, "so so so far"), ("d", 2, "far")], schema)
    plan = search.index_rows(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(" in plan and "count(1)" not in plan
    assert sorted(map(tuple, search.index_rows(frame).collect())) == [("far", "d", 2, [1, 2]), ("so", "d", 3, [1])]
