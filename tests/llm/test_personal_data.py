"""Strict finds against a plain version with Python's regular expressions.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from docstream.llm.personal_data import find_personal_data, judge, redact

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [
    "write to a.b%c@mail.example.com, then x@y and x@y.z_q@r.s or @@a@b.c.", "é 10.0.0.255 and 10.0.0.256 1.2.3.4.5.6.7.8 00010.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 4111  1111", "call +1 (988) 555-2485, +12 34, +49.30.1234567- or +1 555 010 9999 123 456",
    "\U0001d518\U0001d518 me@x.org 😀 +1 (319) 555-5132", None, "", "no data", "9" * 3000, "a" * 5000 + "@", "a@" + "b." * 9000 + "c",
    "1 2 3 4 5 6 7 8 9 0 1 2 3", "me@x.org", "tel 319 555 5132 today", "x@y.z x@y.z"]


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        checks = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and checks % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_finds_equal_plain_version(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, TEXTS[4], None)]
    rows += [(100 + i, f"some text {i}: user{i}@mail.example.com or 10.1.{i}.7, +1 (319) 555-{5000 + i} and item {i}00 {i}0 1234567", "x")
             for i in range(60)]
    want = Counter()
    for doc_id, text, _ in rows:
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, text or "") if valid(kind, m[0])]
                 for kind, rule in RULES.items()]
        want[doc_id, *map(len, spans), hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()] += 1
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    for row in got:
        spans = [s for s in row["spans"].split(",") if s]
        assert len(spans) >= row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"]


def mixed_texts():
    """Made-up texts with strict finds, dates, order numbers and hashes, and some personal data in other formats."""
    texts = []
    for i in range(400):
        number = f"({200 + i}) 555-{1000 + 7 * i}"
        address = f"{'abcdefgh'[i % 5:]}{i}@mail{i % 9}.example" + ".com" * (i % 2)
        texts.append(f"write to {address} or {'call' if i % 3 else 'ask'} +1 {number} now")
        texts.append([f"made on 2024-0{1 + i % 9}-{10 + i % 18} 10 for all", f"order 48{1000000 + 37 * i} is ready",
                      f"key {i:02x}a{1234567 + 91 * i}fe stays", f"rows 3 1 4 1 5 9 {i} of all"][i % 4])
    return texts


def test_trees_add_what_looks_like_confirmed_data(spark):
    added = {"tel 319 555 5132 today": "phone:4:16", "or ask (319) 555-5132 again": "phone:7:21",
             "écris à jörgen@bücher.example demain": "email:8:29"}
    clean = ["made on 2023-04-21 12 for all", "order 487654321 is ready", "key a7654321bc stays", "name@host only", "3 1 4 1 5 9 2 6"]
    texts = mixed_texts() + list(added) + clean
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    spans = {texts[i]: row["spans"] for i, row in found.items()}
    for text, want in added.items():
        assert spans[text] == want
    assert [spans[text] for text in clean] == [""] * len(clean)
    for i, text in enumerate(mixed_texts()):
        assert len([s for s in spans[text].split(",") if s]) == (0 if i % 2 else 2)


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    """Half of 50,000 candidates train the trees and the other half set the scores; none is left out."""
    learnt = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: learnt.append(rows.count()) or fit(self, rows))
    rows = spark.range(50_000).selectExpr("id as row_key", "'phone' as kind", "0L as start", "9L as end", "string(id) as match",
                                          "int(id % 2) as label", "double(id % 2) as x")
    judge(VectorAssembler(inputCols=["x"], outputCol="vector").transform(rows))
    assert learnt == [rows.filter("xxhash64(match) % 2 != 0").count()]


def test_places_to_split_come_from_every_candidate(spark, monkeypatch):
    """Spark takes them from ``maxBins`` squared rows at least, which must not be fewer than there are."""
    seen = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: seen.append((rows.count(), self.getMaxBins())) or fit(self, rows))
    rows = spark.range(30_000).selectExpr("'phone' as kind", "string(id) as match", "int(id % 2) as label", "double(id % 5) as x")
    judge(VectorAssembler(inputCols=["x"], outputCol="vector").transform(rows))
    assert seen[0][0] > 10_000 and seen[0][1] ** 2 >= seen[0][0]


def test_text_with_very_many_addresses(spark):
    """One long text takes time in proportion to its length, found and redacted."""
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))
    rows = spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_ip"]) for r in find_personal_data(rows).collect()) == [(1, 100_000), (2, 0)]
    assert {r["doc_id"]: r["text"] for r in redact(rows).collect()} == {1: " ".join(["<ip>"] * 100_000), 2: "none"}


def test_redaction_keeps_all_else(spark):
    """Columns named like those used inside, wide characters, a byte order mark, neighbours and repeated rows."""
    cases = [("\ufeff\U0001d518 me@x.org\ufeff, é 10.0.0.1", "\ufeff\U0001d518 <email>\ufeff, é <ip>"), ("me@x.org", "<email>"),
             ("at +1 (319) 555-5132.", "at <phone>."), (None, None), ("", ""), ("plain", "plain"), ("me@x.org", "<email>")]
    rows = [(i % 6, text, "a", i, "b", None) for i, (text, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row_key string, found int, row string, start string")
    got = redact(frame)
    assert got.columns == frame.columns
    assert Counter(map(tuple, got.collect())) == Counter((r[0], want, *r[2:]) for r, (_, want) in zip(rows, cases))


def test_empty_table(nothing):
    assert find_personal_data(nothing).collect() == []
    assert redact(nothing).collect() == []
