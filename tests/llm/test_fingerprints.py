"""Phrase fingerprints against a plain parse."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from docstream.llm.fingerprints import Parsed, fingerprint, fingerprint_documents, parse


def plain_phrases(data: bytes) -> list[int]:
    seen, start, cuts = set(), 0, []
    for end in range(1, len(data) + 1):
        if data[start:end] not in seen:
            seen.add(data[start:end])
            start = end
            cuts.append(end)
    return cuts


def test_parse_equals_plain_version(corpus):
    for row in corpus:
        data, cuts = (row[1] or "").encode(), []
        parse(data, 0, {}, cuts)
        assert cuts == plain_phrases(data)


@pytest.mark.parametrize("range_rows", [4000, 5])
def test_follows_descending_ids(documents, corpus, range_rows):
    order = sorted(corpus, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = Counter()
    for row, after in zip(order, [*order[1:], order[0]]):
        text, following = row[1] or "", after[1] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        prints = fingerprint(edited.encode(), plain_phrases(edited.encode()))
        want[row[0], len(text), hashlib.sha256(edited.encode()).hexdigest(), "".join(f"{x:08x}" for x in prints)] += 1
    got = fingerprint_documents(documents, range_rows).collect()
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"], r["edited_fingerprint"]) for r in got) == want
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)


def test_copies_are_more_alike_than_others(words):
    a, b = Parsed(1, " ".join(words)), Parsed(2, " ".join(reversed(words)))
    assert a.prints == Parsed(3, " ".join(words)).prints != b.prints


def test_empty_table(nothing):
    assert fingerprint_documents(nothing).collect() == []
