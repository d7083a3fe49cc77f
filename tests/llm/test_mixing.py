"""The source mix against its targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from docstream.llm.mixing import mix_sources, target_sizes


def test_targets_are_capped_and_shared_again():
    assert target_sizes([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert target_sizes([0, 10], [5, 2], 1.5, 2.0) == pytest.approx([0, 15])
    assert target_sizes([], [], 1.5, 2.0) == []


def test_mix_reaches_targets(documents, corpus):
    got = mix_sources(documents).collect()
    assert len(got) == len(corpus)
    sizes = defaultdict(int)
    for row in corpus:
        sizes[row[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = target_sizes([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5, 2.0)
    taken, places = defaultdict(int), {}
    for row in got:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert (row["first_slot"] is not None) == (row["taken"] > 0)
        taken[row["target"]] += row["taken"]
        places[row["target"]] = row["source_size"]
    assert sorted(taken) == pytest.approx(sorted(targets))
    for target, words in taken.items():
        assert words == pytest.approx(target, abs=2)
    assert sorted(places.values()) == sorted(sizes.values())
    assert sorted(map(str, mix_sources(documents).collect())) == sorted(map(str, got))


def test_small_sources_reach_targets_in_large_blocks(spark, monkeypatch):
    """Blocks of some 1,500 words, larger than the small sources."""
    monkeypatch.setattr("docstream.llm.mixing.BLOCKS", 100)
    rows = [(i, "w " * 1000, "a") for i in range(100)]
    rows += [(1000 * n + i, "w " * 30, source) for n, source in enumerate("bcdefgh", 1) for i in range(4 * n)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, targets = defaultdict(int), {}
    for row in got:
        source = "a" if row["doc_id"] < 1000 else row["doc_id"] // 1000
        taken[source] += row["taken"]
        targets[source] = round(row["target"])
        assert (row["first_slot"] is not None) == (row["taken"] > 0)
    assert len(targets) == 8 and taken == targets


def test_empty_table(nothing):
    assert mix_sources(nothing).collect() == []
