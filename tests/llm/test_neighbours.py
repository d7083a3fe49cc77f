"""Nearest neighbours against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from docstream.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, leaf int, bound string"


def test_chi_square_quantile():
    assert neighbours.radius_factor(0.95) == pytest.approx(15.507, abs=1e-3)


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 200)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, 16))
    data = (centres[draw.integers(0, 8, 1500)] + 0.3 * draw.normal(size=(1500, 16))).astype(np.float32)
    data[200:400] = data[200]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)]
    odd = [(2000, None, 1, ""), (2100, [0.0] * 16, 1, ""), (2200, [float("nan")] * 16, 1, ""), (None, [1.0] * 16, 1, ""),
           (2300, [None] * 16, 1, ""), (2400, [1.0], 1, ""), (2500, [], 1, ""), rows[5]]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), every=20).collect()
    exact, hits = data.astype(float), 0
    for query in range(0, 1500, 20):
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r["score"], distance[r["vec_id"]], abs_tol=1e-12) for r in own)
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert len(got) == 750 and hits / 750 > 0.9


def test_few_and_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA)).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.0, 1.0], 1, ""), (2, [1.0, 0.0], 1, "")], SCHEMA)
    assert [tuple(r)[:3] for r in neighbours.nearest_neighbours(few).orderBy("rank").collect()] == [(0, 1, 2), (0, 2, 1)]
