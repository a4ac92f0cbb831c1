from __future__ import annotations

import math

import numpy as np
import pytest

from vibrascope.llm import topk
from vibrascope.llm.topk import quantize, top_products

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, top=10):
    own = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
           if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in own:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in own.items() if i != q and len(v) == len(own[q]))
            out |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:top])}
    return out


@pytest.mark.parametrize("block", [97, 8192])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * rng.choice([0.1, 1, 5])).tolist()) for i in range(900)]
    rows += [(900 + i, rows[i][1]) for i in range(120)] + [(1100, [0.0] * 12), (1200, None), (1300, [float("nan")] * 12),
                                                         (1400, [None] * 12), (1500, [float("inf")] * 12), (1600, [1.0, 2.0]), (1601, [-1.0, 2.0])]
    vectors = quantize(spark.createDataFrame(rows, SCHEMA))
    got = top_products(vectors, vectors.where("vec_id % 100 = 0"))
    assert {tuple(r) for r in got.collect()} == brute_force(rows) and got.columns == ["query_id", "rank", "vec_id", "score"]


def test_short_vectors_are_passed_over(spark, monkeypatch):
    """Blocks of short vectors return nothing once the longest have given the best scores."""
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 50)
    search, rows = topk._search, []
    monkeypatch.setattr(topk, "_search", lambda *args: rows.append(search(*args)) or rows[-1])
    vectors = quantize(spark.createDataFrame([(i, [100.0 if i < 50 else 1.0, i / 1000]) for i in range(400)], SCHEMA))
    assert top_products(vectors, vectors.where("vec_id % 100 = 0")).count() == 40
    assert [found.count() for found in rows] == [40, 0]


def test_odd_tables(spark):
    vectors = quantize(spark.createDataFrame([(100, [1.0]), (100, [1.0]), (None, [1.0]), (3, [])], SCHEMA))
    assert top_products(vectors, vectors).count() == 0
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0
