from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vibrascope.llm import hard_negatives as module
from vibrascope.llm.hard_negatives import hard_negatives, quantize_labelled

SCHEMA = "vec_id long, label int, vector array<long>"


def brute_force(rows, is_anchor):
    out = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, other, y in rows if b != a and len(x) == len(y))
        for positive, b, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(a, b, rank, c, -positive, -score) for rank, (score, c, _) in enumerate(near, 1)]
    return sorted(out)


def corpus(seed, n, size, spread):
    rng = random.Random(seed)
    centres = [[rng.randint(-spread, spread) for _ in range(size)] for _ in range(4)]
    rows = [(i, c := rng.randrange(4), [v + rng.randint(-spread, spread) for v in centres[c]]) for i in range(n)]
    return rows + [(n, 0, [0] * size), (n + 5, 1, [0] * size), (n + 10, 9, [1] * size), (n + 15, 2, [3, 4])]


@pytest.mark.parametrize("size, spread, block", [(6, 40, 64), (3, 2, 1000)])
def test_equals_scoring_all_vectors(spark, monkeypatch, size, spread, block):
    """Several blocks and rounds of anchors; small values give many equal scores."""
    monkeypatch.setattr(module, "BLOCK_VECTORS", block)
    monkeypatch.setattr(module, "LEAST_VECTORS", 100)
    monkeypatch.setattr(module, "FIRST_PLACES", 2)
    monkeypatch.setattr(module, "ROUND_BYTES", 2000)
    rows = corpus(size, 400, size, spread)
    vectors = spark.createDataFrame(rows + rows[:9], SCHEMA)
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 5 == 0)


def test_unusable_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [0.5, -0.001]), (2, None, [1.0, 1.0]), (3, 0, None), (4, 0, [1.0, None]), (5, 1, [nan, 1.0]), (6, 1, [inf, 1.0]), (7, 1, [])]
    found = quantize_labelled(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    assert [tuple(r) for r in found.collect()] == [(1, 0, [128, -1])]


def test_empty_tables_and_clashing_names(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).count() == 0
    rows = spark.createDataFrame([(0, 0, [10]), (1, 0, [10]), (2, 1, [9]), (3, 1, [10])], SCHEMA).withColumn("size", F.lit("x")).withColumn("score", F.lit(1))
    assert list(map(tuple, hard_negatives(rows, rows.where("vec_id = 0")).collect())) == [(0, 1, 1, 2, 100, 90)]
