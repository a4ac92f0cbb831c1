"""Sampling, splitting and the isolation forest: sizes, repeatability
under other partitionings, and model checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vibrascope.operators.current import current_windows
from vibrascope.operators.sampling import seeded_sample, split_quotas, stratified_split
from vibrascope.plans import anomaly as A
from vibrascope.sources.tables import read_table


@pytest.fixture(scope="module")
def cw(spark):
    return current_windows(read_table(spark, data_dir("sf0.01"), "signal_windows")).cache()


def test_seeded_sample_exact_and_repeatable(cw):
    n = cw.count()
    a = {r.window_id for r in seeded_sample(cw, "window_id", 0.3, 42).collect()}
    b = {r.window_id for r in seeded_sample(cw.repartition(3), "window_id", 0.3, 42).collect()}
    c = {r.window_id for r in seeded_sample(cw, "window_id", 0.3, 7).collect()}
    assert len(a) == round(0.3 * n) and a == b and a != c


def test_split_quotas_largest_remainder():
    q = split_quotas({"a": 5, "b": 3, "c": 2}, 0.2)
    assert sum(q.values()) == 2 and q == {"a": 1, "b": 1, "c": 0}
    assert sum(split_quotas({"x": 7}, 0.2).values()) == math.ceil(1.4)


def test_stratified_split_keeps_shares(cw):
    rows, sizes = stratified_split(cw, "window_id", "label", 0.2, 42)
    n = cw.count()
    assert sizes["test"] == math.ceil(0.2 * n) and sizes["train"] + sizes["test"] == n
    counts = {(r.label, r.split): r["count"] for r in rows.groupBy("label", "split").count().collect()}
    total = {r.label: r["count"] for r in cw.groupBy("label").count().collect()}
    quotas = split_quotas(total, 0.2)
    for label, q in quotas.items():
        assert counts.get((label, "test"), 0) == q
    again, _ = stratified_split(cw.repartition(5), "window_id", "label", 0.2, 42)
    assert (sorted(r.window_id for r in rows.where("split = 'test'").collect())
            == sorted(r.window_id for r in again.where("split = 'test'").collect()))


def test_forest_structure_and_repeatability(cw):
    nodes = A.fit_detector(cw).nodes.collect()
    again = A.fit_detector(cw.repartition(4)).nodes.collect()
    key = lambda r: (r.tree_id, r.node_id)
    assert sorted(nodes, key=key) == sorted(again, key=key)
    by_key = {key(r): r for r in nodes}
    assert {r.tree_id for r in nodes} == set(range(100))
    for r in nodes:
        if r.node_id == 0:
            assert r.n_rows == 256 and r.depth == 0
        if r.feature is not None:
            left, right = by_key[(r.tree_id, 2 * r.node_id + 1)], by_key[(r.tree_id, 2 * r.node_id + 2)]
            assert left.n_rows + right.n_rows == r.n_rows
        assert r.depth <= 8


def test_predictions_flag_about_five_percent_of_training(cw):
    preds = A.isolation_forest_predict(cw)
    normal = A.complete_rows(cw.where("label = 'normal'")).select("window_id")
    flagged = preds.join(normal, "window_id").agg(
        F.avg((F.col("prediction") == -1).cast("double"))).first()[0]
    assert 0.03 <= flagged <= 0.07
    s = preds.agg(F.min("score"), F.max("score")).first()
    assert 0 < s[0] <= s[1] < 1


def test_experiment_report_ranges(spark):
    report = {r.class_name: r for r in A.anomaly_experiment_query(spark, data_dir("sf0.01")).collect()}
    assert set(report) == {"normal", "fault", "accuracy", "macro avg", "weighted avg"}
    assert report["normal"].support + report["fault"].support == report["accuracy"].support
    for r in report.values():
        for v in (r.precision, r.recall, r.f1_score):
            assert v is None or 0 <= v <= 1


def test_planted_outliers_score_highest(cw, spark):
    from vibrascope.schemas import FEATURES
    # Three made-up fault windows far beyond every stored window in every feature.
    highs = cw.agg(*[F.max(f).alias(f) for f in FEATURES]).first().asDict()
    row = cw.first().asDict()
    planted = [dict(row, window_id=10**12 + i, window_index=10**6 + i, label="fault",
                    **{f: abs(highs[f]) * (10 + i) + 1 for f in FEATURES}) for i in range(3)]
    scores = A.isolation_forest_predict(cw.unionByName(spark.createDataFrame(planted, cw.schema)))
    top = [r.window_id for r in scores.orderBy(F.desc("score")).limit(3).collect()]
    assert sorted(top) == [10**12, 10**12 + 1, 10**12 + 2]
