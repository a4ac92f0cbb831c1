"""Image folder listing, centroid top-k accuracy and the classifier head."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.plans import images as I


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_folder_scan_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(I.labelled_folder_scan_query(spark, folder), duck(folder), I.LABELLED_FOLDER_SCAN_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_centroid_topk_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(I.topk_accuracy_query(spark, folder), duck(folder), I.TOPK_ACCURACY_SQL)


def test_classifier_beats_majority(spark):
    folder = data_dir("sf0.1")
    run = I.train_classifier(I._images(spark, folder))
    preds = run.predictions.collect()
    assert len({p.image_path for p in preds}) == len(preds)
    assert all(0 < p.predicted_score <= 1 for p in preds)
    counts = {}
    for p in preds:
        counts[p.true_class] = counts.get(p.true_class, 0) + 1
    majority = max(counts.values()) / len(preds)
    report = run.report().first()
    assert report.top1 > majority + 0.1 and report.top1 <= report.top5 <= 1
    assert report.n_test == len(preds)
