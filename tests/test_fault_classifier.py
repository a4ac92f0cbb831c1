from __future__ import annotations

from tests.conftest import data_dir
from vibrascope.operators.current import current_windows
from vibrascope.plans.fault_classifier import classify_by_file
from vibrascope.schemas import FEATURES


def test_files_stay_together_and_are_told_apart(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/signal_windows.parquet")
    run = classify_by_file(table)
    rows = run.predictions.toPandas()
    assert (rows.groupby("file_id").fold.nunique() == 1).all() and set(rows.fold) == set(range(5))
    current = current_windows(table).toPandas()
    usable = current[current.label.isin(["normal", "fault"])].dropna(subset=FEATURES)
    assert sorted(rows.window_id) == sorted(usable.window_id) and run.left_out == len(current) - len(usable)
    recalls = [(rows.prediction[rows.label == label] == label).mean() for label in ("normal", "fault")]
    assert sum(recalls) / 2 > 0.6
    report = {r.class_name: r for r in run.report.collect()}
    assert [round(report[x].recall, 9) for x in ("normal", "fault")] == [round(r, 9) for r in recalls]
    again = classify_by_file(table.repartition(7)).predictions.toPandas()
    assert again.sort_values("window_id").values.tolist() == rows.sort_values("window_id").values.tolist()


def test_one_label_and_no_rows(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/signal_windows.parquet")
    normal = classify_by_file(table.where("label = 'normal'")).predictions
    assert {r.prediction for r in normal.collect()} == {"normal"}
    assert classify_by_file(table.limit(0)).predictions.count() == 0
