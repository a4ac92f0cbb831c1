"""Results over made-up recordings whose values can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.matwriter import mat_bytes
from vibrascope.functions.features import compute_features
from vibrascope.plans import recordings as R
from vibrascope.plans.samples import summarise_conditions
from vibrascope.schemas import FEATURES
from vibrascope.sources.recordings import only_paths

COSINE = np.cos(2 * np.pi * 2 * np.arange(12) / 8)


@pytest.fixture
def table(spark):
    files = {"/r/b_Normal.mat": mat_bytes([("X1_DE_time", COSINE)]),
             "/r/IR_1.mat": mat_bytes([("X1_FE_time", np.zeros(3)), ("X1_DE_time", np.ones(8))]),
             "/r/short.mat": mat_bytes([("X1_DE_time", np.ones(5))]),
             "/r/broken.mat": b"made up for the test", "/r/notes.txt": b""}
    rows = [(path, dt.datetime(2026, 1, 5), len(raw), bytearray(raw)) for path, raw in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_variables_of_every_file(table):
    rows = R.recording_variables(table).collect()
    found = {(r.filename, r.var_name): len(r.samples) for r in rows if r.var_name}
    assert found == {("b_Normal.mat", "X1_DE_time"): 12, ("IR_1.mat", "X1_FE_time"): 3, ("IR_1.mat", "X1_DE_time"): 8,
                     ("short.mat", "X1_DE_time"): 5}


def test_totals_count_skipped_files(table):
    assert tuple(R.dataset_totals(table, 8, 4).first()) == (4, 2, 2, 3)
    assert tuple(R.dataset_totals(table.limit(0), 8, 4).first()) == (0, 0, 0, 0)


def test_spectrum_of_a_cosine_and_a_constant(table):
    rows = R.magnitude_spectrum(table, 8, 4, 80.0).collect()
    assert len(rows) == 3 * 5 and {r.freq_hz for r in rows} == {0, 10, 20, 30, 40}
    for r in rows:
        expected = 8 * (r.bin == 0) if r.filename == "IR_1.mat" else 4 * (r.bin == 2)
        assert r.magnitude == pytest.approx(expected, abs=1e-12)


def test_dataset_rows(table):
    rows = sorted(R.build_dataset(table, 8, 4, 80.0).collect(), key=lambda r: (r.file, r.window_index))
    assert [(r.file, r.window_index, r.label) for r in rows] == [
        ("IR_1.mat", 0, "fault"), ("b_Normal.mat", 0, "fault"), ("b_Normal.mat", 1, "fault")]
    assert rows[0].kurtosis is None and rows[0].rms == 1 and rows[0].spectral_energy == 64
    assert rows[1].rms == pytest.approx(math.sqrt(0.5)) and rows[1].peak_freq == 20


def test_preview_is_the_start_of_the_dataset(spark, sf0001):
    dataset = R.build_dataset_query(spark, sf0001).orderBy("file", "window_index").limit(5)
    assert R.dataset_preview_query(spark, sf0001).collect() == dataset.collect()


def test_summary_by_condition(spark):
    rows = [("normal", 1.0, 2.0, 3.0), ("normal", 2.0, None, 4.04), ("fault", None, 1.23456, 5.0)]
    table = spark.createDataFrame(rows, "label string, kurtosis double, crest_factor double, spectral_energy double")
    assert [tuple(r) for r in summarise_conditions(table).collect()] == [("fault", 1, None, 1.235, 5.0), ("normal", 2, 1.5, 2.0, 3.5)]


def test_one_feature_equals_its_column(spark, sf0001):
    every = {(r.filename, r.window_index): r for r in R.window_features_query(spark, sf0001).collect()}
    for name in ("kurtosis", "crest_factor", "peak_freq"):
        own = getattr(R, f"feature_{name}_query")(spark, sf0001).collect()
        assert len(own) == len(every) and all(r[name] == every[r.filename, r.window_index][name] for r in own)


def test_only_named_features_are_computed(monkeypatch):
    monkeypatch.setattr(np.fft, "rfft", None)
    names = [name for name in FEATURES if name != "peak_freq"]
    assert list(compute_features(np.ones((2, 8)), 80.0, names)) == names


def test_content_of_other_paths_is_not_read(spark, tmp_path):
    """200 made-up recordings in 20 row groups, of which 15 are wanted."""
    rows = spark.range(200).selectExpr("concat('/r/', lpad(id, 3, '0'), '.mat') AS path", "cast(cast(id AS string) AS binary) AS content")
    rows.repartitionByRange(20, "path").write.parquet(f"{tmp_path}/recordings")
    wanted = [f"/r/{i:03}.mat" for i in (*range(3, 10), *range(190, 198))]
    found = only_paths(spark.read.parquet(f"{tmp_path}/recordings"), wanted)
    assert sorted(r.path for r in found.collect()) == wanted
    plan = found._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [Or(In(path" in plan.toString()
    leaf = plan.collectLeaves().head()
    assert len(wanted) <= leaf.metrics().apply("numOutputRows").value() < 100
