"""Recording-file jobs: listing and labels against SQL, features against
known answers and a brute-force per-window computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import assert_same, data_dir, duck
from tests.matwriter import mat_bytes
from vibrascope.plans import recordings as R
from vibrascope.sources.matfile import MatFileError, choose_channel, decode

SQL_CASES = [
    (R.recording_scan_query, R.RECORDING_SCAN_SQL),
    (R.name_collisions_query, R.NAME_COLLISIONS_SQL),
    (R.label_etl_query, R.LABEL_ETL_SQL),
    (R.label_notebook_query, R.LABEL_NOTEBOOK_SQL),
    (R.label_rule_disagreement_query, R.LABEL_RULE_DISAGREEMENT_SQL),
    (R.catalogue_missing_query, R.CATALOGUE_MISSING_SQL),
    (R.catalogue_enrich_query, R.CATALOGUE_ENRICH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same(query(spark, folder), duck(folder), sql)


def _table(spark, files):
    rows = [(path, dt.datetime(2026, 1, 5), len(raw), bytearray(raw)) for path, raw in files]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_label_examples(spark):
    names = ["Normal_0.mat", "105.mat", "IR007_0.mat", "OR014_1.mat", "ball_2.mat", "B021_3.mat",
             "baseline.mat", "inner_1.mat", "outer_1.mat", "motor_1.mat", "run_normal.mat",
             "pump_1.mat"]
    rec = _table(spark, [(f"/r/{n}", b"") for n in names])
    etl = {r.filename: r.label for r in R.label_etl_names(rec).collect()}
    nb = {r.filename: r.label for r in R.label_notebook_names(rec).collect()}
    assert [etl[n] for n in names] == ["normal", "normal", "fault", "fault", "fault", "normal",
                                       "normal", "fault", "fault", "fault", "fault", "normal"]
    assert [nb[n] for n in names] == ["normal", "normal", "fault", "fault", "fault", "fault",
                                      "fault", "normal", "normal", "fault", "fault", "normal"]


def test_known_feature_values(spark):
    i = np.arange(2048)
    sine = np.sin(2 * np.pi * 128 * i / 2048)
    impulse = np.zeros(2048)
    impulse[0] = 1
    cases = {
        "sine": (sine, [0, 0.707107, 0.707107, 1, 1.414214, -1.5, 750, 1048576]),
        "sineplus": (sine + 1, [1, 0.707107, 1.224745, 2, 1.632993, -1.5, 0, 5242880]),
        "alt": (np.where(i % 2 == 0, 1.0, -1.0), [0, 1, 1, 1, 1, -2, 6000, 4194304]),
        "const": (np.full(2048, 2.0), [2, 0, 2, 2, 1, None, 0, 16777216]),
        "zeros": (np.zeros(2048), [0, 0, 0, 0, 0, None, 0, 0]),
        "impulse": (impulse, [0.000488, 0.022092, 0.022097, 1, 45.254834, 2043.000489, 0, 1025]),
    }
    files = [(f"/r/{k}.mat", mat_bytes([("X_DE_time", v)])) for k, (v, _) in cases.items()]
    rows = {r.filename: r for r in R.window_features(_table(spark, files)).collect()}
    for key, (_, expected) in cases.items():
        row = rows[f"{key}.mat"]
        got = [row[f] for f in ["mean", "std", "rms", "peak", "crest_factor", "kurtosis",
                                "peak_freq", "spectral_energy"]]
        for g, e in zip(got, expected):
            if e is None:
                assert g is None, (key, got)
            else:
                assert g == pytest.approx(e, abs=1e-5, rel=1e-6), (key, got)


def test_short_signals_and_nan(spark):
    sig = np.sin(np.arange(3000) / 7.0)
    files = [(f"/r/n{n}.mat", mat_bytes([("X_DE_time", sig[:n])])) for n in (2047, 2048, 2559, 2560)]
    bad = sig[:2048].copy()
    bad[10] = np.nan
    files.append(("/r/nan.mat", mat_bytes([("X_DE_time", bad)])))
    files.append(("/r/junk.mat", b"\x00\x01junk made up for the test"))
    rec = _table(spark, files)
    out = {r.filename: r for r in R.load_outcome(rec).collect()}
    assert [out[f"n{n}.mat"].n_windows for n in (2047, 2048, 2559, 2560)] == [0, 1, 1, 2]
    assert out["n2047.mat"].load_error == R.TOO_SHORT
    assert out["junk.mat"].load_status == "failed" and out["junk.mat"].load_error
    feats = {r.filename: r for r in R.window_features(rec).collect()}
    assert feats["nan.mat"].mean is None and feats["nan.mat"].peak_freq is None
    assert R.segment_signal(rec).where("filename = 'n2560.mat'").count() == 2


def _brute_force(signal, w=2048, s=512, fs=12000.0):
    out = []
    for k, start in enumerate(range(0, len(signal) - w + 1, s)):
        x = signal[start:start + w]
        if np.isnan(x).any():
            out.append((k, [None] * 8))
            continue
        mag = np.abs(np.fft.rfft(x))
        rms = np.sqrt(np.mean(x ** 2))
        d = x - x.mean()
        m2 = np.mean(d ** 2)
        kurt = np.mean(d ** 4) / m2 ** 2 - 3 if m2 > 0 else None
        out.append((k, [x.mean(), x.std(), rms, np.abs(x).max(), np.abs(x).max() / (rms + 1e-10),
                        kurt, np.argmax(mag) * fs / w, np.sum(mag ** 2)]))
    return out


def test_window_features_match_brute_force(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    scan = {r[1]: r[0] for r in con.execute(R.RECORDING_SCAN_SQL).fetchall()}
    content = dict(con.execute("SELECT path, content FROM recordings").fetchall())
    expected = {}
    for name, path in scan.items():
        try:
            variables = decode(content[path])
        except MatFileError:
            continue
        pick = choose_channel(variables)
        if pick is None or variables[pick][1].size < 2048:
            continue
        for k, feats in _brute_force(variables[pick][1]):
            expected[(name, k)] = feats
    got = {(r.filename, r.window_index): r for r in R.window_features_query(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, feats in expected.items():
        row = got[key]
        for f, e in zip(["mean", "std", "rms", "peak", "crest_factor", "kurtosis",
                         "peak_freq", "spectral_energy"], feats):
            if e is None:
                assert row[f] is None, (key, f)
            else:
                assert row[f] == pytest.approx(e, rel=1e-7, abs=1e-9), (key, f)


def test_content_join_by_complement_gives_same_rows(spark):
    from vibrascope.sources.recordings import recording_files, with_content
    rec = spark.read.parquet(data_dir("sf0.01") + "/recordings.parquet")
    files = recording_files(rec)
    direct = sorted((r.path, r.filename) for r in with_content(files, rec).collect())
    chosen = {r.path for r in files.collect()}
    other_bytes = sum(len(r.path.encode()) for r in rec.select("path").collect() if r.path not in chosen)
    assert 1 < other_bytes < sum(len(p.encode()) for p in chosen)
    by_others = sorted((r.path, r.filename) for r in with_content(files, rec, other_bytes).collect())
    by_shuffle = sorted((r.path, r.filename) for r in with_content(files, rec, 1).collect())
    assert direct == by_others == by_shuffle and len(direct) == files.count()


def test_catalogue_labels_numbered_recordings(spark):
    sig = np.sin(np.arange(2560) / 3.0)
    files = [("/r/105.mat", mat_bytes([("X105_DE_time", sig)])),
             ("/r/97.mat", mat_bytes([("X097_DE_time", sig)])),
             ("/r/IR007_0.mat", mat_bytes([("X_DE_time", sig)]))]
    rec = _table(spark, files)
    # A made-up register: 105 is a fault, 97 normal, 130 has no file.
    cat = spark.createDataFrame(
        [(105, "105.mat", "fault", "Inner Race", 0.18, 0), (97, "97.mat", "normal", None, None, 0),
         (130, "130.mat", "fault", "outer race", 0.18, 1), (999, "105.mat", "normal", None, None, 2)],
        "recording_id long, filename string, machine_condition string, fault_location string, "
        "fault_diameter_mm double, motor_load_hp int")
    enrich = {r.filename: r for r in R.catalogue_enrich(cat, rec).collect()}
    assert set(enrich) == {"105.mat", "97.mat"}
    assert enrich["105.mat"].recording_id == 105 and enrich["105.mat"].catalogue_condition == "fault"
    assert enrich["105.mat"].label_etl == "normal"
    assert [r.filename for r in R.catalogue_missing(cat, rec).collect()] == ["130.mat"]
    summary = {r.label: r.n_windows for r in R.catalogue_condition_summary(cat, rec).collect()}
    assert summary == {"fault": 4, "normal": 2}
