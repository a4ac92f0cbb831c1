"""Monitoring queries against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.plans import monitoring as M


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_report_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(M.sample_gap_report_query(spark, folder), duck(folder), M.SAMPLE_GAP_REPORT_SQL, ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_energy_trend_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(M.file_energy_trend_query(spark, folder), duck(folder), M.FILE_ENERGY_TREND_SQL,
                ordered=True, rel=1e-6)


def test_feature_drift_matches_pandas(spark):
    import numpy as np
    from vibrascope.plans import recordings as R
    from vibrascope.schemas import FEATURES
    folder = data_dir("sf0.01")
    got = M.feature_drift_by_folder_query(spark, folder).toPandas()
    wins = R.window_features_query(spark, folder).toPandas()
    scan = R.recording_scan_query(spark, folder).toPandas()
    scan["folder"] = scan["path"].str.rsplit("/", n=2).str[1]
    scan["campaign"] = scan["path"].str.extract(r"/(campaign_[^/]*)/")[0]
    joined = wins.merge(scan[["filename", "folder", "campaign"]], on="filename")
    assert got["n_windows"].sum() == len(wins)
    for (campaign, fold, label), part in joined.groupby(["campaign", "folder", "label"]):
        row = got[(got.campaign == campaign) & (got.folder == fold) & (got.label == label)].iloc[0]
        assert row.n_windows == len(part)
        for f in FEATURES:
            vals = part[f].dropna().to_numpy()
            if len(vals):
                assert np.isclose(row[f"mean_{f}"], vals.mean(), rtol=1e-9)
                assert np.isclose(row[f"std_{f}"], vals.std(), rtol=1e-6, atol=1e-9)


def _lower_median(values):
    import math
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def test_outliers_match_brute_force(spark):
    from vibrascope.operators.current import current_windows
    from vibrascope.schemas import FEATURES
    from vibrascope.sources.tables import read_table
    folder = data_dir("sf0.01")
    got = {r.window_id: r for r in M.window_feature_outliers_query(spark, folder).collect()}
    cw = current_windows(read_table(spark, folder, "signal_windows")).toPandas()
    expected = {}
    for label, part in cw.groupby("label"):
        stats = {}
        for f in FEATURES:
            vals = part[f].dropna().tolist()
            if not vals:
                continue
            med = _lower_median(vals)
            mad = _lower_median([abs(v - med) for v in vals])
            stats[f] = (med, mad)
        for _, row in part.iterrows():
            best = None
            for f, (med, mad) in stats.items():
                if mad > 0 and row[f] == row[f]:
                    z = abs(0.6745 * (row[f] - med) / mad)
                    best = z if best is None or z > best else best
            if best is not None and best > 3.5:
                expected[row.window_id] = best
    assert set(got) == set(expected)
    for k, z in expected.items():
        assert got[k].robust_z == pytest.approx(z, rel=1e-9)
