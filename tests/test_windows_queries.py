"""Feature-table and ledger queries against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.plans import audit, detectors, windows

CASES = [
    (windows.condition_summary_query, windows.CONDITION_SUMMARY_SQL, True),
    (windows.class_distribution_query, windows.CLASS_DISTRIBUTION_SQL, True),
    (windows.supervision_split_query, windows.SUPERVISION_SPLIT_SQL, False),
    (windows.load_status_summary_query, windows.LOAD_STATUS_SUMMARY_SQL, True),
    (windows.run_totals_query, windows.RUN_TOTALS_SQL, False),
    (windows.windows_with_files_query, windows.WINDOWS_WITH_FILES_SQL, False),
    (windows.fault_share_by_file_query, windows.FAULT_SHARE_BY_FILE_SQL, True),
    (windows.normal_energy_p95_query, windows.NORMAL_ENERGY_P95_SQL, False),
    (windows.above_threshold_query, windows.ABOVE_THRESHOLD_SQL, False),
    (windows.high_energy_normal_windows_query, windows.HIGH_ENERGY_NORMAL_WINDOWS_SQL, True),
    (windows.energy_delta_query, windows.ENERGY_DELTA_SQL, True),
    (windows.normal_only_query, windows.NORMAL_ONLY_SQL, False),
    (windows.feature_matrix_query, windows.FEATURE_MATRIX_SQL, False),
    (windows.ledger_count_mismatch_query, windows.LEDGER_COUNT_MISMATCH_SQL, False),
    (windows.ledger_label_drift_query, windows.LEDGER_LABEL_DRIFT_SQL, False),
    (audit.integrity_audit_query, audit.INTEGRITY_AUDIT_SQL, False),
    (detectors.binary_targets_query, detectors.BINARY_TARGETS_SQL, False),
    (detectors.classification_report_query, detectors.CLASSIFICATION_REPORT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql, ordered):
    folder = data_dir(scale)
    assert_same(query(spark, folder), duck(folder), sql, ordered=ordered)


def test_approx_p95_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    got = windows.approx_normal_energy_p95_query(spark, folder).first()[0]
    con = duck(folder)
    vals = [r[0] for r in con.execute(
        "WITH" + windows.CURRENT_WINDOWS_SQL + "SELECT spectral_energy FROM current_windows "
        "WHERE label = 'normal' AND spectral_energy IS NOT NULL ORDER BY 1").fetchall()]
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    assert any(abs(r - 0.95 * n) <= 0.005 * n + 1 for r in ranks)


def test_jdbc_round_trip(spark):
    folder = data_dir("sf0.01")
    assert_same(windows.jdbc_sink_query(spark, folder), duck(folder), windows.JDBC_SINK_SQL)


def test_incremental_pending_matches_sql(spark):
    from vibrascope.plans import pipeline
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        assert_same(pipeline.incremental_pending_query(spark, folder), duck(folder),
                    pipeline.INCREMENTAL_PENDING_SQL)
