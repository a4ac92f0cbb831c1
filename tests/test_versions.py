from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.plans.audit import integrity_audit
from vibrascope.plans.pipeline import EXAMPLE_RUN_TIME, full_reload_query
from vibrascope.plans.recordings import window_features_query
from vibrascope.plans.repair import FEATURE_TABLE_REPAIR_SQL, feature_table_repair_query, repair_tables
from vibrascope.plans.versioned_reload import reload_version
from vibrascope.plans.versions import TableVersions, stored_version


def stored(spark, folder, root):
    return stored_version(spark, str(root), *(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("source_files", "signal_windows")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(feature_table_repair_query(spark, folder), duck(folder), FEATURE_TABLE_REPAIR_SQL)


def test_repaired_tables_hold_every_rule(spark, sf001, tmp_path):
    versions = stored(spark, sf001, tmp_path)
    verdicts = repair_tables(versions)
    found = {r.rule: r.n_violations for r in integrity_audit(versions.read("signal_windows"), versions.read("source_files")).collect()}
    assert not any(n for rule, n in found.items() if rule != "count_mismatch")
    kept = versions.read("signal_windows").count() + versions.read("source_files").count()
    set_aside = versions.read("rejected_windows").count() + versions.read("rejected_files").count()
    assert kept + set_aside == verdicts.count() and set_aside
    assert repair_tables(versions).where("verdict <> 'kept'").count() == 0


def test_unfinished_version_is_not_used(spark, tmp_path):
    versions = TableVersions(spark, str(tmp_path))
    with pytest.raises(ValueError):
        versions.read("a")
    versions.commit({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception):
        versions.commit({"a": spark.range(2), "b": spark.range(2).selectExpr("raise_error('stopped')")})
    assert [versions.read(t).count() for t in "ab"] == [1, 1]
    versions.commit({"a": spark.range(3), "b": spark.range(3)})
    versions.go_back()
    assert [versions.read(t).count() for t in "ab"] == [1, 1]
    with pytest.raises(ValueError):
        versions.go_back()


def test_reload_reports_changes_and_can_be_undone(spark, sf0001, tmp_path):
    versions = stored(spark, sf0001, tmp_path)
    before = versions.read("signal_windows").count()
    recordings = spark.read.parquet(f"{sf0001}/recordings.parquet")
    rows = reload_version(recordings, versions, EXAMPLE_RUN_TIME).collect()
    assert all(r.windows_before + r.n_added - r.n_removed == r.windows_after for r in rows)
    assert all(r.n_added == r.n_removed == r.n_changed == 0 for r in rows if r.load_status == "failed")
    assert sum(r.windows_after for r in rows if r.load_status == "loaded") == window_features_query(spark, sf0001).count()
    names = ["filename", "load_status", "n_windows", "file_id"]
    ledger = versions.read("source_files").select(names)
    assert full_reload_query(spark, sf0001).select(names).exceptAll(ledger).count() == 0
    again = reload_version(recordings, versions, EXAMPLE_RUN_TIME)
    assert again.where("n_added + n_removed + n_changed > 0").count() == 0
    versions.go_back()
    versions.go_back()
    assert versions.read("signal_windows").count() == before
