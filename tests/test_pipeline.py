"""Load scenarios on generated recordings: first load, rerun, retry, full
reload with fewer windows, and a file that stops decoding."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.matwriter import mat_bytes
from vibrascope.plans.pipeline import pending_names, run_load
from vibrascope.plans.tables import Tables
from vibrascope.sources.recordings import recording_files

T1, T2, T3 = dt.datetime(2027, 2, 1), dt.datetime(2027, 2, 2), dt.datetime(2027, 2, 3)


def _recordings(spark, files):
    rows = [(p, dt.datetime(2026, 6, 1), len(raw), bytearray(raw)) for p, raw in files]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def _signal(n, seed=0):
    return np.random.default_rng(seed).normal(size=n)


@pytest.fixture()
def tables(spark):
    root = tempfile.mkdtemp(prefix="vibrascope-load-")
    return Tables(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(root, "tables"))


def _ledger(tables):
    return {r.filename: r for r in tables.ledger().collect()}


def test_load_rerun_retry_and_reload(spark, tables):
    good = mat_bytes([("X1_DE_time", _signal(4096))])
    files = [("/d/a/IR007_1.mat", good), ("/d/a/Normal_0.mat", mat_bytes([("X_DE_time", _signal(2600, 1))])),
             ("/d/a/broken.mat", b"not a mat file, made up for the test")]
    first = run_load(_recordings(spark, files), tables, run_ts=T1)
    rows = {r.filename: r for r in first.processed.collect()}
    assert rows["IR007_1.mat"].load_status == "loaded" and rows["IR007_1.mat"].n_windows == 5
    assert rows["IR007_1.mat"].loaded_at == T1 and rows["IR007_1.mat"].created_at == T1
    assert rows["broken.mat"].load_status == "failed" and rows["broken.mat"].loaded_at is None
    assert rows["Normal_0.mat"].machine_condition == "normal"
    assert first.totals == {"total_windows": 7, "loaded_files": 2}

    # A rerun processes only the failed name and gives the same values.
    second = run_load(_recordings(spark, files), tables, run_ts=T2)
    again = second.processed.collect()
    assert [r.filename for r in again] == ["broken.mat"]
    assert again[0].asDict() == rows["broken.mat"].asDict()
    assert tables.windows().count() == 7

    # The broken file is fixed: same id, error cleared, loaded now.
    fixed = files[:2] + [("/d/a/broken.mat", mat_bytes([("v", _signal(2048, 3))]))]
    third = {r.filename: r for r in run_load(_recordings(spark, fixed), tables, run_ts=T2).processed.collect()}
    assert third["broken.mat"].file_id == rows["broken.mat"].file_id
    assert third["broken.mat"].load_error is None and third["broken.mat"].loaded_at == T2

    # Full reload: IR007 shrinks to one window, Normal_0 now fails to decode.
    reload_files = [("/d/a/IR007_1.mat", mat_bytes([("X1_DE_time", _signal(2048))])),
                    ("/d/a/Normal_0.mat", b"\x00" * 10), fixed[2]]
    res = run_load(_recordings(spark, reload_files), tables, run_ts=T3, full_reload=True)
    out = {r.filename: r for r in res.processed.collect()}
    assert out["IR007_1.mat"].n_windows == 1 and out["IR007_1.mat"].created_at == T1
    assert out["IR007_1.mat"].file_id == rows["IR007_1.mat"].file_id
    assert out["Normal_0.mat"].load_status == "failed" and out["Normal_0.mat"].loaded_at == T1
    w = tables.windows()
    assert w.where(F.col("file_id") == rows["IR007_1.mat"].file_id).count() == 1
    assert w.where(F.col("file_id") == rows["Normal_0.mat"].file_id).count() == 2   # old rows stay

    # Running the same reload again changes nothing.
    before = sorted(tuple(r) for r in w.collect())
    res2 = run_load(_recordings(spark, reload_files), tables, run_ts=T3, full_reload=True)
    got2 = sorted(tuple(r) for r in res2.processed.collect())
    got1 = sorted(tuple(r) for r in res.processed.collect())
    assert got2 == got1, (got1, got2)
    assert sorted(tuple(r) for r in tables.windows().collect()) == before


def test_rerun_completes_a_stopped_load(spark, tables):
    files = [("/d/b/IR014_2.mat", mat_bytes([("X_DE_time", _signal(3000))]))]
    rec = _recordings(spark, files)
    tables.create()
    # A stopped run left a pending row with the id reserved.
    pending = spark.createDataFrame(
        [(7, "IR014_2.mat", "fault", 12000, 0, 0, "pending", None, T1, None)],
        "file_id long, filename string, machine_condition string, sampling_rate_hz int, "
        "n_windows int, n_skipped int, load_status string, load_error string, "
        "created_at timestamp_ntz, loaded_at timestamp_ntz")
    tables.write_ledger(pending)
    assert [r.ledger_status for r in pending_names(recording_files(rec), tables.ledger()).collect()] == ["pending"]
    res = {r.filename: r for r in run_load(rec, tables, run_ts=T2).processed.collect()}
    assert res["IR014_2.mat"].file_id == 7 and res["IR014_2.mat"].created_at == T1
    assert res["IR014_2.mat"].load_status == "loaded"
    assert tables.windows().count() == 2
    tables.remove_staging()


@pytest.mark.parametrize("stopped_write", [1, 2, 3])
def test_rerun_after_a_stop_in_a_table_write(spark, tables, monkeypatch, stopped_write):
    """A load writes reserved ids, windows and the final ledger. A stop in any of
    them, after the old rows are gone, loses and repeats nothing."""
    old = ("/d/c/IR007_1.mat", mat_bytes([("X_DE_time", _signal(3072))]))
    new = ("/d/c/Normal_1.mat", mat_bytes([("X_DE_time", _signal(2560))]))
    run_load(_recordings(spark, [old]), tables, run_ts=T1)
    old_id = _ledger(tables)["IR007_1.mat"].file_id

    writes = []

    def stop(self, table, staged):
        writes.append(table)
        if len(writes) == stopped_write:
            spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
            raise RuntimeError("stopped by the test")
        copy_in(self, table, staged)

    copy_in = Tables._copy_in
    with monkeypatch.context() as patch:
        patch.setattr(Tables, "_copy_in", stop)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            run_load(_recordings(spark, [old, new]), tables, run_ts=T2)

    restarted = Tables(spark, tables.database, tables.root)
    run_load(_recordings(spark, [old, new]), restarted, run_ts=T2)
    rows = {name: (r.file_id, r.created_at, r.load_status, r.n_windows) for name, r in _ledger(restarted).items()}
    assert rows == {"IR007_1.mat": (old_id, T1, "loaded", 3), "Normal_1.mat": (old_id + 1, T2, "loaded", 2)}
    assert sorted((r.file_id, r.window_index) for r in restarted.windows().collect()) == [
        (old_id, 0), (old_id, 1), (old_id, 2), (old_id + 1, 0), (old_id + 1, 1)]


def test_typed_tables_defaults(spark, tables):
    tables.create()
    spark.sql(f"INSERT INTO {tables.ledger_name} (file_id, filename, machine_condition) "
              "VALUES (1, 'x.mat', 'normal')")
    row = tables.ledger().first()
    assert (row.sampling_rate_hz, row.n_windows, row.n_skipped, row.load_status) == (12000, 0, 0, "pending")
    assert row.created_at is not None
    # The writers fill omitted columns with the same defaults.
    tables.write_ledger(spark.createDataFrame(
        [(2, "y.mat", "fault")], "file_id long, filename string, machine_condition string"))
    row = tables.ledger().first()
    assert (row.file_id, row.sampling_rate_hz, row.load_status) == (2, 12000, "pending")
    assert row.created_at is not None and row.loaded_at is None
    desc = {(r.table_name, r.column_name): r for r in tables.describe().collect()}
    assert len(desc) == 23
    assert desc[("source_files", "load_error")].nullable
    assert not desc[("signal_windows", "label")].nullable
    assert desc[("source_files", "load_status")].default_value == "pending"


def test_load_folder_of_files(spark, tables):
    folder = tempfile.mkdtemp(prefix="vibrascope-raw-")
    files = {
        "c1/IR007_1.mat": mat_bytes([("X_DE_time", _signal(2560))], compress=True),
        "c1/empty.mat": b"",
        "c1/_incoming/OR014_1.mat": mat_bytes([("X_DE_time", _signal(2560))]),
        "c2/.hidden.mat": mat_bytes([("X_DE_time", _signal(2560))]),
        "c2/ref+run 1.mat": mat_bytes([("X_DE_time", _signal(2048))], big_endian=True),
        "c2/notes.txt": b"made up for the test",
        "c2/upper.MAT": mat_bytes([("X_DE_time", _signal(2560))]),
    }
    for rel, raw in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, rel)), exist_ok=True)
        with open(os.path.join(folder, rel), "wb") as fh:
            fh.write(raw)
    from vibrascope.plans.pipeline import load_folder
    out = {r.filename: r for r in load_folder(spark, folder, tables, run_ts=T1).processed.collect()}
    assert set(out) == {"IR007_1.mat", "empty.mat", "ref+run 1.mat"}
    assert out["IR007_1.mat"].n_windows == 2 and out["ref+run 1.mat"].n_windows == 1
    assert out["empty.mat"].load_status == "failed" and out["empty.mat"].load_error


def test_loaded_files_are_not_opened_again(spark, tables):
    """Spark refuses to open files above a set length, so a rerun only ends if it leaves the loaded one closed."""
    from vibrascope.plans.pipeline import load_folder
    folder = tempfile.mkdtemp(prefix="vibrascope-raw-")

    def add(name, n):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(mat_bytes([("X_DE_time", _signal(n))]))

    add("IR007 [1].mat", 8192)
    load_folder(spark, folder, tables, run_ts=T1)
    add("Normal_1.mat", 2048)
    key = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(key, 8 * 8192)
    try:
        out = load_folder(spark, folder, tables, run_ts=T2).processed.collect()
        with pytest.raises(Exception, match="(?i)length"):
            load_folder(spark, folder, tables, run_ts=T2, full_reload=True)
    finally:
        spark.conf.unset(key)
    assert [(r.filename, r.load_status, r.n_windows) for r in out] == [("Normal_1.mat", "loaded", 1)]


def test_table_types_match_stored_tables(spark, tables):
    from tests.conftest import data_dir
    tables.create()
    desc = [(r.table_name, r.column_name, r.data_type) for r in tables.describe().collect()]
    for name in ("source_files", "signal_windows"):
        given = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet").schema
        assert [(c, t) for n, c, t in desc if n == name] == [
            (f.name, f.dataType.simpleString()) for f in given]


def test_stream_ingest_resumes(spark, tables):
    from vibrascope.streaming.ingest import ingest_stream, recording_table_stream
    src = tempfile.mkdtemp(prefix="vibrascope-arrivals-")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="vibrascope-ckpt-"), "ingest")
    batches = [[("/d/s/IR007_1.mat", mat_bytes([("X_DE_time", _signal(2560))])),
                ("/d/s/bad.mat", b"made up for the test")],
               [("/d/s/Normal_1.mat", mat_bytes([("X_DE_time", _signal(3072))]))]]
    _recordings(spark, batches[0]).coalesce(1).write.parquet(os.path.join(src, "b0"))
    ingest_stream(recording_table_stream(spark, src + "/*"), tables, ckpt)
    assert {r.filename for r in tables.ledger().collect()} == {"IR007_1.mat", "bad.mat"}
    _recordings(spark, batches[1]).coalesce(1).write.parquet(os.path.join(src, "b1"))
    ingest_stream(recording_table_stream(spark, src + "/*"), tables, ckpt)
    ledger = tables.ledger().collect()
    assert sorted(r.filename for r in ledger) == ["IR007_1.mat", "Normal_1.mat", "bad.mat"]
    status = {r.filename: (r.load_status, r.n_windows) for r in ledger}
    assert status == {"IR007_1.mat": ("loaded", 2), "Normal_1.mat": ("loaded", 3),
                      "bad.mat": ("failed", 0)}
    assert tables.windows().count() == 5


def test_stream_ingest_several_batches_in_one_run(spark, tables):
    from vibrascope.streaming.ingest import ingest_stream, recording_table_stream
    src = tempfile.mkdtemp(prefix="vibrascope-arrivals-")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="vibrascope-ckpt-"), "ingest")
    for i, name in enumerate(["IR007_1.mat", "OR007_1.mat", "Normal_2.mat"]):
        rows = [(f"/d/m/{name}", mat_bytes([("X_DE_time", _signal(2048 + 512 * i, i))]))]
        _recordings(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    ingest_stream(recording_table_stream(spark, src + "/*"), tables, ckpt)
    got = {r.filename: r.n_windows for r in tables.ledger().collect()}
    assert got == {"IR007_1.mat": 1, "OR007_1.mat": 2, "Normal_2.mat": 3}
