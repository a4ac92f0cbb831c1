"""Streaming jobs: equal to the batch job, and safe to stop and resume."""

from __future__ import annotations

import os
import shutil
import tempfile
import time
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.matwriter import mat_bytes
from vibrascope.plans import samples as S
from vibrascope.plans.pipeline import incremental_load_query
from vibrascope.plans.streams import (stream_anomaly_flags_query, stream_window_features_query,
                                      streaming_ingest_query)
from vibrascope.plans.tables import Tables
from vibrascope.schemas import FEATURES
from vibrascope.streaming.ingest import (RECORDINGS_SCHEMA, ingest_stream, recording_file_stream,
                                         recording_table_stream)
from vibrascope.streaming.sample_stream import (SAMPLES_SCHEMA, run_to_table, samples_stream,
                                                stream_window_features)


def test_stream_resumes_without_loss_or_repeats(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/signal_samples.parquet")
    # Packets arrive in three parts; the stream stops after the first two.
    part = F.pmod(F.xxhash64("filename", F.floor(F.col("sample_idx") / 512)), F.lit(3))
    scratch = tempfile.mkdtemp(prefix="vibrascope-stream-")
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for i in range(3):
        rows.where(part == i).coalesce(1).write.parquet(f"{scratch}/part{i}")
    os.makedirs(src)
    for i in range(2):
        name = [f for f in os.listdir(f"{scratch}/part{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/part{i}/{name}", f"{src}/part{i}.parquet")
    run_to_table(stream_window_features(samples_stream(spark, src)), out, ckpt)
    first = spark.read.parquet(out).count()
    name = [f for f in os.listdir(f"{scratch}/part2") if f.endswith(".parquet")][0]
    shutil.copy(f"{scratch}/part2/{name}", f"{src}/part2.parquet")
    run_to_table(stream_window_features(samples_stream(spark, src)), out, ckpt)
    got = spark.read.parquet(out)
    expected = S.sample_window_features(rows)
    assert got.count() == expected.count() >= first
    assert got.select("filename", "window_index").distinct().count() == got.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_folder_tables_and_old_files_are_read(spark, tmp_path):
    """A table stored as several files, one of them a month old."""
    rows = [(f"Normal_{i}.mat", i, 0.5, None) for i in range(8)]
    path = str(tmp_path / "signal_samples.parquet")
    spark.createDataFrame(rows, SAMPLES_SCHEMA).repartition(4).write.parquet(path)
    old = sorted(p for p in os.listdir(path) if p.startswith("part-"))[0]
    os.utime(os.path.join(path, old), (1.7e9, 1.7e9))
    run_to_table(samples_stream(spark, path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


def test_recording_folder_stream_takes_old_files(spark, tmp_path):
    (tmp_path / "raw" / "deep").mkdir(parents=True)
    for name, age in (("new.mat", 0), ("deep/old.mat", 40 * 86_400)):
        file = tmp_path / "raw" / name
        file.write_bytes(b"made up for the test")
        os.utime(file, (time.time() - age,) * 2)
    stream = recording_file_stream(spark, str(tmp_path / "raw")).select("path", "length")
    run_to_table(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize("query", [stream_window_features_query, stream_anomaly_flags_query])
def test_window_streams_read_a_table_stored_as_one_file(spark, sf0001, query):
    expected = S.sample_window_features(spark.read.parquet(f"{sf0001}/signal_samples.parquet"))
    if query is stream_anomaly_flags_query:
        expected = expected.dropna(subset=FEATURES)
    got = query(spark, sf0001)
    keys = ["filename", "window_index"]
    assert sorted(got.select(keys).collect()) == sorted(expected.select(keys).collect())


def test_ingest_stream_gives_what_a_load_gives(spark, sf0001):
    columns = ["filename", "machine_condition", "n_windows", "load_status", "load_error"]
    got, expected = (query(spark, sf0001).select(columns) for query in (streaming_ingest_query, incremental_load_query))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got.collect()) == order(expected.collect())


def test_smallest_path_of_a_name_counts_in_any_order(spark, tmp_path):
    """Three batches hold one name: the middle path first, then the smallest, then the largest."""
    tables = Tables(spark, f"stream_{uuid.uuid4().hex[:8]}", str(tmp_path / "tables"))
    source = tmp_path / "recordings.parquet"
    source.mkdir()
    for batch, (folder, n) in enumerate([("b", 2048), ("a", 2560), ("c", 4096)]):
        content = bytearray(mat_bytes([("X1_DE_time", np.arange(n) / n)]))
        row = (f"/raw/{folder}/Normal_1.mat", None, len(content), content)
        spark.createDataFrame([row], RECORDINGS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{batch}"))
        shutil.copy(next((tmp_path / f"part{batch}").glob("*.parquet")), source / f"{batch}.parquet")
        os.utime(source / f"{batch}.parquet", (1.7e9 + batch,) * 2)
    ingest_stream(recording_table_stream(spark, str(source), files_per_batch=1), tables, str(tmp_path / "checkpoint"))
    assert [r.n_windows for r in tables.ledger().collect()] == [2]
    assert tables.windows().count() == 2
