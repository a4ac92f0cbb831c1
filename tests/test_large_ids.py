"""Loads into stored tables whose file ids are far above 32 bits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.matwriter import mat_bytes
from vibrascope.plans.pipeline import full_reload_query, incremental_load_query, windows_replace_query
from vibrascope.plans.streams import streaming_ingest_query
from vibrascope.plans.tables import Tables
from vibrascope.plans.versioned_reload import versioned_reload_query
from vibrascope.schemas import FEATURES, LEDGER, WINDOWS

LARGE = 2 ** 41
SEEN = dt.datetime(2026, 6, 1)


@pytest.fixture()
def folder(spark, tmp_path):
    """A pending recording with a large id and two old windows, a new recording, and a file since removed."""
    def recording(name, n):
        raw = mat_bytes([("X_DE_time", np.random.default_rng(n).normal(size=n))])
        return f"/d/{name}", SEEN, len(raw), bytearray(raw)

    tables = {
        "recordings": ([recording("IR007_1.mat", 3072), recording("Normal_1.mat", 2048)],
                       "path string, modification_time timestamp_ntz, length long, content binary"),
        "source_files": ([(LARGE, "IR007_1.mat", "fault", 12000, 0, 0, "pending", None, SEEN, None),
                          (5, "removed.mat", "normal", 12000, 1, 0, "loaded", None, SEEN, SEEN)], LEDGER),
        "signal_windows": ([(i, file_id, index, *[0.5] * len(FEATURES), "fault", SEEN)
                            for i, file_id, index in [(1, LARGE, 0), (2, LARGE, 1), (2 ** 44, 5, 0)]], WINDOWS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


LEDGER_ROWS = [("IR007_1.mat", LARGE, "loaded", 3), ("Normal_1.mat", LARGE + 1, "loaded", 1)]
LEDGER_COLUMNS = ["filename", "file_id", "load_status", "n_windows"]


@pytest.mark.parametrize("query, columns, expected", [
    (full_reload_query, LEDGER_COLUMNS, LEDGER_ROWS),
    (incremental_load_query, LEDGER_COLUMNS, LEDGER_ROWS),
    (streaming_ingest_query, LEDGER_COLUMNS, LEDGER_ROWS),
    (versioned_reload_query, ["filename", "windows_before", "windows_after", "n_added", "n_changed"],
     [("IR007_1.mat", 2, 3, 1, 2), ("Normal_1.mat", 0, 1, 1, 0)]),
    (windows_replace_query, ["filename", "file_id", "window_index"],
     [("IR007_1.mat", LARGE, 0), ("IR007_1.mat", LARGE, 1), ("IR007_1.mat", LARGE, 2), ("Normal_1.mat", LARGE + 1, 0)]),
])
def test_loads(spark, folder, query, columns, expected):
    assert sorted(tuple(r) for r in query(spark, folder).select(columns).collect()) == expected


def test_replaced_windows_get_unused_and_lasting_ids(spark, folder, tmp_path):
    stored = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("source_files", "signal_windows")]
    tables = Tables(spark, f"large_{tmp_path.name[-6:].replace('-', '_')}", f"{tmp_path}/tables")
    tables.create()
    tables.import_snapshot(*stored)
    files = spark.createDataFrame([(LARGE,), (LARGE + 1,)], "file_id long")
    new = stored[1].where(F.col("file_id") == LARGE).drop("window_id")
    new = new.unionByName(new.withColumn("file_id", F.lit(LARGE + 1)))
    found = []
    for _ in range(2):
        tables.replace_windows(new, files)
        found.append(sorted((r.window_id, r.file_id, r.window_index) for r in tables.windows().collect()))
    assert found[0] == found[1]
    assert found[0][0] == (2 ** 44, 5, 0)
    assert len({r[0] for r in found[0]}) == len({r[1:] for r in found[0]}) == 5
