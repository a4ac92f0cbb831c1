"""The load job: recordings -> ledger and feature table, incremental or full.

Steps of one run with run time T:

1. Create the tables if absent and audit them as they stand.
2. List recording files (one path per base name). In incremental mode
   names with a ledger row marked 'loaded' are dropped before any content
   is read.
3. Give every processed name its file id (smallest existing, or new).
4. Decode the files and pick their channels in the reading tasks; the
   decoded signals are persisted, because outcomes and windows both use them.
5. Reserve new ids as 'pending' ledger rows.
6. Replace the windows of every file that loads (windows before ledger).
7. Write the final ledger rows; report run totals.

A run stopped anywhere is completed by the next one: pending rows keep
their ids, and windows are replaced, not appended, so nothing is duplicated.
Window ids depend only on the files loaded and the windows that stay.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.functions.labels import label_etl
from vibrascope.operators.keys import assign_keys
from vibrascope.operators.segments import check_window
from vibrascope.plans.audit import integrity_audit
from vibrascope.plans.recordings import (SAMPLING_RATE_HZ, STRIDE, WINDOW_SIZE,
                                         features_of_signals, load_outcome, outcomes_of)
from vibrascope.plans.tables import Tables
from vibrascope.plans.windows import run_totals
from vibrascope.schemas import FEATURES, LEDGER
from vibrascope.session import shared_dir
from vibrascope.sources.recordings import (open_recordings, pending_content, read_recording_folder,
                                           recording_files, select_channels, with_content)
from vibrascope.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed run time of the registered example runs, so their results repeat.
EXAMPLE_RUN_TIME = dt.datetime(2027, 1, 1)


@dataclass
class LoadResult:
    processed: DataFrame      # final ledger row of every processed name
    audit: list               # integrity audit of the tables before the run
    totals: dict              # run totals after the run
    written_windows: DataFrame


def pending_names(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recording files no ledger row marks 'loaded', with the status of the
    name's smallest-id ledger row ('new' without one)."""
    loaded = ledger.where(F.col("load_status") == "loaded").select("filename").distinct()
    first = (ledger.groupBy("filename")
             .agg(F.min_by("load_status", "file_id").alias("ledger_status")))
    return (files.join(loaded, "filename", "left_anti")
            .join(first, "filename", "left")
            .select("filename", "path", F.coalesce("ledger_status", F.lit("new"))
                    .alias("ledger_status")))


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame, run_ts: dt.datetime,
                  sampling_rate: int) -> DataFrame:
    """Ledger after applying one outcome per name.

    The name's smallest-id row takes the outcome and keeps its id and
    ``created_at``; ``loaded_at`` becomes the run time on success and stays
    otherwise. Names without a row get one with the outcome's ``file_id``.
    Every other row is unchanged.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    o = outcomes.select("filename", F.col("file_id").alias("_new_id"),
                        F.col("machine_condition").alias("_cond"),
                        F.col("n_windows").alias("_nw"), F.col("load_status").alias("_st"),
                        F.col("load_error").alias("_err"))
    first_id = ledger.groupBy("filename").agg(F.min("file_id").alias("_first"))
    marked = ledger.join(first_id, "filename", "left").join(o, "filename", "left")
    hit = (F.col("file_id") == F.col("_first")) & F.col("_st").isNotNull()

    def pick(new, old):
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    updated = marked.select(
        "file_id", "filename", pick(F.col("_cond"), "machine_condition"),
        pick(F.lit(sampling_rate), "sampling_rate_hz"), pick(F.col("_nw"), "n_windows"),
        pick(F.lit(0), "n_skipped"), pick(F.col("_st"), "load_status"),
        pick(F.col("_err"), "load_error"), "created_at",
        F.when(hit & (F.col("_st") == "loaded"), ts).otherwise(F.col("loaded_at"))
        .alias("loaded_at"))
    fresh = o.join(ledger.select("filename").distinct(), "filename", "left_anti").select(
        F.col("_new_id").alias("file_id"), "filename", F.col("_cond").alias("machine_condition"),
        F.lit(sampling_rate).alias("sampling_rate_hz"), F.col("_nw").alias("n_windows"),
        F.lit(0).alias("n_skipped"), F.col("_st").alias("load_status"),
        F.col("_err").alias("load_error"), ts.alias("created_at"),
        F.when(F.col("_st") == "loaded", ts).alias("loaded_at"))
    cols = [F.col(f.name).cast(f.dataType) for f in LEDGER.fields]
    return updated.select(*cols).unionByName(fresh.select(*cols))


def new_windows_of(channels: DataFrame, keys: DataFrame, run_ts: dt.datetime,
                   window_size: int, stride: int, sampling_rate: float) -> DataFrame:
    """Feature rows to store for the loaded files of ``channels``, still without window ids."""
    loaded = outcomes_of(channels, window_size, stride).where(F.col("load_status") == "loaded")
    feats = features_of_signals(loaded.select("filename", "samples"), window_size, stride,
                                sampling_rate)
    return (feats.join(keys.select("filename", "file_id"), "filename")
            .select("file_id", "window_index", *FEATURES,
                    label_etl(F.col("filename")).alias("label"),
                    F.lit(run_ts).cast("timestamp_ntz").alias("created_at"), "filename"))


def run_load(recordings: DataFrame, tables: Tables, window_size: int = WINDOW_SIZE,
             stride: int = STRIDE, sampling_rate: int = SAMPLING_RATE_HZ,
             run_ts: dt.datetime | None = None, full_reload: bool = False,
             open_files: Callable[[DataFrame], DataFrame] | None = None, audit: bool = True) -> LoadResult:
    """Load recordings into the ledger and feature table.

    ``recordings`` is a table with content, or a listing without it; then
    ``open_files`` gives the content of the files to process, and only of those.
    ``audit=False`` leaves out the audit, for a caller that has just made it.
    """
    check_window(window_size, stride)
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    tables.create()
    ledger0 = tables.stage(tables.ledger(), "ledger-before")
    windows0 = tables.windows()
    found = [r.asDict() for r in integrity_audit(windows0, ledger0).collect()] if audit else []

    files = recording_files(recordings)
    todo = files if full_reload else files.join(
        pending_names(files, ledger0).select("filename"), "filename", "left_semi")
    todo = tables.stage(todo, "files")
    keys = assign_keys(todo, ledger0, windows0)
    content = open_files(todo) if open_files else pending_content(todo, recordings)
    # Decoded signals feed both the outcomes and the windows. They are kept
    # on the executors (memory, then local disk) rather than written to the
    # shared folder: a lost executor only re-decodes its own files.
    channels = select_channels(content).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = tables.stage(
        outcomes_of(channels, window_size, stride).drop("samples")
        .join(keys, "filename"), "outcomes")

    # New names get 'pending' rows first, so a stopped run keeps their ids.
    reserve = outcomes.where(F.col("is_new")).select(
        "filename", "file_id", "machine_condition", F.lit(0).alias("n_windows"),
        F.lit("pending").alias("load_status"), F.lit(None).cast("string").alias("load_error"))
    tables.write_ledger(upsert_ledger(ledger0, reserve, run_ts, sampling_rate))

    new_windows = tables.stage(
        new_windows_of(channels, outcomes, run_ts, window_size, stride, sampling_rate),
        "windows-new")
    loaded_ids = outcomes.where(F.col("load_status") == "loaded").select("file_id")
    tables.replace_windows(new_windows.drop("filename"), loaded_ids)

    # write_ledger stages the merged rows before it overwrites the table.
    tables.write_ledger(upsert_ledger(tables.ledger(), outcomes, run_ts, sampling_rate))

    ledger1 = tables.ledger()
    totals = run_totals(tables.windows(), ledger1).first().asDict()
    log.info("load run at %s: %s", run_ts, totals)
    first_rows = ledger1.groupBy("filename").agg(F.min("file_id").alias("file_id"))
    processed = tables.stage(ledger1.join(first_rows, ["filename", "file_id"])
                             .join(outcomes.select("filename"), "filename", "left_semi")
                             .select(*[f.name for f in LEDGER.fields]), "processed")
    channels.unpersist()
    tables.remove_staging(keep=("processed", "windows-new"))
    return LoadResult(processed, found, totals, new_windows)


def load_folder(spark: SparkSession, folder: str, tables: Tables,
                window_size: int = WINDOW_SIZE, stride: int = STRIDE,
                sampling_rate: int = SAMPLING_RATE_HZ, run_ts: dt.datetime | None = None,
                full_reload: bool = False) -> LoadResult:
    """The load job's entry point: load the recordings under ``folder``. Files
    that the ledger marks as loaded are listed but not opened."""
    return run_load(read_recording_folder(spark, folder, with_content=False), tables, window_size,
                    stride, sampling_rate, run_ts, full_reload,
                    open_files=lambda files: open_recordings(spark, folder, files))


def example_tables(spark: SparkSession, folder: str) -> Tables:
    """Fresh tables in the shared folder, filled from the stored tables of
    ``folder``, for a run that must not change the originals."""
    root = shared_dir(spark, "vibrascope-load")
    tables = Tables(spark, f"vibrascope_{uuid.uuid4().hex[:10]}", root)
    tables.create()
    tables.import_snapshot(read_table(spark, folder, "source_files"),
                           read_table(spark, folder, "signal_windows"))
    return tables


def _example_run(spark: SparkSession, folder: str, full_reload: bool) -> LoadResult:
    tables = example_tables(spark, folder)
    return run_load(read_table(spark, folder, "recordings"), tables,
                    run_ts=EXAMPLE_RUN_TIME, full_reload=full_reload)


def incremental_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return _example_run(spark, folder, full_reload=False).processed


def full_reload_query(spark: SparkSession, folder: str) -> DataFrame:
    return _example_run(spark, folder, full_reload=True).processed


def incremental_pending_query(spark: SparkSession, folder: str) -> DataFrame:
    files = recording_files(read_table(spark, folder, "recordings"))
    return pending_names(files, read_table(spark, folder, "source_files"))


def assign_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    files = recording_files(read_table(spark, folder, "recordings"))
    return assign_keys(files, read_table(spark, folder, "source_files"),
                       read_table(spark, folder, "signal_windows"))


def typed_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the two tables. They are created in a fresh shared folder
    and filled from the stored tables of ``folder``; creating them again
    then leaves the existing tables and their rows untouched."""
    tables = example_tables(spark, folder)
    before = (tables.ledger().count(), tables.windows().count())
    tables.create()
    if (tables.ledger().count(), tables.windows().count()) != before:
        raise RuntimeError("creating existing tables changed their rows")
    return tables.describe()


def ledger_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger after upserting every recording's outcome."""
    tables = example_tables(spark, folder)
    recordings = read_table(spark, folder, "recordings")
    ledger = tables.stage(tables.ledger(), "ledger-before")
    keys = assign_keys(recording_files(recordings), ledger, tables.windows())
    outcomes = load_outcome(recordings).join(keys, "filename")
    merged = tables.stage(upsert_ledger(ledger, outcomes, EXAMPLE_RUN_TIME, SAMPLING_RATE_HZ),
                          "ledger-merged")
    tables.write_ledger(merged)
    return tables.ledger()


def windows_replace_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written when every loadable recording replaces its windows."""
    tables = example_tables(spark, folder)
    recordings = read_table(spark, folder, "recordings")
    files = recording_files(recordings)
    keys = tables.stage(assign_keys(files, tables.ledger(), tables.windows()), "keys")
    channels = select_channels(with_content(files, recordings))
    new = tables.stage(new_windows_of(channels, keys, EXAMPLE_RUN_TIME, WINDOW_SIZE, STRIDE,
                                      SAMPLING_RATE_HZ), "windows-new")
    tables.replace_windows(new.drop("filename"), new.select("file_id"))
    return new.select("filename", "file_id", "window_index", "label", *FEATURES)


INCREMENTAL_PENDING_SQL = """
WITH s AS (SELECT min(path) AS path, filename
           FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS filename FROM recordings
                 WHERE ends_with(path, '.mat') AND NOT regexp_matches(path, '(^|/)[._]'))
           GROUP BY filename),
firsts AS (SELECT filename, arg_min(load_status, file_id) AS st FROM source_files GROUP BY filename)
SELECT s.filename, s.path, coalesce(f.st, 'new') AS ledger_status
FROM s LEFT JOIN firsts f USING (filename)
WHERE s.filename NOT IN (SELECT filename FROM source_files WHERE load_status = 'loaded')
"""
