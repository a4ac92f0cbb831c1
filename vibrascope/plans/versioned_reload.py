"""Reload of all recordings into a new version of the stored tables, with a report of changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.keys import assign_keys, number_windows
from vibrascope.plans.pipeline import EXAMPLE_RUN_TIME, new_windows_of, upsert_ledger
from vibrascope.plans.recordings import SAMPLING_RATE_HZ, STRIDE, WINDOW_SIZE, outcomes_of
from vibrascope.plans.versions import TableVersions, stored_version
from vibrascope.schemas import FEATURES
from vibrascope.session import materialize, shared_dir
from vibrascope.sources.recordings import recording_files, select_channels, with_content
from vibrascope.sources.tables import read_table

# Features that differ by no more than this, absolutely or relatively, count as equal.
TOLERANCE = 1e-9


def _differs(feature: str):
    old, new = F.col(f"old.{feature}"), F.col(f"new.{feature}")
    gap = F.abs(old - new)
    return F.coalesce((gap > TOLERANCE) & (gap > TOLERANCE * F.greatest(F.abs(old), F.abs(new))), old.isNull() != new.isNull())


def reload_version(recordings: DataFrame, versions: TableVersions, run_ts: dt.datetime, window_size: int = WINDOW_SIZE,
                   stride: int = STRIDE, sampling_rate: int = SAMPLING_RATE_HZ) -> DataFrame:
    """Reload every recording into a new version of the tables and use it once it is complete.

    Returns one row per recording name: its new status, its numbers of windows before and
    after, and how many windows were added, removed or changed. A file that fails keeps
    its old windows. ``versions.go_back()`` undoes the reload.
    """
    ledger, windows = versions.read("source_files"), versions.read("signal_windows")
    files = recording_files(recordings)
    keys = materialize(assign_keys(files, ledger, windows))
    channels = select_channels(with_content(files, recordings))
    outcomes = materialize(outcomes_of(channels, window_size, stride).drop("samples").join(keys, "filename"))
    new = materialize(new_windows_of(channels, outcomes, run_ts, window_size, stride, sampling_rate).drop("filename"))
    loaded = outcomes.where("load_status = 'loaded'").select("file_id")
    new = number_windows(new, windows, loaded)
    versions.commit({"source_files": upsert_ledger(ledger, outcomes, run_ts, sampling_rate),
                     "signal_windows": windows.join(loaded, "file_id", "left_anti").unionByName(new.select(*windows.columns))})

    known = outcomes.where("not is_new").select("file_id")
    old = current_windows(windows.join(known, "file_id", "left_semi"), ["label", *FEATURES])
    same = (F.col("old.file_id") == F.col("new.file_id")) & (F.col("old.window_index") == F.col("new.window_index"))
    changed = ~F.col("old.label").eqNullSafe(F.col("new.label"))
    for feature in FEATURES:
        changed |= _differs(feature)
    in_old, in_new = F.col("old.window_id").isNotNull(), F.col("new.window_id").isNotNull()
    counts = old.alias("old").join(new.alias("new"), same, "full").groupBy(
        F.coalesce("old.file_id", "new.file_id").alias("file_id")).agg(
        F.count_if(in_old).alias("before"), F.count_if(in_new).alias("now"), F.count_if(~in_old).alias("added"),
        F.count_if(~in_new).alias("removed"), F.count_if(in_old & in_new & changed).alias("changed"))
    is_loaded = F.col("load_status") == "loaded"

    def number(column, otherwise=0):
        return F.coalesce(F.when(is_loaded, F.col(column)).otherwise(otherwise), F.lit(0)).cast("long")

    return outcomes.join(counts, "file_id", "left").select(
        "filename", "load_status", F.coalesce("before", F.lit(0)).cast("long").alias("windows_before"),
        number("now", F.col("before")).alias("windows_after"), number("added").alias("n_added"),
        number("removed").alias("n_removed"), number("changed").alias("n_changed"))


def versioned_reload_query(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that a reload makes to the stored tables, made on versioned copies in the shared folder."""
    versions = stored_version(spark, shared_dir(spark, "reloaded-tables"), read_table(spark, folder, "source_files"),
                              read_table(spark, folder, "signal_windows"))
    return reload_version(read_table(spark, folder, "recordings"), versions, EXAMPLE_RUN_TIME)
