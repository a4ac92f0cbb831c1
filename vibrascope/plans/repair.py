"""Repair of the ledger and the feature table.

Parquet tables enforce no rules, so rows that break them collect over time. The repair
gives every row a verdict, keeps the good rows with all their values and sets the others
aside. Kept and rejected rows become one new version of the tables: a stop midway leaves
the old version in use, and no row of either table is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.plans.versions import TableVersions, newest_ids, stored_version
from vibrascope.schemas import CONDITIONS, LOAD_STATUSES
from vibrascope.session import materialize, shared_dir
from vibrascope.sources.tables import read_table


def _one_of(column: str, values: tuple[str, ...]):
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def ledger_verdicts(ledger: DataFrame) -> DataFrame:
    """Ledger rows with their verdict: 'bad_value', 'repeated_name' or 'kept'."""
    valid = _one_of("machine_condition", CONDITIONS) & _one_of("load_status", LOAD_STATUSES)
    first = ledger.where(valid).groupBy("filename").agg(F.min("file_id").alias("_first"))
    return ledger.join(first, "filename", "left").select(
        *ledger.columns, F.when(~valid, "bad_value").when(F.col("file_id") > F.col("_first"), "repeated_name")
        .otherwise("kept").alias("verdict"))


def window_verdicts(windows: DataFrame, kept_files: DataFrame) -> DataFrame:
    """Windows, copies once, with their verdict: 'superseded', 'orphan', 'bad_value' or 'kept'."""
    once = windows.groupBy("window_id").agg(F.min(F.struct(*windows.columns)).alias("w")).select("w.*")
    files = kept_files.select("file_id", F.lit(True).alias("_file"))
    return (once.join(newest_ids(windows), ["file_id", "window_index"], "left").join(files, "file_id", "left")
            .select(*windows.columns, F.when(F.col("window_id") < F.col("newest"), "superseded")
                    .when(F.col("_file").isNull(), "orphan").when(~_one_of("label", CONDITIONS), "bad_value")
                    .otherwise("kept").alias("verdict")))


def repair_tables(versions: TableVersions) -> DataFrame:
    """Replace the tables in use by their kept rows and return every row's verdict.

    The new version also holds ``rejected_files`` and ``rejected_windows``: the
    rows set aside by this repair, with their verdict.
    """
    ledger = materialize(ledger_verdicts(versions.read("source_files")))
    kept = ledger.where("verdict = 'kept'").drop("verdict")
    windows = materialize(window_verdicts(versions.read("signal_windows"), kept))
    versions.commit({
        "source_files": kept, "signal_windows": windows.where("verdict = 'kept'").drop("verdict"),
        "rejected_files": ledger.where("verdict <> 'kept'"), "rejected_windows": windows.where("verdict <> 'kept'")})
    return ledger.select(F.lit("source_files").alias("table_name"), F.col("file_id").alias("row_id"), "verdict").unionByName(
        windows.select(F.lit("signal_windows").alias("table_name"), F.col("window_id").alias("row_id"), "verdict"))


def feature_table_repair_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of a repair of the stored tables, made on versioned copies in the shared folder."""
    return repair_tables(stored_version(spark, shared_dir(spark, "repaired-tables"), read_table(spark, folder, "source_files"),
                                        read_table(spark, folder, "signal_windows")))


FEATURE_TABLE_REPAIR_SQL = """
WITH f AS (SELECT *, coalesce(machine_condition IN ('normal', 'fault') AND load_status IN ('pending', 'loaded', 'failed'), false) AS valid
           FROM source_files),
ledger AS (SELECT file_id, CASE WHEN NOT valid THEN 'bad_value'
             WHEN EXISTS (SELECT 1 FROM f g WHERE g.valid AND g.filename = f.filename AND g.file_id < f.file_id) THEN 'repeated_name'
             ELSE 'kept' END AS verdict FROM f),
w AS (SELECT DISTINCT window_id, file_id, window_index, label FROM signal_windows)
SELECT 'source_files' AS table_name, file_id AS row_id, verdict FROM ledger
UNION ALL
SELECT 'signal_windows', window_id,
       CASE WHEN window_id < max(window_id) OVER (PARTITION BY file_id, window_index) THEN 'superseded'
            WHEN file_id NOT IN (SELECT file_id FROM ledger WHERE verdict = 'kept') THEN 'orphan'
            WHEN label IS NULL OR label NOT IN ('normal', 'fault') THEN 'bad_value' ELSE 'kept' END
FROM w
"""
