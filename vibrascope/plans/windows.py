"""Queries over the stored feature table and the load ledger.

These are the five condition-monitoring queries of the project (condition
summary, fault share per file, high-energy normal windows, energy change
between windows, load status summary) and the queries that feed them. All
read the *current* windows: copies of a row count once, and of several
versions of a window only the newest (largest ``window_id``) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.functions.labels import label_etl
from vibrascope.operators.current import current_windows
from vibrascope.operators.lag import previous_value
from vibrascope.operators.quantiles import exact_quantile_value
from vibrascope.schemas import FEATURES
from vibrascope.session import materialize
from vibrascope.sources.jdbc import append_rows, embedded_url, read_rows
from vibrascope.sources.tables import read_table


def _tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "signal_windows"),
            read_table(spark, folder, "source_files"))


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


# --------------------------------------------------------------- summaries

def condition_summary(windows: DataFrame) -> DataFrame:
    """Per stored label: window count and rounded mean kurtosis, crest factor
    and spectral energy (NULL values ignored)."""
    cw = current_windows(windows, ["label", "kurtosis", "crest_factor", "spectral_energy"])
    return (cw.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.round(F.avg("kurtosis"), 3).alias("avg_kurtosis"),
        F.round(F.avg("crest_factor"), 3).alias("avg_crest_factor"),
        F.round(F.avg("spectral_energy"), 1).alias("avg_spectral_energy"))
        .orderBy("label"))


def condition_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return condition_summary(read_table(spark, folder, "signal_windows"))


def class_distribution(windows: DataFrame) -> DataFrame:
    """Windows per stored label, most frequent first."""
    return (current_windows(windows, ["label"]).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_windows"))
            .orderBy(F.desc("n_windows"), "label"))


def class_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return class_distribution(read_table(spark, folder, "signal_windows"))


def supervision_split(windows: DataFrame) -> DataFrame:
    """Sizes of the unlabelled ('unknown') and labelled parts; both rows
    are always present."""
    cw = current_windows(windows, ["label"])
    unknown = (F.col("label") == "unknown").cast("long")
    sums = cw.agg(F.coalesce(F.sum(unknown), F.lit(0)).alias("u"),
                  F.count(F.lit(1)).alias("n"))
    return sums.select(F.explode(F.array(
        F.struct(F.lit("supervised").alias("part"), (F.col("n") - F.col("u")).alias("n_rows")),
        F.struct(F.lit("unsupervised").alias("part"), F.col("u").alias("n_rows")),
    )).alias("r")).select("r.part", F.col("r.n_rows").cast("long").alias("n_rows"))


def supervision_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return supervision_split(read_table(spark, folder, "signal_windows"))


def load_status_summary(ledger: DataFrame) -> DataFrame:
    """Per load status: ledger rows and totals of their two counters."""
    return (ledger.groupBy("load_status").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.col("n_windows").cast("long")).alias("total_windows"),
        F.sum(F.col("n_skipped").cast("long")).alias("total_skipped"))
        .orderBy("load_status"))


def load_status_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return load_status_summary(read_table(spark, folder, "source_files"))


def run_totals(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """All current windows and all loaded files, as one row.

    Both counts come from one aggregation over the union of the two inputs,
    so no join is needed.
    """
    w = current_windows(windows, []).select(F.lit(1).alias("w"), F.lit(0).alias("f"))
    f = ledger.select(F.lit(0).alias("w"),
                      (F.col("load_status") == "loaded").cast("int").alias("f"))
    both = w.unionByName(f)
    return both.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("total_windows"),
                    F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("loaded_files"))


def run_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return run_totals(*_tables(spark, folder))


# ----------------------------------------------------------- joins to files

def windows_with_files(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current windows with their ledger file name and condition; windows
    without a ledger row drop out."""
    files = ledger.select("file_id", "filename", "machine_condition")
    return (current_windows(windows, ["label", "spectral_energy"])
            .select("window_id", "file_id", "window_index", "label", "spectral_energy")
            .join(files, "file_id")
            .select("window_id", "file_id", "window_index", "filename",
                    "machine_condition", "label", "spectral_energy"))


def windows_with_files_query(spark: SparkSession, folder: str) -> DataFrame:
    return windows_with_files(*_tables(spark, folder))


def fault_share_by_file(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file name and condition: fault windows, all windows and the fault
    percentage, for groups with at least one fault window."""
    joined = windows_with_files(windows, ledger)
    per_file = joined.groupBy("filename", "machine_condition").agg(
        F.count_if(F.col("label") == "fault").alias("fault_windows"),
        F.count(F.lit(1)).alias("total_windows"))
    return (per_file.where(F.col("fault_windows") > 0)
            .withColumn("fault_pct", F.round(
                F.lit(100.0) * F.col("fault_windows") / F.col("total_windows"), 1))
            .orderBy(F.desc("fault_pct"), "filename", "machine_condition"))


def fault_share_by_file_query(spark: SparkSession, folder: str) -> DataFrame:
    return fault_share_by_file(*_tables(spark, folder))


# ------------------------------------------------------------ energy queries

def normal_energies(windows: DataFrame) -> DataFrame:
    """Current windows labelled exactly 'normal'."""
    return current_windows(windows, ["label", "spectral_energy"]).where(
        F.col("label") == "normal")


def normal_energy_p95_value(windows: DataFrame) -> float | None:
    """Exact, linearly interpolated 95th percentile of normal energies."""
    energies = materialize(normal_energies(windows).select("spectral_energy"))
    return exact_quantile_value(energies, "spectral_energy", 0.95)


def normal_energy_p95(spark: SparkSession, windows: DataFrame) -> DataFrame:
    return _one_row(spark, "p95_energy double", (normal_energy_p95_value(windows),))


def normal_energy_p95_query(spark: SparkSession, folder: str) -> DataFrame:
    return normal_energy_p95(spark, read_table(spark, folder, "signal_windows"))


def approx_normal_energy_p95(windows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile of normal energies, from a mergeable
    quantile sketch (rank error at most n / accuracy)."""
    return normal_energies(windows).agg(
        F.percentile_approx("spectral_energy", F.lit(0.95), F.lit(accuracy))
        .cast("double").alias("p95_energy"))


def approx_normal_energy_p95_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_normal_energy_p95(read_table(spark, folder, "signal_windows"))


def above_threshold(windows: DataFrame) -> DataFrame:
    """Normal windows with energy strictly above the normal 95th percentile.

    The normal current windows are materialised once; the percentile and the
    filter both read that copy instead of de-duplicating the table twice.
    """
    normal = materialize(normal_energies(windows).select(
        "window_id", "file_id", "window_index", "spectral_energy"))
    p95 = exact_quantile_value(normal, "spectral_energy", 0.95)
    if p95 is None:
        return normal.where(F.lit(False))
    return normal.where(F.col("spectral_energy") > F.lit(p95))


def above_threshold_query(spark: SparkSession, folder: str) -> DataFrame:
    return above_threshold(read_table(spark, folder, "signal_windows"))


def high_energy_normal_windows(windows: DataFrame, ledger: DataFrame,
                               limit: int = 20) -> DataFrame:
    """The ``limit`` highest-energy normal windows above the normal 95th
    percentile that have a ledger row; ties go to the smaller window id."""
    return (above_threshold(windows).join(ledger.select("file_id", "filename"), "file_id")
            .orderBy(F.desc("spectral_energy"), "window_id").limit(limit)
            .select("window_id", "filename", "window_index", "spectral_energy"))


def high_energy_normal_windows_query(spark: SparkSession, folder: str) -> DataFrame:
    return high_energy_normal_windows(*_tables(spark, folder))


def energy_delta(windows: DataFrame) -> DataFrame:
    """Each window's energy minus that of the previous window of its file."""
    cw = current_windows(windows, ["spectral_energy"]).select(
        "file_id", "window_index", "spectral_energy")
    with_prev = previous_value(cw, "file_id", "window_index", "spectral_energy", "_prev")
    return (with_prev.select(
        "file_id", "window_index", "spectral_energy",
        (F.col("spectral_energy") - F.col("_prev")).alias("energy_delta"))
        .orderBy("file_id", "window_index"))


def energy_delta_query(spark: SparkSession, folder: str) -> DataFrame:
    return energy_delta(read_table(spark, folder, "signal_windows"))


# ----------------------------------------------------- feature-table views

def normal_only(windows: DataFrame) -> DataFrame:
    """Current windows labelled exactly 'normal' (case and spaces matter)."""
    return normal_energies(windows).select("window_id", "file_id", "window_index", "label")


def normal_only_query(spark: SparkSession, folder: str) -> DataFrame:
    return normal_only(read_table(spark, folder, "signal_windows"))


def feature_matrix(windows: DataFrame) -> DataFrame:
    """Each current window's eight features as one unscaled vector."""
    return current_windows(windows, ["label"] + FEATURES).select(
        "window_id", "label", F.array(*[F.col(f) for f in FEATURES]).alias("features"))


def feature_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    return feature_matrix(read_table(spark, folder, "signal_windows"))


# ----------------------------------------------------------- ledger checks

def ledger_count_mismatch(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose window counter differs from their stored windows."""
    stored = (current_windows(windows, []).groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("stored_windows")))
    return (ledger.join(stored, "file_id", "left")
            .withColumn("stored_windows", F.coalesce("stored_windows", F.lit(0)).cast("long"))
            .where(~F.col("n_windows").eqNullSafe(F.col("stored_windows")))
            .select("file_id", "filename", "load_status", "n_windows", "stored_windows"))


def ledger_count_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_count_mismatch(*_tables(spark, folder))


def ledger_label_drift(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose stored condition differs from the current name rule."""
    return (ledger.select("file_id", "filename",
                          F.col("machine_condition").alias("stored_condition"),
                          label_etl(F.col("filename")).alias("rule_condition"),
                          "load_status")
            .where(~F.col("stored_condition").eqNullSafe(F.col("rule_condition"))))


def ledger_label_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_label_drift(read_table(spark, folder, "source_files"))


# SQL statements of the same results, over views named like the tables.
CURRENT_WINDOWS_SQL = """
current_windows AS (
  SELECT * FROM signal_windows
  QUALIFY row_number() OVER (PARTITION BY file_id, window_index ORDER BY window_id DESC) = 1)
"""

CONDITION_SUMMARY_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT label, count(*) AS n_windows,
       round(avg(kurtosis), 3) AS avg_kurtosis,
       round(avg(crest_factor), 3) AS avg_crest_factor,
       round(avg(spectral_energy), 1) AS avg_spectral_energy
FROM current_windows GROUP BY label ORDER BY label
"""

CLASS_DISTRIBUTION_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT label, count(*) AS n_windows FROM current_windows
GROUP BY label ORDER BY n_windows DESC, label
"""

SUPERVISION_SPLIT_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT 'supervised' AS part, count(*) FILTER (WHERE label IS DISTINCT FROM 'unknown') AS n_rows FROM current_windows
UNION ALL
SELECT 'unsupervised', count(*) FILTER (WHERE label = 'unknown') FROM current_windows
"""

LOAD_STATUS_SUMMARY_SQL = """
SELECT load_status, count(*) AS n_files, CAST(sum(n_windows) AS BIGINT) AS total_windows,
       CAST(sum(n_skipped) AS BIGINT) AS total_skipped
FROM source_files GROUP BY load_status ORDER BY load_status
"""

RUN_TOTALS_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT (SELECT count(*) FROM current_windows) AS total_windows,
       (SELECT count(*) FROM source_files WHERE load_status = 'loaded') AS loaded_files
"""

WINDOWS_WITH_FILES_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT w.window_id, w.file_id, w.window_index, f.filename, f.machine_condition, w.label, w.spectral_energy
FROM current_windows w JOIN source_files f USING (file_id)
"""

FAULT_SHARE_BY_FILE_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT f.filename, f.machine_condition,
       count(*) FILTER (WHERE w.label = 'fault') AS fault_windows,
       count(*) AS total_windows,
       round(100.0 * count(*) FILTER (WHERE w.label = 'fault') / count(*), 1) AS fault_pct
FROM current_windows w JOIN source_files f USING (file_id)
GROUP BY f.filename, f.machine_condition
HAVING count(*) FILTER (WHERE w.label = 'fault') > 0
ORDER BY fault_pct DESC, f.filename, f.machine_condition
"""

NORMAL_ENERGY_P95_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT quantile_cont(spectral_energy, 0.95) AS p95_energy
FROM current_windows WHERE label = 'normal'
"""

ABOVE_THRESHOLD_SQL = "WITH" + CURRENT_WINDOWS_SQL + """,
p AS (SELECT quantile_cont(spectral_energy, 0.95) AS p95 FROM current_windows WHERE label = 'normal')
SELECT window_id, file_id, window_index, spectral_energy
FROM current_windows, p WHERE label = 'normal' AND spectral_energy > p.p95
"""

HIGH_ENERGY_NORMAL_WINDOWS_SQL = "WITH" + CURRENT_WINDOWS_SQL + """,
p AS (SELECT quantile_cont(spectral_energy, 0.95) AS p95 FROM current_windows WHERE label = 'normal')
SELECT w.window_id, f.filename, w.window_index, w.spectral_energy
FROM current_windows w JOIN source_files f USING (file_id), p
WHERE w.label = 'normal' AND w.spectral_energy > p.p95
ORDER BY w.spectral_energy DESC, w.window_id LIMIT 20
"""

ENERGY_DELTA_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT file_id, window_index, spectral_energy,
       spectral_energy - lag(spectral_energy) OVER (PARTITION BY file_id ORDER BY window_index) AS energy_delta
FROM current_windows ORDER BY file_id, window_index
"""

NORMAL_ONLY_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT window_id, file_id, window_index, label FROM current_windows WHERE label = 'normal'
"""

FEATURE_MATRIX_SQL = "WITH" + CURRENT_WINDOWS_SQL + """
SELECT window_id, label,
       [mean, std, rms, peak, crest_factor, kurtosis, peak_freq, spectral_energy] AS features
FROM current_windows
"""

LEDGER_COUNT_MISMATCH_SQL = "WITH" + CURRENT_WINDOWS_SQL + """,
stored AS (SELECT file_id, count(*) AS n FROM current_windows GROUP BY file_id)
SELECT f.file_id, f.filename, f.load_status, f.n_windows, coalesce(s.n, 0) AS stored_windows
FROM source_files f LEFT JOIN stored s USING (file_id)
WHERE f.n_windows IS DISTINCT FROM coalesce(s.n, 0)
"""

# The name rule in SQL: upper-cased stem, NORMAL prefix or digits first.
LEDGER_LABEL_DRIFT_SQL = """
WITH named AS (
  SELECT *, upper(regexp_replace(filename, '(.)\\.[^.]*$', '\\1')) AS u FROM source_files)
SELECT file_id, filename, machine_condition AS stored_condition,
       CASE WHEN starts_with(u, 'NORMAL') OR regexp_matches(u, '^[0-9]+$') THEN 'normal'
            WHEN u LIKE '%IR%' OR u LIKE '%OR%' OR u LIKE '%BALL%' OR u LIKE '%INNER%'
                 OR u LIKE '%OUTER%' THEN 'fault'
            ELSE 'normal' END AS rule_condition,
       load_status
FROM named WHERE machine_condition IS DISTINCT FROM rule_condition
"""


def jdbc_sink_query(spark: SparkSession, folder: str) -> DataFrame:
    """Current windows appended to an embedded database and read back."""
    rows = current_windows(read_table(spark, folder, "signal_windows"))
    url = embedded_url()
    append_rows(rows, url, "SIGNAL_WINDOWS")
    return read_rows(spark, url, "SIGNAL_WINDOWS", rows, "window_id")


JDBC_SINK_SQL = "WITH" + CURRENT_WINDOWS_SQL + "SELECT * FROM current_windows"
