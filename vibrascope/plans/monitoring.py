"""Monitoring queries: gateway delivery quality, energy trends per file and
feature shifts between rigs and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.samples import dedup_samples
from vibrascope.plans.recordings import window_features
from vibrascope.schemas import FEATURES
from vibrascope.sources.recordings import recording_files
from vibrascope.sources.tables import read_table


def sample_gap_report(samples: DataFrame) -> DataFrame:
    """Per recording of the sample table: rows received, distinct positions,
    repeated rows, positions resent at a later time, positions never
    received below the highest one, and NULL or NaN winning amplitudes.

    Positions are aggregated first (keyed by recording and position), then
    per recording with a map-side partial step, so a recording holding a
    large share of the rows does not become one task.
    """
    per_pos = samples.groupBy("filename", "sample_idx").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.countDistinct("received_at").alias("_times"))
    winners = dedup_samples(samples).select("filename", "sample_idx", "amplitude")
    pos = per_pos.join(winners, ["filename", "sample_idx"])
    return (pos.groupBy("filename").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_times") > 1).alias("resent_positions"),
        (F.max("sample_idx") + 1 - F.count(F.lit(1))).cast("long").alias("missing_positions"),
        F.count_if(F.col("amplitude").isNull()).alias("null_amplitudes"),
        F.count_if(F.isnan("amplitude")).alias("nan_amplitudes"))
        .orderBy("filename"))


def sample_gap_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return sample_gap_report(read_table(spark, folder, "signal_samples"))


def file_energy_trend(windows: DataFrame) -> DataFrame:
    """Per file id of the current windows: window count, mean energy, the
    least-squares slope of energy over window number, and the energies of
    the first and last windows. A rising slope flags a degrading bearing."""
    cw = current_windows(windows, ["spectral_energy"])
    return (cw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.avg("spectral_energy").alias("mean_energy"),
        F.regr_slope("spectral_energy", F.col("window_index").cast("double")).alias("energy_slope"),
        F.min_by("spectral_energy", "window_index").alias("first_energy"),
        F.max_by("spectral_energy", "window_index").alias("last_energy"))
        .orderBy("file_id"))


def file_energy_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    return file_energy_trend(read_table(spark, folder, "signal_windows"))


SAMPLE_GAP_REPORT_SQL = """
WITH pos AS (
  SELECT filename, sample_idx, count(*) AS copies, count(DISTINCT received_at) AS times,
         arg_max(amplitude, struct_pack(k := -epoch_us(received_at), p := amplitude IS NOT NULL,
                                        a := coalesce(amplitude, -1e308))) AS amplitude
  FROM signal_samples GROUP BY filename, sample_idx)
SELECT filename, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_positions,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE times > 1) AS resent_positions,
       max(sample_idx) + 1 - count(*) AS missing_positions,
       count(*) FILTER (WHERE amplitude IS NULL) AS null_amplitudes,
       count(*) FILTER (WHERE isnan(amplitude)) AS nan_amplitudes
FROM pos GROUP BY filename ORDER BY filename
"""

FILE_ENERGY_TREND_SQL = """
WITH cw AS (SELECT * FROM signal_windows
  QUALIFY row_number() OVER (PARTITION BY file_id, window_index ORDER BY window_id DESC) = 1)
SELECT file_id, count(*) AS n_windows, avg(spectral_energy) AS mean_energy,
       CASE WHEN regr_count(spectral_energy, window_index::DOUBLE) > 1
            THEN regr_slope(spectral_energy, window_index::DOUBLE) END AS energy_slope,
       arg_min_null(spectral_energy, window_index) AS first_energy,
       arg_max_null(spectral_energy, window_index) AS last_energy
FROM cw GROUP BY file_id ORDER BY file_id
"""


def feature_drift_by_folder(recordings: DataFrame) -> DataFrame:
    """Per campaign, recording folder and load label: window count and the
    mean and population standard deviation of each feature, to see whether
    a rig, sensor set-up or campaign shifts the features.

    The campaign is the path component starting 'campaign_' (NULL if none);
    the folder is the directory holding the file.
    """
    files = recording_files(recordings).select(
        "filename",
        F.nullif(F.regexp_extract("path", r"/(campaign_[^/]*)/", 1), F.lit("")).alias("campaign"),
        F.regexp_extract("path", r"([^/]*)/[^/]*$", 1).alias("folder"))
    wins = window_features(recordings).join(files, "filename")
    stats = [F.count(F.lit(1)).alias("n_windows")]
    for f in FEATURES:
        stats += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"std_{f}")]
    return wins.groupBy("campaign", "folder", "label").agg(*stats).orderBy(
        "campaign", "folder", "label")


def feature_drift_by_folder_query(spark: SparkSession, folder: str) -> DataFrame:
    return feature_drift_by_folder(read_table(spark, folder, "recordings"))


# Robust z-score above which a window is listed (Iglewicz and Hoaglin).
OUTLIER_Z = 3.5
MAD_SCALE = 0.6745


def window_feature_outliers(windows: DataFrame, cutoff: float = OUTLIER_Z,
                            accuracy: int = 10_000) -> DataFrame:
    """Current windows whose largest robust z-score over the eight features,
    within their stored label, exceeds ``cutoff``.

    z = 0.6745·(x - median) / MAD, with median and MAD per label from a
    quantile sketch (for small groups the lower median exactly). Features
    with MAD 0 are skipped. Two aggregations with map-side partial steps;
    the per-label statistics (two values per feature, for a handful of labels)
    are broadcast.
    """
    cw = current_windows(windows, ["label"] + FEATURES)
    med = cw.groupBy("label").agg(*[
        F.percentile_approx(f, F.lit(0.5), F.lit(accuracy)).alias(f"_med_{f}") for f in FEATURES])
    dev = cw.join(F.broadcast(med), "label")
    mad = dev.groupBy("label").agg(*[
        F.percentile_approx(F.abs(F.col(f) - F.col(f"_med_{f}")), F.lit(0.5), F.lit(accuracy))
        .alias(f"_mad_{f}") for f in FEATURES])
    scored = dev.join(F.broadcast(mad), "label")
    z = {f: F.when(F.col(f"_mad_{f}") > 0, F.abs(F.lit(MAD_SCALE) * (F.col(f) - F.col(f"_med_{f}"))
                                                 / F.col(f"_mad_{f}")))
         for f in FEATURES}
    best = F.greatest(*[F.struct(z[f].alias("z"), F.lit(f).alias("feature")) for f in FEATURES])
    return (scored.select("window_id", "file_id", "window_index", "label", best.alias("_b"))
            .where(F.col("_b.z") > F.lit(cutoff))
            .select("window_id", "file_id", "window_index", "label",
                    F.col("_b.feature").alias("feature"), F.col("_b.z").alias("robust_z")))


def window_feature_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    return window_feature_outliers(read_table(spark, folder, "signal_windows"))
