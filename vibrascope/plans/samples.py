"""Jobs over the long-form sample table sent by the rig gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.functions.features import with_features
from vibrascope.functions.labels import label_etl
from vibrascope.operators.samples import complete_windows, dedup_samples
from vibrascope.plans.recordings import SAMPLING_RATE_HZ, STRIDE, WINDOW_SIZE
from vibrascope.schemas import FEATURES
from vibrascope.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_samples")


def sample_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_samples(_samples(spark, folder))


def sample_segments(samples: DataFrame, window_size: int = WINDOW_SIZE,
                    stride: int = STRIDE) -> DataFrame:
    """Complete windows of the sample table, samples in position order."""
    return complete_windows(samples, window_size, stride)


def sample_segments_query(spark: SparkSession, folder: str) -> DataFrame:
    return sample_segments(_samples(spark, folder))


def sample_window_features(samples: DataFrame, window_size: int = WINDOW_SIZE,
                           stride: int = STRIDE,
                           sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """Eight features and load-job label of every complete window."""
    feats = with_features(complete_windows(samples, window_size, stride), sampling_rate)
    return feats.select("filename", "window_index", *FEATURES,
                        label_etl(F.col("filename")).alias("label"))


def sample_window_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return sample_window_features(_samples(spark, folder))


def summarise_conditions(windows: DataFrame) -> DataFrame:
    """Per label: windows and rounded mean kurtosis, crest factor, energy."""
    return (windows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.round(F.avg("kurtosis"), 3).alias("avg_kurtosis"),
        F.round(F.avg("crest_factor"), 3).alias("avg_crest_factor"),
        F.round(F.avg("spectral_energy"), 1).alias("avg_spectral_energy"))
        .orderBy("label"))


def sample_condition_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return summarise_conditions(sample_window_features(_samples(spark, folder)))


SAMPLE_DEDUP_SQL = """
SELECT filename, sample_idx,
       arg_max(amplitude, struct_pack(k := -epoch_us(received_at), p := amplitude IS NOT NULL,
                                      a := coalesce(amplitude, -1e308))) AS amplitude,
       min(received_at) AS received_at
FROM signal_samples GROUP BY filename, sample_idx
"""

# Windows of 2048 samples every 512 positions, complete when all 2048
# positions hold a non-NULL winning amplitude.
SAMPLE_SEGMENTS_SQL = "WITH d AS (" + SAMPLE_DEDUP_SQL + """),
ok AS (SELECT * FROM d WHERE amplitude IS NOT NULL),
w AS (SELECT filename, k AS window_index, sample_idx, amplitude
      FROM ok, generate_series(greatest(0, ceil((sample_idx - 2047) / 512))::BIGINT,
                               (sample_idx // 512)::BIGINT) AS g(k))
SELECT filename, window_index::INT AS window_index,
       list(amplitude ORDER BY sample_idx) AS samples
FROM w GROUP BY filename, window_index HAVING count(*) = 2048
"""
