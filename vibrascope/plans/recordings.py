"""Jobs over raw recording files: listing, decoding, outcomes and features.

The chain is: list recording files (one path per base name) -> join the
chosen paths to their content -> decode each file and pick its drive-end
channel in the reading task -> decide the load outcome -> cut windows ->
compute the eight features in one Arrow pass -> label by file name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.functions.features import with_features, with_magnitudes
from vibrascope.functions.labels import base_name, label_etl, label_notebook, stem
from vibrascope.operators.segments import check_window, segment_arrays, window_count
from vibrascope.schemas import FEATURES
from vibrascope.session import materialize
from vibrascope.sources.recordings import (decode_variables, is_recording_path, only_paths,
                                           recording_files, select_channels, with_content)
from vibrascope.sources.tables import read_table

log = logging.getLogger(__name__)

WINDOW_SIZE = 2048
STRIDE = 512
SAMPLING_RATE_HZ = 12000

EMPTY_SIGNAL = "empty or unreadable signal"
TOO_SHORT = "too short to segment"


def _recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings")


# ------------------------------------------------------------------ listing

def recording_scan(recordings: DataFrame) -> DataFrame:
    """Recording files: '.mat' paths outside hidden folders, one per name."""
    return recording_files(recordings)


def recording_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    files = recording_scan(_recordings(spark, folder))
    if log.isEnabledFor(logging.INFO):
        log.info("recording files found: %d", files.count())
    return files


def name_collisions(recordings: DataFrame) -> DataFrame:
    """Base names found under several recording paths, with the path used
    (the smallest) and the others in ascending order."""
    paths = (recordings.select("path").where(is_recording_path(F.col("path")))
             .withColumn("filename", base_name(F.col("path"))))
    grouped = paths.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("_p"))
    return (grouped.where(F.col("n_paths") >= 2)
            .select("filename", "n_paths", F.element_at("_p", 1).alias("kept_path"),
                    F.slice("_p", 2, F.size("_p")).alias("other_paths")))


def name_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    return name_collisions(_recordings(spark, folder))


def _all_names(recordings: DataFrame) -> DataFrame:
    return recordings.select(base_name(F.col("path")).alias("filename")).distinct()


def label_etl_names(recordings: DataFrame) -> DataFrame:
    """Every distinct base name with its label by the load job's rule."""
    return _all_names(recordings).select("filename", label_etl(F.col("filename")).alias("label"))


def label_etl_query(spark: SparkSession, folder: str) -> DataFrame:
    return label_etl_names(_recordings(spark, folder))


def label_notebook_names(recordings: DataFrame) -> DataFrame:
    """Every distinct base name with its label by the notebook rule."""
    return _all_names(recordings).select(
        "filename", label_notebook(F.col("filename")).alias("label"))


def label_notebook_query(spark: SparkSession, folder: str) -> DataFrame:
    return label_notebook_names(_recordings(spark, folder))


def label_rule_disagreement(recordings: DataFrame) -> DataFrame:
    """Base names the two labelling rules label differently."""
    return (_all_names(recordings)
            .select("filename", label_etl(F.col("filename")).alias("etl_label"),
                    label_notebook(F.col("filename")).alias("notebook_label"))
            .where(F.col("etl_label") != F.col("notebook_label")))


def label_rule_disagreement_query(spark: SparkSession, folder: str) -> DataFrame:
    return label_rule_disagreement(_recordings(spark, folder))


# ----------------------------------------------------------------- decoding

def recording_variables(recordings: DataFrame) -> DataFrame:
    """Numeric variables of every recording file, or one error row per
    unreadable file."""
    return decode_variables(with_content(recording_files(recordings), recordings))


def recording_variables_query(spark: SparkSession, folder: str) -> DataFrame:
    return recording_variables(_recordings(spark, folder))


def channel_select(recordings: DataFrame) -> DataFrame:
    """Each recording file's drive-end channel (or none, with any error)."""
    return select_channels(with_content(recording_files(recordings), recordings))


def channel_select_query(spark: SparkSession, folder: str) -> DataFrame:
    return channel_select(_recordings(spark, folder))


def outcomes_of(channels: DataFrame, window_size: int = WINDOW_SIZE,
                stride: int = STRIDE) -> DataFrame:
    """Load outcome of each decoded file; keeps the samples for later steps."""
    check_window(window_size, stride)
    n = F.coalesce(F.col("n_samples"), F.lit(0)).cast("long")
    status = (F.when(F.col("error").isNotNull(), "failed")
              .when(n == 0, "failed").when(n < window_size, "failed").otherwise("loaded"))
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(n == 0, F.lit(EMPTY_SIGNAL)).when(n < window_size, F.lit(TOO_SHORT)))
    return channels.select(
        "filename", "path", n.alias("n_samples"), status.alias("load_status"),
        error.alias("load_error"),
        F.when(status == "loaded", window_count(n, window_size, stride))
        .otherwise(0).cast("int").alias("n_windows"),
        label_etl(F.col("filename")).alias("machine_condition"), "samples")


def load_outcome(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                 stride: int = STRIDE) -> DataFrame:
    """Every recording file's outcome: loaded with its window count, or
    failed with the reason."""
    return outcomes_of(channel_select(recordings), window_size, stride).drop("samples")


def load_outcome_query(spark: SparkSession, folder: str) -> DataFrame:
    return load_outcome(_recordings(spark, folder))


def dataset_totals(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                   stride: int = STRIDE) -> DataFrame:
    """Files found, skipped and loaded, and total windows, for one build."""
    out = load_outcome(recordings, window_size, stride)
    return out.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("load_status") == "failed").alias("skipped_files"),
        F.count_if(F.col("load_status") == "loaded").alias("loaded_files"),
        F.coalesce(F.sum(F.col("n_windows").cast("long")), F.lit(0)).alias("total_windows"))


def dataset_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_totals(_recordings(spark, folder))


# ------------------------------------------------------------------ windows

def loaded_signals(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                   stride: int = STRIDE) -> DataFrame:
    """Signals of the files whose outcome is loaded."""
    return (outcomes_of(channel_select(recordings), window_size, stride)
            .where(F.col("load_status") == "loaded").select("filename", "samples"))


def segment_signal(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                   stride: int = STRIDE) -> DataFrame:
    """Every recording signal cut into windows (filename, window_index, samples)."""
    sig = select_channels(with_content(recording_files(recordings), recordings))
    return segment_arrays(sig.select("filename", "samples"), window_size, stride)


def segment_signal_query(spark: SparkSession, folder: str) -> DataFrame:
    return segment_signal(_recordings(spark, folder))


def features_of_signals(signals: DataFrame, window_size: int = WINDOW_SIZE,
                        stride: int = STRIDE,
                        sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """Windows of (filename, samples) signals with their eight features."""
    return with_features(segment_arrays(signals, window_size, stride), sampling_rate)


def window_features(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                    stride: int = STRIDE, sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """The eight features, window number and load-job label of every window
    of every loadable recording."""
    feats = features_of_signals(loaded_signals(recordings, window_size, stride),
                                window_size, stride, sampling_rate)
    return feats.withColumn("label", label_etl(F.col("filename")))


def window_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return window_features(_recordings(spark, folder))


def _one_feature(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        windows = segment_arrays(loaded_signals(_recordings(spark, folder)), WINDOW_SIZE, STRIDE)
        return with_features(windows, SAMPLING_RATE_HZ, features=[name]).select("filename", "window_index", name)
    query.__name__ = f"feature_{name}_query"
    query.__doc__ = f"The {name} feature of every recording window."
    return query


feature_mean_query = _one_feature("mean")
feature_std_query = _one_feature("std")
feature_rms_query = _one_feature("rms")
feature_peak_query = _one_feature("peak")
feature_crest_factor_query = _one_feature("crest_factor")
feature_kurtosis_query = _one_feature("kurtosis")
feature_peak_freq_query = _one_feature("peak_freq")
feature_spectral_energy_query = _one_feature("spectral_energy")


def magnitude_spectrum(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                       stride: int = STRIDE,
                       sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """One row per window and one-sided frequency bin with its magnitude."""
    wins = segment_arrays(loaded_signals(recordings, window_size, stride), window_size, stride)
    mags = with_magnitudes(wins)
    return mags.select(
        "filename", "window_index",
        F.posexplode("magnitudes").alias("bin", "magnitude")).select(
        "filename", "window_index", F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * F.lit(float(sampling_rate) / window_size)).alias("freq_hz"),
        "magnitude")


def magnitude_spectrum_query(spark: SparkSession, folder: str) -> DataFrame:
    return magnitude_spectrum(_recordings(spark, folder))


# ------------------------------------------------------ exploratory dataset

def build_dataset(recordings: DataFrame, window_size: int = WINDOW_SIZE,
                  stride: int = STRIDE, sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """Feature rows of every loadable file, labelled by the notebook rule;
    files that fail give no rows (``dataset_totals`` reports them)."""
    feats = features_of_signals(loaded_signals(recordings, window_size, stride),
                                window_size, stride, sampling_rate)
    return feats.select(F.col("filename").alias("file"), "window_index", *FEATURES,
                        label_notebook(F.col("filename")).alias("label"))


def build_dataset_query(spark: SparkSession, folder: str) -> DataFrame:
    recordings = _recordings(spark, folder)
    if log.isEnabledFor(logging.INFO):
        log.info("dataset totals: %s", dataset_totals(recordings).first().asDict())
    return build_dataset(recordings)


def dataset_preview(recordings: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows of the feature dataset by file, then window number.

    Only the first files by name are read and decoded; more of them only if those do not
    give enough rows.
    """
    files = recording_files(recordings).select("filename", "path")
    n_files = rows
    while True:
        first = [row.path for row in files.orderBy("filename").limit(n_files).collect()]
        preview = materialize(build_dataset(only_paths(recordings, first)).orderBy("file", "window_index").limit(rows))
        if len(first) < n_files or preview.count() == rows:
            return preview
        n_files *= 4


def dataset_preview_query(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_preview(_recordings(spark, folder))


# ------------------------------------------------------------- catalogue

def _catalogue_by_name(catalogue: DataFrame) -> DataFrame:
    first = F.min(F.struct("recording_id", "machine_condition", "fault_location",
                           "fault_diameter_mm", "motor_load_hp"))
    return catalogue.groupBy("filename").agg(first.alias("_c")).select("filename", "_c.*")


def catalogue_missing(catalogue: DataFrame, recordings: DataFrame) -> DataFrame:
    """Registered recordings with no recording file of that exact name."""
    names = recording_files(recordings).select("filename")
    return (catalogue.join(names, "filename", "left_anti")
            .select("recording_id", "filename", "machine_condition"))


def catalogue_presence(catalogue: DataFrame, recordings: DataFrame) -> DataFrame:
    """How many catalogue rows have a recording file, and how many do not."""
    names = recording_files(recordings).select("filename", F.lit(True).alias("_present"))
    return (catalogue.join(names, "filename", "left")
            .agg(F.count_if(F.col("_present").isNotNull()).alias("n_present"),
                 F.count_if(F.col("_present").isNull()).alias("n_missing")))


def catalogue_missing_query(spark: SparkSession, folder: str) -> DataFrame:
    catalogue, recordings = read_table(spark, folder, "catalogue"), _recordings(spark, folder)
    if log.isEnabledFor(logging.INFO):
        log.info("catalogue presence: %s",
                 catalogue_presence(catalogue, recordings).first().asDict())
    return catalogue_missing(catalogue, recordings)


def catalogue_enrich(catalogue: DataFrame, recordings: DataFrame) -> DataFrame:
    """Numbered recordings with their registered condition and fault facts."""
    names = (recording_files(recordings).select("filename")
             .where(stem(F.col("filename")).rlike(r"^[0-9]+$")))
    return (names.join(_catalogue_by_name(catalogue), "filename", "left")
            .select("filename", "recording_id",
                    F.col("machine_condition").alias("catalogue_condition"),
                    "fault_location", "fault_diameter_mm", "motor_load_hp",
                    label_etl(F.col("filename")).alias("label_etl")))


def catalogue_enrich_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_enrich(read_table(spark, folder, "catalogue"), _recordings(spark, folder))


def catalogue_condition_summary(catalogue: DataFrame, recordings: DataFrame) -> DataFrame:
    """Condition summary of fresh windows, labelled by the catalogue where a
    file is registered and by the name rule elsewhere."""
    cat = _catalogue_by_name(catalogue).select(
        "filename", F.col("machine_condition").alias("_cat"))
    wins = window_features(recordings).join(cat, "filename", "left").withColumn(
        "label", F.coalesce(F.col("_cat"), F.col("label")))
    return (wins.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.round(F.avg("kurtosis"), 3).alias("avg_kurtosis"),
        F.round(F.avg("crest_factor"), 3).alias("avg_crest_factor"),
        F.round(F.avg("spectral_energy"), 1).alias("avg_spectral_energy"))
        .orderBy("label"))


def catalogue_condition_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_condition_summary(read_table(spark, folder, "catalogue"),
                                       _recordings(spark, folder))


RECORDING_SCAN_SQL = """
SELECT min(path) AS path, filename, arg_min(length, path) AS length,
       arg_min(modification_time, path) AS modification_time
FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS filename FROM recordings
      WHERE ends_with(path, '.mat') AND NOT regexp_matches(path, '(^|/)[._]'))
GROUP BY filename
"""

NAME_COLLISIONS_SQL = """
WITH p AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS filename FROM recordings
           WHERE ends_with(path, '.mat') AND NOT regexp_matches(path, '(^|/)[._]'))
SELECT filename, count(*) AS n_paths, min(path) AS kept_path,
       list_sort(list(path))[2:] AS other_paths
FROM p GROUP BY filename HAVING count(*) >= 2
"""

_LABELS_SQL = """
WITH names AS (SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS filename FROM recordings),
u AS (SELECT filename, upper(regexp_replace(filename, '(.)\\.[^.]*$', '\\1')) AS u FROM names),
l AS (SELECT filename,
        CASE WHEN starts_with(u, 'NORMAL') OR regexp_matches(u, '^[0-9]+$') THEN 'normal'
             WHEN u LIKE '%IR%' OR u LIKE '%OR%' OR u LIKE '%BALL%' OR u LIKE '%INNER%'
                  OR u LIKE '%OUTER%' THEN 'fault' ELSE 'normal' END AS etl_label,
        CASE WHEN starts_with(u, 'NORMAL') OR regexp_matches(u, '^[0-9]+$') THEN 'normal'
             WHEN u LIKE '%IR%' OR u LIKE '%OR%' OR u LIKE '%B%' THEN 'fault'
             ELSE 'normal' END AS notebook_label
      FROM u)
"""
LABEL_ETL_SQL = _LABELS_SQL + "SELECT filename, etl_label AS label FROM l"
LABEL_NOTEBOOK_SQL = _LABELS_SQL + "SELECT filename, notebook_label AS label FROM l"
LABEL_RULE_DISAGREEMENT_SQL = _LABELS_SQL + (
    "SELECT filename, etl_label, notebook_label FROM l WHERE etl_label <> notebook_label")

CATALOGUE_MISSING_SQL = "WITH s AS (" + RECORDING_SCAN_SQL + """)
SELECT recording_id, filename, machine_condition FROM catalogue
WHERE filename NOT IN (SELECT filename FROM s)
"""

CATALOGUE_ENRICH_SQL = "WITH s AS (" + RECORDING_SCAN_SQL + """),
c AS (SELECT * FROM catalogue QUALIFY row_number() OVER (PARTITION BY filename ORDER BY recording_id) = 1)
SELECT s.filename, c.recording_id, c.machine_condition AS catalogue_condition, c.fault_location,
       c.fault_diameter_mm, c.motor_load_hp, 'normal' AS label_etl
FROM s LEFT JOIN c USING (filename)
WHERE regexp_matches(regexp_replace(s.filename, '(.)\\.[^.]*$', '\\1'), '^[0-9]+$')
"""
