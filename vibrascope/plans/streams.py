"""Streaming jobs run over a folder of stored tables until it is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.isolation_forest import score_rows
from vibrascope.plans.anomaly import fit_detector
from vibrascope.plans.pipeline import example_tables
from vibrascope.schemas import FEATURES, LEDGER
from vibrascope.session import materialize, shared_dir
from vibrascope.sources.recordings import recording_files
from vibrascope.sources.tables import read_table
from vibrascope.streaming.ingest import ingest_stream, recording_table_stream
from vibrascope.streaming.sample_stream import run_to_table, samples_stream, stream_window_features


def stream_window_features_query(spark: SparkSession, folder: str) -> DataFrame:
    """Window features of the sample table read as a stream."""
    out = shared_dir(spark, "stream-window-features")
    stream = stream_window_features(samples_stream(spark, f"{folder}/signal_samples.parquet"))
    run_to_table(stream, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def anomaly_flags(stream: DataFrame, detector) -> DataFrame:
    """Scores and flags of the complete windows of a window-feature stream."""
    complete = stream
    for f in FEATURES:
        complete = complete.where(F.col(f).isNotNull() & ~F.isnan(F.col(f)))
    scored = score_rows(complete.select("filename", "window_index", *FEATURES),
                        detector.forest, FEATURES)
    flag = (F.when(F.col("score") > F.lit(detector.threshold), -1).otherwise(1)
            if detector.threshold is not None else F.lit(1))
    return scored.select("filename", "window_index", "score", flag.alias("prediction"))


def stream_anomaly_flags_query(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly flags of streamed windows, by a forest fitted once before."""
    detector = fit_detector(current_windows(read_table(spark, folder, "signal_windows")))
    out = shared_dir(spark, "stream-anomaly-flags")
    stream = stream_window_features(samples_stream(spark, f"{folder}/signal_samples.parquet"))
    run_to_table(anomaly_flags(stream, detector), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def streaming_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the names ingested from the recordings stream."""
    tables = example_tables(spark, folder)
    loaded = materialize(tables.ledger().where(F.col("load_status") == "loaded")
                         .select("filename").distinct())
    ingest_stream(recording_table_stream(spark, f"{folder}/recordings.parquet"), tables,
                  shared_dir(spark, "ingest-checkpoint"))
    names = recording_files(read_table(spark, folder, "recordings")).select("filename").join(
        loaded, "filename", "left_anti")
    after = tables.ledger()
    first = after.groupBy("filename").agg(F.min("file_id").alias("file_id"))
    return (after.join(first, ["filename", "file_id"]).join(names, "filename", "left_semi")
            .select(*[f.name for f in LEDGER.fields]))
