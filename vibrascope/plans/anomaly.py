"""Anomaly detection over the feature table: sampling, splitting, an
isolation forest fitted on normal windows, and its evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.isolation_forest import fit_forest, load_forest, score_rows
from vibrascope.operators.metrics import classification_report
from vibrascope.operators.quantiles import exact_quantile_value
from vibrascope.operators.sampling import seeded_sample, stratified_split
from vibrascope.schemas import FEATURES
from vibrascope.session import materialize
from vibrascope.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
SAMPLE_FRACTION = 0.3
TEST_FRACTION = 0.2
CONTAMINATION = 0.05
N_TREES = 100
MAX_SAMPLES = 256


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    """Current windows, materialised once: every query here reads them
    several times (counts, cut-offs, fitting, scoring)."""
    return materialize(current_windows(read_table(spark, folder, "signal_windows"),
                                       ["label"] + FEATURES))


def complete_rows(windows: DataFrame) -> DataFrame:
    """Windows with all eight features present."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return windows.where(cond)


def seeded_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    return seeded_sample(_windows(spark, folder), "window_id", SAMPLE_FRACTION, SEED).select(
        "window_id")


def stratified_split_query(spark: SparkSession, folder: str) -> DataFrame:
    rows, sizes = stratified_split(_windows(spark, folder), "window_id", "label",
                                   TEST_FRACTION, SEED)
    log.info("stratified split sizes: %s", sizes)
    return rows.select("window_id", "label", "split")


class Detector:
    """A fitted forest; its contamination threshold is computed on first use."""

    def __init__(self, nodes: DataFrame, forest, train: DataFrame, contamination: float):
        self.nodes, self.forest = nodes, forest
        self._train, self._contamination = train, contamination
        self._threshold: float | None = None
        self._has_threshold = False

    @property
    def threshold(self) -> float | None:
        """The (1 - contamination) quantile of the training rows' scores."""
        if not self._has_threshold:
            scores = materialize(score_rows(self._train, self.forest, FEATURES).select("score"))
            self._threshold = exact_quantile_value(scores, "score", 1.0 - self._contamination)
            self._has_threshold = True
        return self._threshold

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` (-1 anomaly, +1 normal)."""
        scored = score_rows(rows, self.forest, FEATURES)
        if self.threshold is None:
            return scored.withColumn("prediction", F.lit(1))
        return scored.withColumn(
            "prediction", F.when(F.col("score") > F.lit(self.threshold), -1).otherwise(1))


def fit_detector(train: DataFrame, seed: int = SEED, n_trees: int = N_TREES,
                 max_samples: int = MAX_SAMPLES,
                 contamination: float = CONTAMINATION) -> Detector:
    """Fit on the normal, complete rows of ``train``; the threshold is the
    (1 - contamination) quantile of the training rows' scores."""
    normal = materialize(complete_rows(train.where(F.col("label") == "normal"))
                         .select("window_id", *FEATURES))
    nodes, psi = fit_forest(normal, "window_id", FEATURES, n_trees, max_samples, seed)
    nodes = nodes.cache()
    forest = load_forest(nodes, FEATURES, psi)
    return Detector(nodes, forest, normal, contamination)


def isolation_forest_fit_query(spark: SparkSession, folder: str) -> DataFrame:
    return fit_detector(_windows(spark, folder)).nodes


def isolation_forest_predict(windows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores and predictions of every complete current window, with the
    columns ``keep`` of the windows."""
    detector = fit_detector(windows)
    return detector.predict(complete_rows(windows).select("window_id", *keep, *FEATURES)).select(
        "window_id", *keep, "score", "prediction")


def isolation_forest_predict_query(spark: SparkSession, folder: str) -> DataFrame:
    return isolation_forest_predict(_windows(spark, folder))


def anomaly_share_by_file(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: scored windows, flagged windows and the flagged share."""
    preds = isolation_forest_predict(windows, keep=("file_id",))
    return (preds.join(ledger.select("file_id", "filename"), "file_id").groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("prediction") == -1).alias("n_flagged"))
        .withColumn("flagged_pct", F.round(
            F.lit(100.0) * F.col("n_flagged") / F.col("n_windows"), 1))
        .orderBy(F.desc("flagged_pct"), "filename"))


def anomaly_share_by_file_query(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_share_by_file(_windows(spark, folder),
                                 read_table(spark, folder, "source_files"))


def anomaly_experiment(windows: DataFrame, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Sample, split, fit on normal training rows, evaluate on the test part.

    Returns the classification report and the sizes of each step.
    """
    complete = materialize(complete_rows(windows))
    n_all = windows.count()
    n_complete = complete.count()
    sample = seeded_sample(complete, "window_id", SAMPLE_FRACTION, seed)
    rows, sizes = stratified_split(materialize(sample), "window_id", "label", TEST_FRACTION, seed)
    rows = materialize(rows)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    detector = fit_detector(train, seed)
    preds = detector.predict(test.select("window_id", "label", *FEATURES))
    pairs = preds.select(
        (F.col("label") == "fault").cast("int").alias("y_true"),
        (F.col("prediction") == -1).cast("int").alias("y_pred"))
    info = {"dropped_incomplete": n_all - n_complete, "sampled": n_complete and
            round(SAMPLE_FRACTION * n_complete), **sizes}
    log.info("anomaly experiment sizes: %s", info)
    return classification_report(pairs), info


def anomaly_experiment_query(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_experiment(_windows(spark, folder))[0]
