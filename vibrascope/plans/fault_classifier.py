"""A normal-or-fault classifier judged only on files it has not seen.

Neighbouring windows of a file share samples, so a random split of windows would let a
model recognise what it has learned by heart. Here whole files are dealt into folds, and
each fold is predicted by a model trained on the others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.keys import dense_index
from vibrascope.operators.metrics import classification_report
from vibrascope.schemas import CONDITIONS, FEATURES
from vibrascope.session import materialize
from vibrascope.sources.tables import read_table

log = logging.getLogger(__name__)

FOLDS = 5
ITERATIONS = 50
ROWS_PER_TASK = 50_000


@dataclass
class FoldRun:
    """Predictions of all windows, each by a model that has not seen its file."""

    predictions: DataFrame
    report: DataFrame
    left_out: int


def file_folds(windows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each file_id with its fold. Files with a fault window and files without one are dealt
    out in turn, so every fold gets its share of both, and none is empty if there are
    enough files."""
    files = materialize(windows.groupBy("file_id").agg(F.bool_or(F.col("label") == "fault").alias("faulty")))
    n_faulty = files.where("faulty").count()
    faulty, others = (dense_index(files.where(F.col("faulty") == which), "file_id") for which in (True, False))
    dealt = faulty.unionByName(others.withColumn("index", F.col("index") + n_faulty))
    return dealt.select("file_id", (F.col("index") % folds).cast("int").alias("fold"))


def _inputs():
    """The eight features and their logarithms, which tell small levels apart; NaN counts as 0."""
    plain = [F.nanvl(F.col(f), F.lit(0.0)) for f in FEATURES]
    return array_to_vector(F.array(*plain, *(F.log(F.abs(x) + 1e-6) for x in plain)))


def classify_by_file(windows: DataFrame, folds: int = FOLDS) -> FoldRun:
    """Predict 'normal' or 'fault' for every current window with a label and all features.

    A fold whose training files hold one label only is predicted as that label. The report
    has precision, recall, F1 and support per label over all predictions.
    """
    current = materialize(current_windows(windows, ["label", *FEATURES]))
    usable = current.where(F.col("label").isin(*CONDITIONS)).dropna(subset=["label"])
    for feature in FEATURES:
        usable = usable.where(F.col(feature).isNotNull())
    # Rows in a fixed order and place, so that sums do not depend on how the table is stored.
    places = usable.count() // ROWS_PER_TASK + 1
    rows = materialize(usable.join(file_folds(usable, folds), "file_id").select(
        "window_id", "file_id", "label", "fold", _inputs().alias("features"),
        (F.col("label") == "fault").cast("double").alias("target")).repartition(places, "window_id").sortWithinPartitions("window_id"))
    counts = {(r["fold"], r["target"]): r["count"] for r in rows.groupBy("fold", "target").count().collect()}
    parts = []
    for fold in sorted({fold for fold, _ in counts}):
        seen = {target: sum(n for (f, t), n in counts.items() if f != fold and t == target) for target in (0.0, 1.0)}
        own, target = rows.where(F.col("fold") == fold), F.lit(float(seen[1.0] > seen[0.0]))
        if all(seen.values()):
            # Both labels weigh the same, however many windows they have.
            weight = F.when(F.col("target") == 1, 1 / seen[1.0]).otherwise(1 / seen[0.0]) * sum(seen.values()) / 2
            model = LogisticRegression(labelCol="target", weightCol="weight", maxIter=ITERATIONS, regParam=1e-3).fit(
                rows.where(F.col("fold") != fold).withColumn("weight", weight))
            own, target = model.transform(own), F.col("prediction")
        parts.append(own.select("window_id", "file_id", "label", "fold", F.when(target == 1, "fault").otherwise("normal").alias("prediction")))
    if not parts:
        parts = [rows.select("window_id", "file_id", "label", "fold", F.col("label").alias("prediction"))]
    predictions = parts[0]
    for part in parts[1:]:
        predictions = predictions.unionByName(part)
    predictions = materialize(predictions)
    pairs = predictions.select((F.col("label") == "fault").cast("int").alias("y_true"), (F.col("prediction") == "fault").cast("int").alias("y_pred"))
    report = classification_report(pairs).where(F.col("class_name").isin(*CONDITIONS))
    return FoldRun(predictions, report, current.count() - predictions.count())


def fault_classifier_by_file_query(spark: SparkSession, folder: str) -> DataFrame:
    run = classify_by_file(read_table(spark, folder, "signal_windows"))
    log.warning("fault classifier: %s; windows left out: %d", [row.asDict() for row in run.report.collect()], run.left_out)
    return run.predictions
