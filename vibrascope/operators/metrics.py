"""Binary targets and the classification report, as aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stand-in detector: a window is flagged as an anomaly above this crest factor.
CREST_FACTOR_CUTOFF = 5.0


def binary_targets(windows: DataFrame, cutoff: float = CREST_FACTOR_CUTOFF) -> DataFrame:
    """``y_true`` = label is exactly 'fault'; ``y_pred`` = crest factor above
    the cut-off (a NULL crest factor predicts normal)."""
    return windows.select(
        "window_id",
        F.coalesce((F.col("label") == "fault"), F.lit(False)).cast("int").alias("y_true"),
        F.coalesce((F.col("crest_factor") > F.lit(cutoff)), F.lit(False)).cast("int").alias("y_pred"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(pairs: DataFrame, class_names=("normal", "fault")) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1, plus accuracy
    and macro and weighted averages, from ``y_true`` and ``y_pred``.

    One aggregation gives the confusion counts; the report is arithmetic
    over that single row. A zero denominator gives 0.
    """
    c = pairs.agg(
        F.count_if((F.col("y_true") == 1) & (F.col("y_pred") == 1)).alias("tp1"),
        F.count_if((F.col("y_true") == 0) & (F.col("y_pred") == 1)).alias("fp1"),
        F.count_if((F.col("y_true") == 1) & (F.col("y_pred") == 0)).alias("fn1"),
        F.count_if((F.col("y_true") == 0) & (F.col("y_pred") == 0)).alias("tn1"),
    )
    tp1, fp1, fn1, tn1 = (F.col(x) for x in ("tp1", "fp1", "fn1", "tn1"))
    n = tp1 + fp1 + fn1 + tn1
    sup1, sup0 = tp1 + fn1, tn1 + fp1
    p1, r1 = _ratio(tp1, tp1 + fp1), _ratio(tp1, tp1 + fn1)
    p0, r0 = _ratio(tn1, tn1 + fn1), _ratio(tn1, tn1 + fp1)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    acc = _ratio(tp1 + tn1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("long").alias("support"))

    def weighted(a0, a1):
        return _ratio(a0 * sup0 + a1 * sup1, n)

    rows = F.array(
        row(class_names[0], p0, r0, f0, sup0),
        row(class_names[1], p1, r1, f1, sup1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")
