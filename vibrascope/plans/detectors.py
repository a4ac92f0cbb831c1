"""Fault predictions from a fixed crest-factor cut-off, and their report.

The cut-off is a stand-in detector that needs no training, so the report
can be checked exactly; the anomaly experiment feeds the same report with
isolation-forest predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vibrascope.operators.current import current_windows
from vibrascope.operators.metrics import binary_targets, classification_report
from vibrascope.sources.tables import read_table


def binary_targets_query(spark: SparkSession, folder: str) -> DataFrame:
    return binary_targets(current_windows(read_table(spark, folder, "signal_windows"),
                                          ["label", "crest_factor"]))


def classification_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return classification_report(binary_targets_query(spark, folder))


CURRENT_TARGETS_SQL = """
WITH current_windows AS (
  SELECT * FROM signal_windows
  QUALIFY row_number() OVER (PARTITION BY file_id, window_index ORDER BY window_id DESC) = 1)
SELECT window_id,
       CASE WHEN label = 'fault' THEN 1 ELSE 0 END AS y_true,
       CASE WHEN crest_factor > 5.0 THEN 1 ELSE 0 END AS y_pred
FROM current_windows
"""

BINARY_TARGETS_SQL = CURRENT_TARGETS_SQL

CLASSIFICATION_REPORT_SQL = "WITH t AS (" + CURRENT_TARGETS_SQL + """),
c AS (SELECT count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
             count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
             count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
             count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn FROM t),
m AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
                coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM m)
SELECT 'normal' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT 'fault', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f
"""
