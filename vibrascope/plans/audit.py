"""Integrity audit of the ledger and the feature table.

Parquet tables enforce no keys or constraints, so the load job audits the
tables before it writes them: ten rules, each with a violation count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.schemas import CONDITIONS, LOAD_STATUSES
from vibrascope.session import materialize
from vibrascope.sources.tables import read_table

RULES = ["ledger_id_repeated", "ledger_name_repeated", "ledger_null", "ledger_value",
         "window_id_repeated", "window_key_repeated", "window_orphan", "window_null",
         "window_label", "count_mismatch"]

LEDGER_REQUIRED = ["file_id", "filename", "machine_condition", "sampling_rate_hz",
                   "n_windows", "n_skipped", "load_status", "created_at"]
WINDOW_REQUIRED = ["window_id", "file_id", "window_index", "label", "created_at"]


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _beyond_first(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
    return (df.groupBy(*keys).count()
            .agg(F.sum(F.col("count") - 1).alias("n"))
            .select(F.lit(rule).alias("rule"), F.col("n")))


def integrity_audit(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per rule with its number of violating rows.

    The feature table is read twice: once for the row-level rules and its
    row count, once for its distinct (window_id, file_id, window_index)
    triples, which are materialised; every key rule is an aggregation over
    that smaller copy. The number of current windows of a file is its number
    of distinct (file_id, window_index) keys.
    """
    # Row-level rules of each table in one pass per table. A NULL value
    # breaks the not-null rule only, as a SQL CHECK constraint would.
    ledger_rows = ledger.agg(
        F.count_if(_any_null(LEDGER_REQUIRED)).alias("ledger_null"),
        F.count_if(~F.col("machine_condition").isin(*CONDITIONS)
                   | ~F.col("load_status").isin(*LOAD_STATUSES)).alias("ledger_value"))
    window_rows = windows.agg(
        F.count_if(_any_null(WINDOW_REQUIRED)).alias("window_null"),
        F.count_if(~F.col("label").isin(*CONDITIONS)).alias("window_label"),
        F.count(F.lit(1)).alias("n_rows"))
    ids = materialize(windows.select("window_id", "file_id", "window_index").distinct())
    n_ids = ids.groupBy("window_id").count().agg(F.count(F.lit(1)).alias("n_ids"))
    # Both one-row results are combined by a union and a sum, not a join.
    zero = F.lit(0).cast("long")
    window_counts = (window_rows.select("window_null", "window_label", "n_rows",
                                        zero.alias("n_ids"))
                     .unionByName(n_ids.select(zero.alias("window_null"), zero.alias("window_label"),
                                               zero.alias("n_rows"), "n_ids"))
                     .agg(*[F.sum(c).alias(c) for c in
                            ("window_null", "window_label", "n_rows", "n_ids")]))
    row_rules = (ledger_rows.selectExpr("stack(2, 'ledger_null', ledger_null, "
                                        "'ledger_value', ledger_value) AS (rule, n)")
                 .unionByName(window_counts.selectExpr(
                     "stack(3, 'window_null', window_null, 'window_label', window_label, "
                     "'window_id_repeated', n_rows - n_ids) AS (rule, n)")))

    keys = ids.groupBy("file_id", "window_index").agg(F.count(F.lit(1)).alias("ids"))
    key_repeated = (keys.agg(F.sum(F.col("ids") - 1).alias("n"))
                    .select(F.lit("window_key_repeated").alias("rule"), "n"))
    ledger_ids = ledger.select("file_id").distinct()
    orphan = (ids.join(ledger_ids, "file_id", "left_anti")
              .agg(F.countDistinct("window_id").alias("n"))
              .select(F.lit("window_orphan").alias("rule"), "n"))
    stored = keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored"))
    mismatch = (ledger.join(stored, "file_id", "left")
                .agg(F.count_if(~F.col("n_windows").eqNullSafe(
                    F.coalesce("stored", F.lit(0)))).alias("n"))
                .select(F.lit("count_mismatch").alias("rule"), "n"))

    parts = [
        _beyond_first(ledger, ["file_id"], "ledger_id_repeated"),
        _beyond_first(ledger, ["filename"], "ledger_name_repeated"),
        key_repeated, orphan, mismatch, row_rules,
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    order = F.array_position(F.array(*[F.lit(r) for r in RULES]), F.col("rule"))
    return (found.select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_violations"))
            .orderBy(order))


def integrity_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_audit(read_table(spark, folder, "signal_windows"),
                           read_table(spark, folder, "source_files"))


INTEGRITY_AUDIT_SQL = """
WITH current_windows AS (
  SELECT * FROM signal_windows
  QUALIFY row_number() OVER (PARTITION BY file_id, window_index ORDER BY window_id DESC) = 1),
ids AS (SELECT DISTINCT window_id, file_id, window_index FROM signal_windows),
stored AS (SELECT file_id, count(*) AS n FROM current_windows GROUP BY file_id)
SELECT 'ledger_id_repeated' AS rule, (SELECT count(*) - count(DISTINCT file_id) - (count(*) FILTER (WHERE file_id IS NULL) > 0)::INT FROM source_files) AS n_violations
UNION ALL SELECT 'ledger_name_repeated', (SELECT count(*) - count(DISTINCT filename) - (count(*) FILTER (WHERE filename IS NULL) > 0)::INT FROM source_files)
UNION ALL SELECT 'ledger_null', (SELECT count(*) FROM source_files WHERE file_id IS NULL OR filename IS NULL
   OR machine_condition IS NULL OR sampling_rate_hz IS NULL OR n_windows IS NULL OR n_skipped IS NULL
   OR load_status IS NULL OR created_at IS NULL)
UNION ALL SELECT 'ledger_value', (SELECT count(*) FROM source_files WHERE machine_condition NOT IN ('normal', 'fault')
   OR load_status NOT IN ('pending', 'loaded', 'failed'))
UNION ALL SELECT 'window_id_repeated', (SELECT count(*) - count(DISTINCT window_id) FROM signal_windows)
UNION ALL SELECT 'window_key_repeated', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM ids GROUP BY file_id, window_index))
UNION ALL SELECT 'window_orphan', (SELECT count(DISTINCT window_id) FROM ids WHERE file_id NOT IN (SELECT file_id FROM source_files WHERE file_id IS NOT NULL))
UNION ALL SELECT 'window_null', (SELECT count(*) FROM signal_windows WHERE window_id IS NULL OR file_id IS NULL
   OR window_index IS NULL OR label IS NULL OR created_at IS NULL)
UNION ALL SELECT 'window_label', (SELECT count(*) FROM signal_windows WHERE label NOT IN ('normal', 'fault'))
UNION ALL SELECT 'count_mismatch', (SELECT count(*) FROM source_files f LEFT JOIN stored s USING (file_id)
   WHERE f.n_windows IS DISTINCT FROM coalesce(s.n, 0))
"""
