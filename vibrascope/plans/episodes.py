"""High-energy episodes: one entry for each disturbance of a normal recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.runs import consecutive_runs
from vibrascope.plans.windows import CURRENT_WINDOWS_SQL, above_threshold
from vibrascope.session import materialize
from vibrascope.sources.tables import read_table


def high_energy_episodes(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Longest runs of consecutive normal windows above the normal 95th percentile.

    A missing window, or one that is not above the threshold, ends an episode. Files
    without a ledger row have a NULL name.
    """
    # The runs are read twice (inside buckets and at their borders).
    high = materialize(above_threshold(windows).select("file_id", "window_index", "spectral_energy"))
    names = ledger.groupBy("file_id").agg(F.min("filename").alias("filename"))
    return (consecutive_runs(high, "file_id", "window_index", "spectral_energy").join(names, "file_id", "left")
            .select("file_id", "filename", F.col("first").cast("int").alias("first_window"),
                    F.col("last").cast("int").alias("last_window"), F.col("n_rows").alias("n_windows"),
                    F.col("highest").alias("max_energy")))


def high_energy_episodes_query(spark: SparkSession, folder: str) -> DataFrame:
    return high_energy_episodes(read_table(spark, folder, "signal_windows"), read_table(spark, folder, "source_files"))


HIGH_ENERGY_EPISODES_SQL = "WITH" + CURRENT_WINDOWS_SQL + """,
p AS (SELECT quantile_cont(spectral_energy, 0.95) AS p95 FROM current_windows WHERE label = 'normal'),
high AS (SELECT file_id, window_index, spectral_energy,
                window_index - row_number() OVER (PARTITION BY file_id ORDER BY window_index) AS run
         FROM current_windows, p WHERE label = 'normal' AND spectral_energy > p.p95)
SELECT h.file_id, f.filename, min(window_index) AS first_window, max(window_index) AS last_window,
       count(*) AS n_windows, max(spectral_energy) AS max_energy
FROM high h LEFT JOIN source_files f USING (file_id) GROUP BY h.file_id, f.filename, run
"""
