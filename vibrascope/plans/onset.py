"""Onset of damage: the window from which a file's energy level changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.operators.current import current_windows
from vibrascope.operators.running import DEFAULT_BUCKET, running
from vibrascope.plans.windows import CURRENT_WINDOWS_SQL
from vibrascope.session import materialize
from vibrascope.sources.tables import read_table


def energy_onset(windows: DataFrame, ledger: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """For each file the split of its windows into before and after that explains most of
    the variation of their energy; of equal splits the earliest.

    Windows without energy are passed over, and files with only one energy value are left
    out. ``explained`` is the share of the squared deviations from the file's mean that the
    two means take away. Files without a ledger row have a NULL name.
    """
    energy = F.col("spectral_energy")
    current = materialize(current_windows(windows, ["spectral_energy"]).where(energy.isNotNull())
                          .select("file_id", "window_index", "spectral_energy"))
    files = current.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.avg(energy).alias("mean"),
                                           F.min(energy).alias("low"), F.max(energy).alias("high")).where("low < high")
    # Sums of deviations from the mean stay small, so no digits are lost on long files.
    rows = materialize(current.join(files.select("file_id", "n", "mean"), "file_id").withColumn("off", energy - F.col("mean"))
                       .withColumn("one", F.lit(1)))
    squares = rows.groupBy("file_id").agg(F.sum(F.col("off") * F.col("off")).alias("squares"))
    # Splits are named by the first window after them: the sums up to it, less its own share.
    sums = running(rows, "file_id", "window_index", "off", "sum", "sum_off", bucket_size=bucket_size)
    counts = running(rows, "file_id", "window_index", "one", "sum", "place", bucket_size=bucket_size)
    n_before, before = F.col("place") - 1, F.col("sum_off") - F.col("off")
    splits = (sums.join(counts.select("file_id", "window_index", "place"), ["file_id", "window_index"]).where(n_before > 0)
              .select("file_id", "window_index", "n", "mean", n_before.alias("n_before"), before.alias("before"),
                      (before * before * F.col("n") / (n_before * (F.col("n") - n_before))).alias("gain")))
    best = splits.groupBy("file_id").agg(F.max(F.struct(
        "gain", (-F.col("window_index")).alias("_earliest"), "window_index", "n", "mean", "n_before", "before")).alias("b")).select("file_id", "b.*")
    names = ledger.groupBy("file_id").agg(F.min("filename").alias("filename"))
    n_after = F.col("n") - F.col("n_before")
    return best.join(squares, "file_id").join(names, "file_id", "left").select(
        "file_id", "filename", F.col("window_index").cast("int").alias("onset_window"),
        F.col("n_before").cast("long").alias("n_before"), n_after.cast("long").alias("n_after"),
        (F.col("mean") + F.col("before") / F.col("n_before")).alias("mean_before"),
        (F.col("mean") - F.col("before") / n_after).alias("mean_after"),
        F.least(F.col("gain") / F.col("squares"), F.lit(1.0)).alias("explained"))


def energy_onset_query(spark: SparkSession, folder: str) -> DataFrame:
    return energy_onset(read_table(spark, folder, "signal_windows"), read_table(spark, folder, "source_files"))


ENERGY_ONSET_SQL = "WITH" + CURRENT_WINDOWS_SQL + """,
e AS (SELECT file_id, window_index, spectral_energy AS x,
             row_number() OVER w - 1 AS n_before, count(*) OVER f - row_number() OVER w + 1 AS n_after,
             avg(spectral_energy) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_before,
             avg(spectral_energy) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS mean_after,
             var_pop(spectral_energy) OVER f * count(*) OVER f AS squares,
             min(spectral_energy) OVER f < max(spectral_energy) OVER f AS varied
      FROM current_windows WHERE spectral_energy IS NOT NULL
      WINDOW f AS (PARTITION BY file_id), w AS (PARTITION BY file_id ORDER BY window_index)),
g AS (SELECT *, n_before * n_after / (n_before + n_after) * (mean_after - mean_before) ** 2 AS gain
      FROM e WHERE n_before > 0 AND varied
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY gain DESC, window_index) = 1)
SELECT g.file_id, f.filename, window_index AS onset_window, n_before, n_after, mean_before, mean_after,
       least(gain / squares, 1.0) AS explained
FROM g LEFT JOIN source_files f USING (file_id)
"""
