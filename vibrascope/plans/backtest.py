"""Backtest of the high-energy alarm: each day judged by what was known before it.

The threshold is the 95th percentile of the normal windows' energy, so every day has its
own. Sorting the windows anew for each day would multiply the work by the days. Instead
each stored version of a window is one value that comes on one day and may go on a later
one. Values are cut into slices; counts by day and slice tell which slice holds a day's
percentile, and only those slices are replayed, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.session import materialize
from vibrascope.sources.tables import read_table

ALARM_QUANTILE = 0.95
# Values in a slice, about; one task replays a slice.
SLICE_VALUES = 200_000


def _changes(stored: DataFrame) -> DataFrame:
    """Energies of normal windows with the day after which each counts (+1) or no longer does (-1)."""
    newer = Window.partitionBy("file_id", "window_index").orderBy("window_id").rowsBetween(1, Window.unboundedFollowing)
    lives = stored.withColumn("until", F.min("day").over(newer)).where(
        "label = 'normal' and energy is not null and (until is null or until > day)")
    steps = F.array(F.struct(F.col("day").alias("after"), F.lit(1).alias("change")),
                    F.struct(F.col("until").alias("after"), F.lit(-1).alias("change")))
    return (lives.select("energy", F.explode(steps).alias("s")).where("s.after is not null")
            .groupBy("energy", "s.after").agg(F.sum("s.change").alias("change")))


def _replay(changes: pd.DataFrame, wanted: pd.DataFrame) -> Iterator[tuple]:
    """The value at each wanted place among the values that count on its day."""
    values, at = np.unique(changes["energy"].to_numpy(), return_inverse=True)
    order = np.argsort(changes["after"].to_numpy(), kind="stable")
    after, at, change = changes["after"].to_numpy()[order], at[order], changes["change"].to_numpy()[order]
    counts, done = np.zeros(len(values), np.int64), 0
    for day, places in wanted.sort_values("day").groupby("day"):
        upto = np.searchsorted(after, day)
        np.add.at(counts, at[done:upto], change[done:upto])
        done, total = upto, np.cumsum(counts)
        for place, rank in zip(places["place"], places["rank"]):
            yield day, rank, values[np.searchsorted(total, place)]


def daily_thresholds(stored: DataFrame, quantile: float = ALARM_QUANTILE, slice_values: int = SLICE_VALUES) -> DataFrame:
    """(day, threshold) for every day with a stored window that has normal energies before it.

    ``stored`` has one row per window_id: window_id, file_id, window_index, day, label, energy.
    """
    changes = materialize(_changes(stored))
    slices = changes.count() // slice_values + 1
    cuts = changes.agg(F.percentile_approx("energy", F.array(*(F.lit(k / slices) for k in range(1, slices))), F.lit(10 * slices))
                       ).first()[0] if slices > 1 else []
    # At least one cut is needed, so 0 always is one.
    splits = [-np.inf, *sorted({0.0, *(c for c in cuts or [] if np.isfinite(c))}), np.inf]
    # NaN gets a slice of its own after all numbers, which is also its place in the order.
    sliced = materialize(Bucketizer(splits=splits, inputCol="energy", outputCol="slice", handleInvalid="keep").transform(changes)
                         .select(F.col("slice").cast("int").alias("slice"), "energy", F.unix_date("after").alias("after"), "change"))
    days = stored.select(F.unix_date("day").alias("at")).distinct()
    asked = days.select(F.explode(F.sequence(F.lit(0), F.lit(len(splits) - 1))).alias("slice"), "at", F.lit(0).alias("change"), F.lit(True).alias("asked"))
    steps = sliced.groupBy("slice", F.col("after").alias("at")).agg(F.sum("change").alias("change")).withColumn("asked", F.lit(False))
    # A day's question comes before its changes, which only count from the next day on.
    before = Window.partitionBy("slice").orderBy("at", F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    held = asked.unionByName(steps).withColumn("held", F.sum("change").over(before)).where("asked")
    by_day = Window.partitionBy("at")
    held = held.withColumn("upto", F.sum("held").over(by_day.orderBy("slice"))).withColumn("n", F.sum("held").over(by_day)).where("n > 0")
    spot = 1 + F.lit(quantile) * (F.col("n") - 1)
    below = F.col("upto") - F.col("held")
    wanted = materialize(held.withColumn("spot", spot).select(
        "slice", F.col("at").alias("day"), "spot", below.alias("below"), "upto",
        F.explode(F.array_distinct(F.array(F.floor("spot"), F.ceil("spot")))).alias("rank"))
        .where("below < rank and rank <= upto").withColumn("place", F.col("rank") - F.col("below")))

    def replay(own: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_replay(own, places) if len(places) else [], columns=["day", "rank", "value"])

    needed = sliced.join(F.broadcast(wanted.select("slice").distinct()), "slice", "left_semi")
    found = needed.groupBy("slice").cogroup(wanted.groupBy("slice")).applyInPandas(replay, "day int, rank long, value double")
    low, high, share = F.min_by("value", "rank"), F.max_by("value", "rank"), F.first("spot") - F.min("rank")
    return found.join(wanted.select("day", "rank", "spot"), ["day", "rank"]).groupBy("day").agg(
        F.when(F.count(F.lit(1)) == 1, low).otherwise(low + share * (high - low)).alias("threshold")).select(
        F.date_from_unix_date("day").alias("day"), "threshold")


def alarm_backtest(windows: DataFrame, quantile: float = ALARM_QUANTILE, slice_values: int = SLICE_VALUES) -> DataFrame:
    """Normal and fault windows of each day, and how many of them that day's threshold flags.

    Windows count on the day they were stored, also if a later version replaced them.
    Threshold and alarms are NULL on days without any normal energy before them.
    """
    row = F.struct("file_id", "window_index", F.col("created_at").cast("date").alias("day"), "label", F.col("spectral_energy").alias("energy"))
    stored = materialize(windows.groupBy("window_id").agg(F.min(row).alias("r")).select("window_id", "r.*"))
    # One row a day, so the thresholds always fit a broadcast.
    judged = stored.join(F.broadcast(daily_thresholds(stored, quantile, slice_values)), "day", "left")
    measured, alarm = F.col("energy").isNotNull(), F.col("energy") > F.col("threshold")

    def count(label: str, condition):
        return F.count_if((F.col("label") == label) & measured & condition)

    known = F.col("threshold").isNotNull()
    return judged.groupBy("day", "threshold").agg(
        count("normal", F.lit(True)).alias("normal_windows"), count("fault", F.lit(True)).alias("fault_windows"),
        count("normal", alarm).alias("_normal"), count("fault", alarm).alias("_fault")).select(
        "day", "threshold", "normal_windows", "fault_windows",
        F.when(known, F.col("_normal")).alias("normal_alarms"), F.when(known, F.col("_fault")).alias("fault_alarms"))


def alarm_backtest_query(spark: SparkSession, folder: str) -> DataFrame:
    return alarm_backtest(read_table(spark, folder, "signal_windows"))


ALARM_BACKTEST_SQL = """
WITH stored AS (SELECT DISTINCT ON (window_id) *, created_at::DATE AS day FROM signal_windows),
days AS (SELECT DISTINCT day FROM stored),
known AS (SELECT d.day, s.label, s.spectral_energy FROM days d JOIN stored s ON s.day < d.day
          QUALIFY row_number() OVER (PARTITION BY d.day, file_id, window_index ORDER BY window_id DESC) = 1),
thresholds AS (SELECT day, quantile_cont(spectral_energy, 0.95) AS threshold FROM known WHERE label = 'normal' GROUP BY day)
SELECT s.day, t.threshold,
       count(*) FILTER (label = 'normal' AND spectral_energy IS NOT NULL) AS normal_windows,
       count(*) FILTER (label = 'fault' AND spectral_energy IS NOT NULL) AS fault_windows,
       CASE WHEN t.threshold IS NOT NULL THEN count(*) FILTER (label = 'normal' AND spectral_energy > t.threshold) END AS normal_alarms,
       CASE WHEN t.threshold IS NOT NULL THEN count(*) FILTER (label = 'fault' AND spectral_energy > t.threshold) END AS fault_alarms
FROM stored s LEFT JOIN thresholds t USING (day) GROUP BY s.day, t.threshold
"""
