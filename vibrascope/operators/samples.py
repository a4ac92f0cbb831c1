"""Long-form samples: de-duplication and assembly of complete windows.

Gateways send packets of samples that may arrive twice, be resent later or
arrive late, and some are lost. Per (filename, sample_idx) the copy with the
earliest ``received_at`` wins; among copies with that same time the largest
amplitude wins (NaN above numbers, NULL below).

Windows are assembled in three shuffles. Copies are collapsed first, with
a map-side partial step, keyed by position, so even one packet stored a
great many times never piles up in one task. The winners are gathered into
blocks of S consecutive positions, and each block array is sent to the (at
most ceil(W/S)+1) windows it overlaps and grouped by (filename,
window_index). Keys are never a whole recording, so a recording holding a
large share of all samples still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibrascope.operators.segments import check_window


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone,
    computed from its fields, so no session time zone (and no daylight
    saving gap) is involved."""
    seconds = F.extract(F.lit("SECOND"), col)
    return (F.unix_date(col.cast("date")).cast("long") * F.lit(86_400_000_000)
            + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def _winner() -> Column:
    # The smallest of: earliest arrival, then a present amplitude, then NaN,
    # then the largest number.
    amp = F.col("amplitude")
    return F.min(F.struct(
        F.col("received_at").alias("t"), amp.isNull().alias("absent"),
        (~F.isnan(amp)).alias("number"), (-amp).alias("neg"),
        amp.alias("amplitude"), F.col("received_at").alias("received_at")))


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One row per (filename, sample_idx) with the winning copy."""
    return (samples.groupBy("filename", "sample_idx").agg(_winner().alias("_w"))
            .select("filename", "sample_idx", "_w.amplitude", "_w.received_at"))


def complete_windows(samples: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Complete windows of raw long-form samples (copies included).

    Window k covers positions kS .. kS+W-1 and is complete when each holds a
    non-NULL winning amplitude. Returns filename, window_index, samples.
    """
    check_window(window_size, stride)
    w, s = window_size, stride
    block = F.floor(F.col("sample_idx") / F.lit(s))
    parts = (samples.select("filename", "sample_idx", "amplitude", "received_at")
             .where(F.col("sample_idx") >= 0)
             .withColumn("_block", block))
    deduped = (parts.groupBy("filename", "sample_idx", "_block").agg(_winner().alias("_w"))
               .where(F.col("_w.amplitude").isNotNull()))
    blocks = deduped.groupBy("filename", "_block").agg(
        F.collect_list(F.struct(F.col("sample_idx").alias("i"),
                                F.col("_w.amplitude").alias("a"))).alias("pts"))
    # Block b overlaps windows max(0, ceil((bS-W+1)/S)) .. b.
    first = F.greatest(F.lit(0), F.ceil((F.col("_block") * s - (w - 1)) / F.lit(s)))
    targets = F.when(first <= F.col("_block"), F.sequence(first, F.col("_block")))
    fanned = blocks.select("filename", F.explode(targets).alias("window_index"), "pts")
    grouped = fanned.groupBy("filename", "window_index").agg(
        F.flatten(F.collect_list("pts")).alias("pts"))
    lo = F.col("window_index") * s
    inside = F.filter("pts", lambda p: (p["i"] >= lo) & (p["i"] < lo + w))
    return (grouped.select("filename", "window_index", inside.alias("pts"))
            .where(F.size("pts") == w)
            .select("filename", F.col("window_index").cast("int").alias("window_index"),
                    F.transform(F.array_sort("pts"), lambda p: p["a"]).alias("samples")))
