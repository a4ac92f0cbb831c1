"""Cutting signals into overlapping, fixed-size windows.

Window k starts at sample k·S and holds samples k·S .. k·S+W-1; there are
floor((n-W)/S)+1 windows when n >= W and none otherwise (the partial tail is
dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_window(window_size: int, stride: int) -> None:
    if window_size <= 0 or stride <= 0:
        raise ValueError(f"window size and stride must be positive, got {window_size}, {stride}")


def segment_arrays(signals: DataFrame, window_size: int, stride: int,
                   samples_col: str = "samples", keys: list[str] | None = None) -> DataFrame:
    """One row per window of array signals: ``keys``, window_index, samples.

    The window array is sliced right after the explode, in the same stage,
    so the whole signal does not travel with each window.
    """
    check_window(window_size, stride)
    keys = keys or ["filename"]
    n = F.size(F.col(samples_col))
    starts = F.when(F.col(samples_col).isNotNull() & (n >= window_size),
                    F.sequence(F.lit(0), n - window_size, F.lit(stride)))
    return (signals.select(*keys, samples_col, F.posexplode(starts).alias("window_index", "_start"))
            .select(*keys, F.col("window_index").cast("int").alias("window_index"),
                    F.slice(F.col(samples_col), F.col("_start") + 1, F.lit(window_size))
                    .alias("samples")))


def window_count(n, window_size: int, stride: int):
    """floor((n-W)/S)+1 for n >= W, else 0, as a column expression."""
    return F.when(n >= window_size,
                  F.floor((n - window_size) / stride) + 1).otherwise(0).cast("int")
