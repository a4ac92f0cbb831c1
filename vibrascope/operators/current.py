"""The current version of every stored window.

The feature table may hold exact copies of a row (same ``window_id``) and
older versions of a window stored again under a new id. The current window
of a ``(file_id, window_index)`` is the row with the largest ``window_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEYS = ["window_id", "file_id", "window_index"]


def current_windows(windows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(file_id, window_index)``: the one with the largest id.

    A single aggregation with a map-side partial step: copies collapse
    before the shuffle, which is keyed on the window, not the file, so a
    file with very many windows still spreads over all tasks. ``columns``
    names the value columns a caller needs (all when None); only those and
    the keys are read and shuffled.
    """
    if columns is None:
        cols = windows.columns
    else:
        cols = KEYS + [c for c in columns if c not in KEYS]
    newest = F.max_by(F.struct(*cols), F.col("window_id"))
    return (windows.groupBy("file_id", "window_index")
            .agg(newest.alias("_w"))
            .select(*[F.col("_w." + c).alias(c) for c in cols]))
