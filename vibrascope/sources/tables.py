"""Reading the stored tables of a folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself.

    A file stream takes a plain path for a folder; a pattern may also name a
    single file, so a table stored either way can be read. A path that is a pattern
    already stays as it is.
    """
    path = path.rstrip("/")
    if any(sign in path for sign in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
