"""Reading stored tables and joining with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A list of ids is sent to every executor only up to this many rows (a hash
# table of roughly 64 MB); a longer one is joined by shuffle.
BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sent(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids`` (a table of distinct, already
    materialised ids with the same column name)."""
    return rows.join(_sent(ids), key, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``ids``, those with a null key included."""
    return rows.join(_sent(ids), key, "left_anti")


def with_columns_of(rows: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``other``, a materialised table of a few numbers a row with distinct keys."""
    return rows.join(_sent(other), key, how)
