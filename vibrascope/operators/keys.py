"""Surrogate keys: existing ledger ids, and new ids for new names.

New ids are ``max(used id) + 1 + index``, where the index numbers the new
names 0..n-1 deterministically. The index is computed without a global
single-task sort: names are hashed into buckets, only per-bucket counts go
to the driver, and names are ranked inside their own bucket.

New windows get ids above those of all other files' windows, so how large file
ids are does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INDEX_BUCKETS = 4096


def dense_index(df: DataFrame, key: str, out: str = "index") -> DataFrame:
    """Add ``out`` = 0..n-1 over the distinct-valued column ``key``; the same
    rows always get the same numbers."""
    spark: SparkSession = df.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(INDEX_BUCKETS))
    rows = df.withColumn("_bucket", bucket)
    counts = sorted((r["_bucket"], r["count"]) for r in rows.groupBy("_bucket").count().collect())
    offsets, total = [], 0
    for b, c in counts:
        offsets.append((int(b), total))
        total += int(c)
    if not offsets:
        return df.withColumn(out, F.lit(None).cast("long"))
    table = F.broadcast(spark.createDataFrame(offsets, "_bucket long, _offset long"))
    ranked = rows.join(table, "_bucket").withColumn(
        "_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    return ranked.withColumn(out, (F.col("_offset") + F.col("_r") - 1).cast("long")).drop(
        "_bucket", "_offset", "_r")


def max_used_id(ledger: DataFrame, windows: DataFrame) -> int:
    """The largest file id in the ledger or the feature table (0 if none)."""
    a = ledger.agg(F.max("file_id")).first()[0]
    b = windows.agg(F.max("file_id")).first()[0]
    return max([v for v in (a, b) if v is not None], default=0)


def assign_keys(names: DataFrame, ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per name: its smallest ledger file id (``is_new`` false), or
    a new id above every id in use (``is_new`` true)."""
    existing = ledger.groupBy("filename").agg(F.min("file_id").alias("file_id"))
    known = names.select("filename").distinct().join(existing, "filename", "left")
    old = known.where(F.col("file_id").isNotNull()).withColumn("is_new", F.lit(False))
    new = known.where(F.col("file_id").isNull()).drop("file_id")
    base = max_used_id(ledger, windows)
    new = dense_index(new, "filename", "_i").select(
        "filename", (F.lit(base + 1) + F.col("_i")).alias("file_id"), F.lit(True).alias("is_new"))
    return old.select("filename", F.col("file_id").cast("long"), "is_new").unionByName(new)


def number_windows(new: DataFrame, windows: DataFrame, files: DataFrame) -> DataFrame:
    """``new`` with a ``window_id`` that no window of another file has.

    ``new`` (unique in file_id, window_index) replaces all ``windows`` of ``files`` (distinct
    file_id). As only the windows that stay count, the same replacement gives the same ids again.
    """
    highest = windows.join(files, "file_id", "left_anti").agg(F.max("window_id")).first()[0] or 0
    places = dense_index(files, "file_id", "_place")
    number = F.lit(highest + 1) + F.col("window_index").cast("long") * F.lit(files.count()) + F.col("_place")
    return new.join(places, "file_id").withColumn("window_id", number.cast("long")).drop("_place")
