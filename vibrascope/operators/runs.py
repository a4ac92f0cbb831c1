"""Runs of neighbouring rows within a group, without one task per group.

Numbering the rows of a whole group would send it to one task. Here rows are cut
into buckets of consecutive order values and joined into runs inside each bucket.
Only runs that touch a bucket's border can go on in the next bucket; at most two a
bucket are left to be joined across the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def consecutive_runs(df: DataFrame, group: str, order: str, value: str,
                     bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Longest runs of rows whose ``order`` values follow each other without a gap.

    ``order`` must be a whole number, not negative and unique within ``group``.
    Returns ``group``, first and last (of ``order``), n_rows and highest (``value``).
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_size))
    rows = df.select(group, F.col(order).alias("_at"), F.col(value).alias("_value"), bucket.alias("_bucket"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_at"))
    parts = rows.withColumn("_run", F.col("_at") - place).groupBy(group, "_bucket", "_run").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.count(F.lit(1)).alias("n_rows"),
        F.max("_value").alias("highest")).drop("_bucket", "_run")
    at_border = (F.col("first") % bucket_size == 0) | (F.col("last") % bucket_size == bucket_size - 1)
    in_group = Window.partitionBy(group).orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_group) + 1 != F.col("first"), F.lit(True)).cast("long")
    joined = (parts.where(at_border).withColumn("_begins", begins)
              .withColumn("_run", F.sum("_begins").over(in_group.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(group, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                          F.sum("n_rows").alias("n_rows"), F.max("highest").alias("highest")).drop("_run"))
    return parts.where(~at_border).unionByName(joined)
