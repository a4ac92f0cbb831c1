"""Previous-row values within a group, without one task per group.

``lag`` over ``Window.partitionBy(group)`` sends a whole group to one task,
so one recording holding a third of all windows would hold a third of the
work. Here rows are cut into buckets of consecutive order values; the lag is
taken inside each bucket, and the first row of a bucket takes the last value
of the nearest earlier non-empty bucket, found on a table of one row per
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def previous_value(df: DataFrame, group: str, order: str, value: str,
                   out: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out`` = ``value`` of the row with the next smaller ``order``.

    ``order`` must be unique within ``group`` and non-negative; the first row
    of a group gets NULL.
    """
    b = F.floor(F.col(order) / F.lit(bucket_size))
    rows = df.withColumn("_bucket", b)
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(order)
    rows = rows.withColumn(out, F.lag(value).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1)

    # One row per non-empty bucket with its last value; the previous bucket
    # is found with a lag over this much smaller table.
    last = (rows.groupBy(group, "_bucket")
            .agg(F.max_by(F.col(value), F.col(order)).alias("_last")))
    per_group = Window.partitionBy(group).orderBy("_bucket")
    carry = last.select(
        group, "_bucket", F.lag("_last").over(per_group).alias("_carry"))

    joined = rows.join(carry, [group, "_bucket"], "left")
    return joined.select(
        *[c for c in df.columns],
        F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)).alias(out))
