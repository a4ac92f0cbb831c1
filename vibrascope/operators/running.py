"""Running totals and extremes within a group, without one task per group.

A window over a whole group sends it to one task. Here rows are cut into buckets of
consecutive order values; each row combines what its own bucket holds with one carried
value for all the buckets before it (or after it), taken from a table of one row a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096

_AGGREGATE = {"sum": F.sum, "min": F.min, "max": F.max}


def _combined(how: str, inside: Column, carried: Column) -> Column:
    if how == "sum":
        return F.coalesce(inside + carried, inside, carried)
    return F.least(inside, carried) if how == "min" else F.greatest(inside, carried)


def running(df: DataFrame, group: str, order: str, value: str, how: str, out: str,
            backwards: bool = False, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out`` = sum, min or max of ``value`` from the group's first row up to this one,
    or from this one to the last if ``backwards``.

    ``order`` must be a whole number and unique within ``group``, and neither may be NULL;
    NULL values are passed over. ``df`` is read twice, so pass a stored or materialised one.
    """
    aggregate = _AGGREGATE[how]
    # Spark recomputes a frame that ends with the partition for every row, so the order is turned instead.
    along = F.desc if backwards else F.asc
    rows = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    carried = rows.groupBy(group, "_bucket").agg(aggregate(value).alias("_all")).select(
        group, "_bucket", aggregate("_all").over(Window.partitionBy(group).orderBy(along("_bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    inside = aggregate(value).over(Window.partitionBy(group, "_bucket").orderBy(along(order)).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_inside", inside).join(carried, [group, "_bucket"]).select(
        *df.columns, _combined(how, F.col("_inside"), F.col("_carried")).alias(out))
