"""Exact quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every value of a group in one buffer. The
exact quantile here brackets the wanted rank with ``percentile_approx``,
counts the values below the bracket, and ranks only the distinct values inside
it, which are a small, bounded share of the rows. If the bracket misses the
rank it is widened until it is the whole range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of the bracketing sketch (rank error <= n / this).
SKETCH_ACCURACY = 100_000


def kth_values(df: DataFrame, col: str, ranks: list[int], n: int) -> dict[int, float]:
    """Values at 1-based ``ranks`` of the ``n`` non-NULL ``col`` values, ascending."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    lo_r, hi_r = min(ranks), max(ranks)
    margin = max(2, n // SKETCH_ACCURACY * 2 + 2)
    while True:
        q_lo = max(0.0, (lo_r - margin) / n)
        q_hi = min(1.0, (hi_r + margin) / n)
        if q_lo <= 0.0 and q_hi >= 1.0:
            lo = hi = None
        else:
            lo, hi = vals.agg(F.percentile_approx(
                "v", F.array(F.lit(q_lo), F.lit(q_hi)), F.lit(SKETCH_ACCURACY))).first()[0]
        cond = F.lit(True)
        if lo is not None and q_lo > 0.0:
            cond = cond & (F.col("v") >= F.lit(lo))
        if hi is not None and q_hi < 1.0:
            cond = cond & (F.col("v") <= F.lit(hi))
        below = 0
        if lo is not None and q_lo > 0.0:
            below = vals.where(F.col("v") < F.lit(lo)).count()
        inside = vals.where(cond)
        n_inside = inside.count()
        if below < lo_r and below + n_inside >= hi_r:
            # Equal values become one row with a count before they meet in one task.
            upto = F.sum("count").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
            distinct = inside.groupBy("v").count().withColumn("upto", upto)
            found = distinct.agg(*[F.min(F.when(F.col("upto") >= r - below, F.col("v"))) for r in ranks]).first()
            return {r: float(v) for r, v in zip(ranks, found)}
        margin *= 4


def exact_quantile_value(df: DataFrame, col: str, q: float) -> float | None:
    """Linearly interpolated ``q`` quantile of the non-NULL values of ``col``.

    With sorted values v1..vn, the result is the value at position
    1 + q·(n-1), interpolated between its neighbours; NULL for no values.
    ``df`` is read several times, so pass a stored or materialised one.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = 1 + q * (n - 1)
    k1, k2 = math.floor(pos), math.ceil(pos)
    got = kth_values(df, col, sorted({k1, k2}), n)
    v1, v2 = got[k1], got[k2]
    return v1 + (pos - k1) * (v2 - v1)
