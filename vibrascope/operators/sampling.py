"""Seeded, exact-size sampling and stratified splits, independent of
partitioning.

Every row gets a 60-bit key from the MD5 of ``seed:salt:id`` (the first 15
hex digits). A sample of exactly k rows is the k rows with the smallest
(key, id). To find them without ranking all rows in one task, rows are
counted per key bucket (the top 16 bits), whole buckets below the boundary
are accepted, and only the rows of the boundary bucket are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
KEY_BITS = 60


def seeded_key(seed: int, salt: str, id_col: str, *parts: Column) -> Column:
    """A repeatable 60-bit pseudo-random key of each row, from the MD5 of
    ``seed:salt[:part...]:id``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt),
                       *[p.cast("string") for p in parts], F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def smallest_per_group(df: DataFrame, key: str, tie: str, quotas: dict,
                       group: str | None = None) -> Column:
    """A predicate selecting the rows with the smallest (key, tie):
    ``quotas[g]`` of them per value g of ``group`` (``quotas[None]`` overall
    when ``group`` is None).

    Only per-bucket counts and one cut-off row per group reach the driver,
    so the selection is a plain filter: no join and no global sort.
    """
    bucket = F.shiftright(F.col(key), KEY_BITS - BUCKET_BITS)
    g = F.col(group) if group else F.lit(None).cast("string")
    rows = df.select(g.alias("_g"), bucket.alias("_b"), F.col(key), F.col(tie))
    per_group: dict = {}
    for r in rows.groupBy("_g", "_b").count().collect():
        per_group.setdefault(r["_g"], []).append((r["_b"], r["count"]))
    take_all, boundaries = [], []
    for gv, buckets in per_group.items():
        need = int(quotas.get(gv, 0))
        if need <= 0:
            continue
        cum = 0
        for b, c in sorted(buckets):
            if cum + c >= need:
                boundaries.append((gv, b, need - cum))
                break
            cum += c
        else:
            take_all.append(gv)
    selected = F.lit(False)
    for gv in take_all:
        selected = selected | g.eqNullSafe(F.lit(gv))
    if boundaries:
        at = F.lit(False)
        need_col = F.lit(None).cast("long")
        for gv, b, need in boundaries:
            here = F.col("_g").eqNullSafe(F.lit(gv)) & (F.col("_b") == F.lit(b))
            at = at | here
            need_col = F.when(here, F.lit(need)).otherwise(need_col)
        cuts = (rows.where(at).withColumn("_need", need_col)
                .withColumn("_r", F.row_number().over(
                    Window.partitionBy("_g").orderBy(key, tie)))
                .where(F.col("_r") == F.col("_need")).select("_g", key, tie).collect())
        for r in cuts:
            below = (F.col(key) < F.lit(r[key])) | (
                (F.col(key) == F.lit(r[key])) & (F.col(tie) <= F.lit(r[tie])))
            selected = selected | (g.eqNullSafe(F.lit(r["_g"])) & below)
    return selected


def seeded_sample(df: DataFrame, id_col: str, fraction: float, seed: int,
                  salt: str = "sample") -> DataFrame:
    """Exactly round(fraction·N) rows (halves to even), without replacement."""
    n = df.count()
    k = round(fraction * n)
    keyed = df.withColumn("_key", seeded_key(seed, salt, id_col))
    return keyed.where(smallest_per_group(keyed, "_key", id_col, {None: k})).drop("_key")


def split_quotas(counts: dict, fraction: float) -> dict:
    """Rows per stratum for a test share that keeps each stratum's share:
    floor(n_test·c/N) each, plus one for the largest remainders (ties by
    stratum value) until they sum to n_test = ceil(fraction·N)."""
    total = sum(counts.values())
    if total == 0:
        return {}
    n_test = math.ceil(fraction * total - 1e-12)
    base = {g: (n_test * c) // total for g, c in counts.items()}
    rest = n_test - sum(base.values())
    order = sorted(counts, key=lambda g: (-((n_test * counts[g]) % total), str(g)))
    for g in order[:rest]:
        base[g] += 1
    return base


def stratified_split(df: DataFrame, id_col: str, label_col: str, test_fraction: float,
                     seed: int, salt: str = "split") -> tuple[DataFrame, dict]:
    """Add ``split`` = 'test' or 'train', keeping each label's share.

    Returns the rows and the sizes ``{'train': n, 'test': m}``.
    """
    counts = {r[label_col]: r["count"] for r in df.groupBy(label_col).count().collect()}
    quotas = split_quotas(counts, test_fraction)
    keyed = df.withColumn("_key", seeded_key(seed, salt, id_col))
    is_test = smallest_per_group(keyed, "_key", id_col, quotas, group=label_col)
    out = (keyed.withColumn("split", F.when(is_test, "test").otherwise("train"))
           .drop("_key"))
    n_test = sum(quotas.values())
    return out, {"train": sum(counts.values()) - n_test, "test": n_test}
