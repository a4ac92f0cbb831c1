"""Exact top-k search by inner product over whole-number vectors.

Vectors are sorted by length, longest first, and cut into blocks. The longest are
searched first; a shorter one is passed over if its length cannot bring it to the
k-th best score they gave. Both sides are rotated onto the principal axes, so the first axes hold most of each product.
Within a block a candidate is skipped when its partial product, plus the
Cauchy-Schwarz bound on the remaining axes, cannot reach the k-th best score so
far; the others are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.session import materialize

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
BLOCK_VECTORS = 8192
QUERY_VECTORS = 1024
# Share of the axes in the partial products.
HEAD_SHARE = 0.5


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) of every component, without vectors that are null or
    hold a null, NaN or infinite component."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(usable).select("vec_id", value.alias("vector"))


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy() if isinstance(column, pd.Series) else column.to_numpy(zero_copy_only=False))


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Singular vectors of all vectors, strongest first (size x size)."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0)).astype(float)
                total += rows.T @ rows
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["axis", "row"])

    rows = vectors.select("vector").mapInArrow(products, "axis int, row array<double>")
    sums = rows.select("axis", F.posexplode("row").alias("other", "value")).groupBy("axis", "other").agg(F.sum("value"))
    total = np.zeros((size, size))
    for axis, other, value in sums.collect():
        total[axis, other] = value
    return np.linalg.eigh(total)[1][:, ::-1]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray,
                 top: int, least: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) of the ``top`` best vectors of a block per query.

    ``least`` has a score per query that its ``top`` best vectors reach at least.
    """
    length = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -length))
    vectors, ids, length = vectors[order], ids[order], length[order]
    asked_length = np.linalg.norm(queries.astype(float), axis=1)
    slack = 1e-9 * asked_length * length[0] + 1e-6
    # Longest vectors first: they raise the k-th best score, which shorter ones may be too short for.
    first, least, reach = slice(0, 4 * top + 1), least.astype(float), np.zeros(len(queries), int)
    for q in np.flatnonzero(asked_length * length[0] + slack >= least):
        scores = vectors[first] @ queries[q]
        scores = scores[ids[first] != query_ids[q]]
        if len(scores) >= top:
            least[q] = max(least[q], np.partition(scores, -top)[-top])
        reach[q] = np.count_nonzero(asked_length[q] * length + slack[q] >= least[q])
    able = np.flatnonzero(reach)
    if not len(able):
        return
    head = max(1, int(axes.shape[0] * HEAD_SHARE))
    turned, asked = vectors[:reach.max()] @ axes, queries[able] @ axes
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked[:, head:], axis=1)
    partial = asked[:, :head] @ turned[:, :head].T
    for row, q in enumerate(able):
        near = np.flatnonzero(partial[row, :reach[q]] + asked_rest[row] * rest[:reach[q]] + slack[q] >= least[q])
        near = near[ids[near] != query_ids[q]]
        scores = vectors[near] @ queries[q]
        for i in np.lexsort((ids[near], -scores))[:top].tolist():
            yield int(query_ids[q]), int(ids[near[i]]), int(scores[i])


def _searcher(axes: np.ndarray, top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = search_block(_matrix(queries["query"]), queries["query_id"].to_numpy(), _matrix(vectors["vector"]),
                             vectors["vec_id"].to_numpy(), axes, top, queries["least"].to_numpy()) if len(queries) and len(vectors) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    return search


def _search(vectors: DataFrame, n: int, queries: DataFrame, groups: int, axes: np.ndarray, top: int) -> DataFrame:
    """Let ``groups`` blocks of queries (vec_id, vector, least) meet blocks of the ``n`` vectors (vec_id, vector, squared)."""
    blocks = max(1, -(-n // BLOCK_VECTORS))
    sorted_ = vectors.repartitionByRange(blocks, F.col("squared").desc(), "vec_id").select(
        F.spark_partition_id().alias("block"), "vec_id", "vector")
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), F.col("vec_id").alias("query_id"),
                           F.col("vector").alias("query"), "least", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    every = sorted_.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn(
        "group", F.col("group").cast("long"))
    return asked.groupBy("group", "block").cogroup(every.groupBy("group", "block")).applyInPandas(
        _searcher(axes, top), "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for every query.

    Both tables have vec_id and vector (array<long>, products within 64 bits). Only
    vectors of equal size are compared, and none with its own vec_id. Returns
    query_id, rank (from 1), vec_id and score; of equal scores the smaller vec_id
    comes first. Blocks of queries meet blocks of vectors, and each pair of blocks
    returns at most ``top`` rows a query.
    """
    vectors = materialize(vectors.dropDuplicates(["vec_id"]).withColumn("size", F.size("vector")))
    queries = queries.dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    parts = []
    for size, n in sorted((row["size"], row["count"]) for row in vectors.where("size > 0").groupBy("size").count().collect()):
        own, asked = vectors.where(F.col("size") == size), queries.where(F.col("size") == size)
        axes = _principal_axes(own, size)
        squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        own = own.withColumn("squared", squared)
        groups = -(-asked.count() // QUERY_VECTORS)
        if not groups:
            continue
        asked = asked.withColumn("least", F.lit(float("-inf")))
        if n > BLOCK_VECTORS:
            # The longest vectors give each query a k-th best score that most shorter ones cannot reach.
            cut = own.agg(F.percentile_approx("squared", 1 - BLOCK_VECTORS / n, 10_000)).first()[0]
            longest, own = own.where(F.col("squared") > cut), own.where(F.col("squared") <= cut)
            n_longest = longest.count()
            found = materialize(_search(longest, n_longest, asked, groups, axes, top))
            parts.append(found)
            n -= n_longest
            least = found.groupBy(F.col("query_id").alias("vec_id")).agg(
                F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(top - 1)).cast("double").alias("kth"))
            asked = asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("kth", "least"))
        parts.append(_search(own, n, asked, groups, axes, top))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches in ``embeddings`` of every hundredth vector."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
