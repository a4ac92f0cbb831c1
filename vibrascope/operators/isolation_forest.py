"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Fitting: a pool of up to trees·ψ training rows is drawn with seeded keys;
each tree then draws its own ψ rows from the pool (the smallest keys of
``seed:tree:id``), and the rows of each tree are grown into a tree in one
``applyInPandas`` group of at most ψ rows. Every random choice of a node
comes from a generator seeded with (seed, tree, node), so the forest does
not depend on partitioning. The node table is at most trees·(2ψ-1) rows.

Scoring: the node table is small and bounded, so it is shipped to the tasks
with the function; each Arrow batch of rows walks all trees at once with
NumPy. Path length = leaf depth + c(leaf rows), score = 2^(-mean / c(ψ)).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vibrascope.operators.sampling import seeded_key, smallest_per_group

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("split_value", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])


def average_path(m):
    """c(m): mean path length of an unsuccessful search among m rows."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _grower(feature_names: list[str], max_depth: int, seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree_id"].iloc[0])
        x = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
        out = []
        stack = [(np.arange(len(x)), 0, 0)]
        while stack:
            idx, node, depth = stack.pop()
            rows = x[idx]
            feature, split = None, None
            if len(idx) > 1 and depth < max_depth:
                lo, hi = rows.min(axis=0), rows.max(axis=0)
                free = np.flatnonzero(hi > lo)
                if free.size:
                    rng = np.random.default_rng([seed, tree, node])
                    f = int(free[rng.integers(free.size)])
                    split = float(rng.uniform(lo[f], hi[f]))
                    if split <= lo[f]:
                        split = float((lo[f] + hi[f]) / 2.0)
                    feature = feature_names[f]
                    left = rows[:, f] < split
                    stack.append((idx[~left], 2 * node + 2, depth + 1))
                    stack.append((idx[left], 2 * node + 1, depth + 1))
            out.append((tree, node, depth, feature, split, len(idx)))
        return pd.DataFrame(out, columns=["tree_id", "node_id", "depth", "feature",
                                          "split_value", "n_rows"])
    return grow


def fit_forest(train: DataFrame, id_col: str, features: list[str], n_trees: int = 100,
               max_samples: int = 256, seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest on ``train`` (rows without NULL features).

    Returns the node table and ψ, the rows per tree.
    """
    n = train.count()
    psi = min(max_samples, n)
    spark = train.sparkSession
    if psi == 0:
        return spark.createDataFrame([], NODE_SCHEMA), 0
    rows = train.select(F.col(id_col).alias("_id"),
                        F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
    pool_size = n_trees * psi
    if pool_size < n:
        keyed = rows.withColumn("_key", seeded_key(seed, "pool", "_id"))
        rows = keyed.where(smallest_per_group(keyed, "_key", "_id", {None: pool_size})).drop("_key")
    # The pool holds at most trees·ψ rows, so each tree ranks a bounded set.
    per_tree = rows.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    key = seeded_key(seed, "tree", "_id", F.col("tree_id"))
    drawn = (per_tree.withColumn("_k", key)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("tree_id").orderBy("_k", "_id")))
             .where(F.col("_r") <= psi).select("tree_id", "features"))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    nodes = drawn.groupBy("tree_id").applyInPandas(
        _grower(features, max_depth, seed), NODE_SCHEMA)
    return nodes, psi


class Forest:
    """The node table in flat arrays, indexed by tree and node id."""

    def __init__(self, nodes: list, features: list[str], psi: int):
        self.psi = psi
        self.n_trees = 1 + max((r["tree_id"] for r in nodes), default=-1)
        width = 1 + max((r["node_id"] for r in nodes), default=0)
        self.feature = np.full((self.n_trees, width), -1, dtype=np.int64)
        self.split = np.zeros((self.n_trees, width))
        self.depth = np.zeros((self.n_trees, width))
        self.size = np.zeros((self.n_trees, width))
        index = {name: i for i, name in enumerate(features)}
        for r in nodes:
            t, v = r["tree_id"], r["node_id"]
            self.depth[t, v] = r["depth"]
            self.size[t, v] = r["n_rows"]
            if r["feature"] is not None:
                self.feature[t, v] = index[r["feature"]]
                self.split[t, v] = r["split_value"]
        self.leaf_path = self.depth + average_path(self.size)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1] of the rows of ``x``."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(self.n_trees):
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                f = self.feature[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows[inner], f[inner]]
                go_left = value < self.split[t, node[inner]]
                node[inner] = np.where(go_left, 2 * node[inner] + 1, 2 * node[inner] + 2)
            total += self.leaf_path[t, node]
        mean = total / max(self.n_trees, 1)
        c = float(average_path([self.psi])[0]) or 1.0
        return np.power(2.0, -mean / c)


def load_forest(nodes: DataFrame, features: list[str], psi: int) -> Forest:
    """Bring the (bounded) node table to the driver as a ``Forest``."""
    return Forest([r.asDict() for r in nodes.collect()], features, psi)


def score_rows(df: DataFrame, forest: Forest, features: list[str],
               out: str = "score") -> DataFrame:
    """Add the anomaly score of each row (features must be non-NULL)."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])
    names = df.columns

    def task(batches):
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for f in features]) if batch.num_rows else np.zeros((0, len(features)))
            s = forest.scores(x) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(s, pa.float64())],
                names=names + [out])

    return df.mapInArrow(task, schema)
