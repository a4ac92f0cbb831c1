"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibrascope.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Attach to each (node, other) link the smallest node among the node and its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(smallest, "node").withColumn("low", F.least("node", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    return _toward_smallest(both).where("other > node and other <> low").select(
        F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _toward_smallest(links)
    moved = near.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(near.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two long columns, in any direction and with repeats; links of
    a node with itself or with null are ignored. Returns (node, component), where
    the component is its smallest node, for every node that is not its own
    component. Links stay distributed: a round groups them by node, with partial
    aggregation before the shuffle, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        "node <> other").distinct()
    links = materialize(links)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
        links = materialize(_small_star(_large_star(links)))
