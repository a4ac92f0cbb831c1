"""Mix sources to target weights under a token budget.

Columns such as domain, language and source form a tree. The budget runs down the
tree by the weights of each node's children. A child that cannot fill its share
gives the rest to its siblings; only what a whole branch cannot fill goes to the
branches beside its parent. Each leaf then takes its documents in a seeded random
order, whole epochs first, up to its budget. Everything is a column expression,
an aggregation or a window over the small table of leaves; the texts are filtered
in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.llm.tables import BROADCAST_IDS, read_table
from vibrascope.session import materialize

SPACE = " \t\n\x0b\x0c\r"
# The seeded order of a leaf is first cut into this many ranges, so that only one of them is sorted.
RANGES = 4096

LANGUAGE_WEIGHTS = {("src", "en"): 5.0, ("src", "de"): 2.0, ("src", "fr"): 2.0, ("src", "es"): 1.0}


def count_words(text: Column) -> Column:
    """Words between ASCII white space (0 for a null)."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, r"[ \x09-\x0D]+"))).cast("long")


def _weight(path: Column, weights: Mapping[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for node, weight in weights.items() for x in (_SEPARATOR.join(node), float(weight))]
    return F.coalesce(F.element_at(F.create_map(*pairs), path), F.lit(1.0))


_SEPARATOR = "\x1f"


def _path(levels: Sequence[str]) -> Column:
    return F.concat_ws(_SEPARATOR, *(F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels))


def leaf_budgets(leaves: DataFrame, levels: int, weights: Mapping[tuple[str, ...], float], budget: float) -> DataFrame:
    """Tokens for each leaf. ``leaves`` has path (the node names, joined) and
    capacity; returns path and budget, at most the capacity."""
    upper = leaves.select("path", "capacity", F.lit("").alias("parent"), F.lit(float(budget)).alias("given"))
    for level in range(1, levels + 1):
        node = F.substring_index("path", _SEPARATOR, level)
        nodes = upper.groupBy("parent", "given", node.alias("node")).agg(F.sum("capacity").alias("room")).withColumn(
            "weight", _weight(F.col("node"), weights)).withColumn(
            "ratio", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
        # Children that fill up first come first. Each one's level is what a unit of
        # weight gets once those before it are full; the first child that has more
        # room than that sets the level for itself and all after it.
        siblings = Window.partitionBy("parent").orderBy("ratio", "node")
        every = siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        full = F.coalesce(F.sum("room").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.when(rest > 0, F.greatest(F.col("given") - full, F.lit(0.0)) / rest)).withColumn(
            "level", F.first(F.when(F.col("ratio") > F.col("level"), F.col("level")), ignorenulls=True).over(every))
        share = F.when(F.col("weight") <= 0, 0.0).otherwise(
            F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))))
        nodes = nodes.select(F.col("node").alias("parent"), share.alias("given"))
        upper = leaves.withColumn("parent", node).join(nodes, "parent")
    return upper.select("path", F.col("given").alias("budget"))


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), "doc_id")


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], share: float,
                max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Choose documents so that their tokens follow the weights.

    ``levels`` are the tree's columns from the top; a null counts as a name of its
    own. ``weights`` maps a node, given by its names from the top, to its weight among
    its siblings (default 1; 0 leaves it out). The budget is ``share`` of all tokens,
    and no document is used more than ``max_epochs`` times. ``tokens`` defaults to the
    words of ``text``. Returns the columns of ``docs`` and epoch (from 0), a document
    once per epoch it is used in. A leaf stops with the document that reaches its
    budget. Rows that repeat a doc_id are chosen together.
    """
    tokens = count_words(F.col("text")) if tokens is None else tokens
    light = materialize(docs.select("doc_id", _path(levels).alias("path"), tokens.alias("tokens")))
    supply = light.groupBy("path").agg(F.sum("tokens").cast("double").alias("supply"))
    total = supply.agg(F.sum("supply")).first()[0] or 0.0
    leaves = supply.withColumn("capacity", F.col("supply") * max_epochs)
    budgets = leaf_budgets(leaves, len(levels), weights, share * total).join(supply, "path").withColumn(
        "whole", F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0).cast("long")).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("whole") * F.col("supply"), F.lit(0.0)))
    budgets = materialize(budgets.select("path", "whole", "rest"))

    # The last epoch is a prefix of its order: find the range where it ends, then the place.
    few = budgets.count() <= BROADCAST_IDS
    small = F.broadcast if few else (lambda table: table)
    rows = light.join(small(budgets.where("rest > 0")), "path").withColumn("order", _order(seed, F.col("whole"))).withColumn(
        "range", F.shiftright("order", 64 - RANGES.bit_length() + 1))
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy("range")) - F.col("tokens")
    last = rows.groupBy("path", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest")).withColumn(
        "before", before).where("before < rest and before + tokens >= rest").select("path", "range", "before")
    within = F.sum("tokens").over(Window.partitionBy("path").orderBy("order"))
    ends = rows.join(small(last), ["path", "range"]).withColumn("until", F.col("before") + within).where(
        "until >= rest").groupBy("path").agg(F.min("order").alias("end"))
    chosen = budgets.join(ends, "path", "left").select(F.struct("path", "whole", "end").alias("_leaf"))

    joined = docs.drop("epoch").join(small(chosen), _path(levels) == F.col("_leaf.path"))
    used = F.col("_leaf.whole") + F.when(_order(seed, F.col("_leaf.whole")) <= F.col("_leaf.end"), 1).otherwise(0)
    return joined.withColumn("epoch", F.explode(F.when(used > 0, F.sequence(F.lit(0).cast("long"), used - 1)))).drop("_leaf")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add domain: the source's name without its number."""
    return docs.withColumn("domain", F.regexp_extract(F.coalesce("source", F.lit("")), "^[^0-9]*", 0))


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Half the tokens of ``documents``, mixed by language and evenly over sources, in up to two epochs."""
    docs = with_domain(read_table(spark, folder, "documents"))
    return mix_sources(docs, ["domain", "lang", "source"], LANGUAGE_WEIGHTS, share=0.5, max_epochs=2).select(
        "doc_id", "domain", "lang", "source", count_words(F.col("text")).alias("n_tokens"), "epoch")
