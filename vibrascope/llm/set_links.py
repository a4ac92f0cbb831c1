"""Which sets of a group are similar: exact links, without a row for every pair.

Groups of candidates are compared inside tasks. From one set, all sets linked with
it are found through the elements they share, then those linked with these, and so
on; a set that has its component is not looked at again. A large group whose members
are mostly linked thus takes few steps, and each task returns one row per set.

A group too large for one task is cut into blocks, each with the same few members of
the group beside its own. Afterwards only members outside the group's largest
component can have a link that was not seen; they are compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vibrascope.llm.components import connected_components
from vibrascope.llm.words import shingle_sets
from vibrascope.session import materialize

# Elements that one task compares at a time (about 500 MB of working memory).
TASK_ELEMENTS = 4_000_000
# Members of a large group that every one of its blocks holds.
SHARED_MEMBERS = 16


def spread(low: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions low[i] .. low[i] + length[i] - 1 of all i, one after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(low - before, length)


def components_by(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item of each item's component. ``neighbours(i, open)`` gives those of
    the items ``open`` that are linked with item i."""
    root = np.full(n, -1)
    left = np.arange(n)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        left = left[root[left] < 0]
        while queue and len(left):
            near = neighbours(queue.pop(), left)
            root[near] = start
            queue += near.tolist()
            left = left[root[left] < 0]
    return np.where(root < 0, np.arange(n), root)


def similar_sets(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The first set of each set's component. ``values`` holds the distinct elements of
    all sets one after the other; sets are linked from ``percent`` Jaccard similarity."""
    n = len(sizes)
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, element = np.unique(values, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(element, kind="stable")
    holders, held = owner[order], element[order]
    starts = np.concatenate(([0], np.cumsum(np.bincount(held))))
    n_open = n

    def linked(i: int, left: np.ndarray) -> np.ndarray:
        nonlocal holders, held, starts, n_open
        if 2 * len(left) < n_open:  # forget the sets that have their component
            is_open = np.zeros(n, bool)
            is_open[left] = True
            kept = is_open[holders]
            holders, held = holders[kept], held[kept]
            starts = np.concatenate(([0], np.cumsum(np.bincount(held, minlength=len(starts) - 1))))
            n_open = len(left)
        own = element[first[i]:first[i + 1]]
        common = np.bincount(holders[spread(starts[own], starts[own + 1] - starts[own])], minlength=n)[left]
        return left[common * (100 + percent) >= (sizes[left] + sizes[i]) * percent]

    return components_by(n, linked)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole parts (first column, in order) of together about TASK_ELEMENTS elements, or one larger part."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column(0).to_numpy()
        upto = np.concatenate(([0], np.cumsum(batch.column(2).value_lengths().to_numpy())))
        starts = np.flatnonzero(np.diff(parts)) + 1
        low = 0
        for start in ([0] if parts[0] != last else []) + starts.tolist():
            if size + upto[start] - upto[low] >= TASK_ELEMENTS:
                yield pa.Table.from_batches(held + [batch.slice(low, start - low)])
                held, size, low = [], 0, start
        held.append(batch.slice(low))
        size += upto[-1] - upto[low]
        last = parts[-1]
    if held:
        yield pa.Table.from_batches(held)


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """(doc_id, other) for every set linked with others of its ``part``; ``other`` is one of its component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            sets = table.column(2).combine_chunks()
            ids = table.column(1).to_numpy()
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            root = similar_sets(sets.flatten().to_numpy(), sizes, percent)
            other = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(ids[other]), pa.array(ids[root[other]])], ["doc_id", "other"])

    dealt = rows.select("part", "doc_id", "elements").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(compare, "doc_id long, other long")


def shingle_rows(texts: DataFrame, size: int) -> DataFrame:
    """From (group, doc_id, text) to the distinct shingles of every text, as ``set_components`` takes them."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, held = 0, []
            for row, own in enumerate(shingle_sets(batch.column(2), size)):
                held.append(own.view(np.int64))
                if row == batch.num_rows - 1 or sum(map(len, held[-64:])) > TASK_ELEMENTS // 8 or len(held) == 1024:
                    offsets = np.concatenate(([0], np.cumsum([len(x) for x in held]))).astype(np.int32)
                    yield pa.record_batch([batch.column(0)[low:row + 1], batch.column(1)[low:row + 1],
                                           pa.ListArray.from_arrays(offsets, np.concatenate(held))], ["group", "doc_id", "elements"])
                    low, held = row + 1, []

    return texts.select("group", "doc_id", "text").mapInArrow(sets, "group long, doc_id long, elements array<long>")


def set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Components of similar sets within groups.

    ``sets`` has group (long), doc_id (long) and elements (array<long>,
    distinct and not empty). Returns (node, component) as ``connected_components``.
    """
    sets = materialize(sets.select("group", "doc_id", "elements"))
    large = materialize(sets.groupBy("group").agg(F.sum(F.size("elements")).alias("total")).where(
        F.col("total") > TASK_ELEMENTS).select("group", F.ceil(F.col("total") / TASK_ELEMENTS).alias("blocks")))
    if large.isEmpty():
        return connected_components(_compare(sets.withColumn("part", F.xxhash64("group")), percent))

    split = sets.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    first = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("doc_id"), "doc_id"))
    shared = split.where("blocks > 1").select("group", "doc_id").withColumn("rank", first).where(F.col("rank") <= SHARED_MEMBERS)
    others = split.join(shared.drop("rank"), ["group", "doc_id"]).withColumn(
        "own", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> own").drop("own")
    part = F.xxhash64("group", "block")
    found = connected_components(_compare(split.unionByName(others).withColumn("part", part), percent))

    members = split.where("blocks > 1").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    main = members.groupBy("group", "component").count().groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    members = materialize(members.join(main, "group"))
    # Every block of open members meets every block of all members.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    opened = members.where("component <> main").select("group", "doc_id", "elements", F.col("block").alias("open_block"),
                                                       F.explode(every).alias("block"))
    asked = opened.select("group", "open_block").distinct()
    whole = members.join(asked, "group").select("group", "doc_id", "elements", "open_block", "block")
    pairs = opened.unionByName(whole).dropDuplicates(["group", "doc_id", "open_block", "block"])
    more = _compare(pairs.withColumn("part", F.xxhash64("group", "open_block", "block")), percent)
    return connected_components(found.union(more))
