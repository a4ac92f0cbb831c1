"""Hard negatives for contrastive training, by the threshold algorithm.

An anchor's positives are its best matches of the same label. For each of them the
best matches of other labels are wanted whose score lies in a window below the
positive's: close enough to be hard, not so close that the label is in doubt.

Every task sorts its vectors once along each dimension. For an anchor it reads these
lists from the end that the sign of the anchor's component favours, a stretch of all
lists at a time, and scores each vector on its first appearance. A vector not yet seen
scores at most what the current places of the lists add up to; the search ends once
that threshold is strictly below the last wanted score of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vibrascope.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
ANCHOR_EVERY = 50
# A negative scores between these shares (in percent) of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Anchors are sent to the tasks in rounds of at most this many bytes.
ROUND_BYTES = 32 << 20
# Vectors that are sorted and searched together, and the fewest worth a task of their own.
BLOCK_VECTORS = 32_768
LEAST_VECTORS = 2048
# Places of each sorted list that are read first; each further stretch is twice as long.
FIRST_PLACES = 32
_LOWEST, _HIGHEST = -(2**62), 2**62


@dataclass
class Anchors:
    """Anchors of one round and the score windows wanted for each (one row of ``low`` and ``high`` an anchor)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SortedLists:
    """A block of vectors with its sorted lists: one of all vectors for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, able: np.ndarray, low: np.ndarray, high: np.ndarray, top: int,
               best: list[list[tuple[int, int]]]) -> None:
        """Bring the ``top`` best of the vectors ``able`` in each window into ``best``: (-score, id), in order."""
        n = len(self.ids)
        # A window without its ``top`` matches still wants everything from its lower end on.
        wanted = np.array([-found[-1][0] if len(found) == top else end for found, end in zip(best, low)])
        wanted[low > high] = _HIGHEST
        falling = anchor > 0
        open_, place, step = able.copy(), 0, FIRST_PLACES
        while place < n and open_.any():
            reached = np.where(falling, self.values[n - 1 - place], self.values[place])
            if (anchor @ reached < wanted).all():
                return
            upto = min(place + step, n)
            fresh = np.zeros(n, bool)
            fresh[self.order[n - upto:n - place, falling]] = True
            fresh[self.order[place:upto, ~falling]] = True
            new = np.flatnonzero(fresh & open_)
            open_[new] = False
            scores = self.vectors[new] @ anchor
            for w in np.flatnonzero(low <= high):
                hits = np.flatnonzero((scores >= wanted[w]) & (scores <= high[w]))
                if not len(hits):
                    continue
                hits = hits[np.lexsort((self.ids[new[hits]], -scores[hits]))[:top]]
                best[w] = sorted(best[w] + list(zip((-scores[hits]).tolist(), self.ids[new[hits]].tolist())))[:top]
                if len(best[w]) == top:
                    wanted[w] = -best[w][-1][0]
            place, step = upto, 2 * step


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SortedLists]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_VECTORS:
            yield _sorted(pa.Table.from_batches(held))
            held = []
    if sum(map(len, held)):
        yield _sorted(pa.Table.from_batches(held))


def _sorted(rows: pa.Table) -> SortedLists:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return SortedLists(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)


def _best_matches(vectors: DataFrame, anchors: Anchors, same_label: bool, top: int) -> DataFrame:
    """anchor_id, part (number of the window), rank, vec_id and score of the ``top`` best vectors in each window."""
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = [[[] for _ in row] for row in asked.low]
        for block in _blocks(batches):
            for i, anchor in enumerate(asked.vectors):
                able = ((block.labels == asked.labels[i]) == same_label) & (block.ids != asked.ids[i])
                block.search(anchor, able, asked.low[i], asked.high[i], top, best[i])
        found = [(int(asked.ids[i]), w, vec_id, -score) for i, windows in enumerate(best)
                 for w, hits in enumerate(windows) for score, vec_id in hits]
        columns = zip(*found) if found else ([], [], [], [])
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                              ["anchor_id", "part", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "part").orderBy(F.col("score").desc(), "vec_id"))
    found = vectors.select("vec_id", "label", "vector").mapInArrow(search, "anchor_id long, part int, vec_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def quantize_labelled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and floor(scale * x) of every component, without rows that lack a label
    or a vector, or hold a null, NaN or infinite component."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(usable).select(
        "vec_id", F.col("label").cast("long").alias("label"), value.alias("vector"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """The best ``negatives`` hard negatives for each of an anchor's best ``positives``.

    Both tables have vec_id, label (long) and vector (array<long>, products within 57
    bits); other columns are ignored. Only vectors of equal size are compared. Rows that
    repeat a vec_id must be equal and count once. Scores are inner products; of equal
    scores the smaller vec_id comes first. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; a positive without a vector of another
    label in its window gives no row.
    """
    spark = vectors.sparkSession
    columns = ["vec_id", "label", "vector"]
    vectors = vectors.select(columns).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    vectors, parts = materialize(vectors), []
    anchors = anchors.select(columns).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    for size, n in sorted((row["size"], row["count"]) for row in vectors.groupBy("size").count().collect()):
        own, asked = vectors.where(F.col("size") == size), anchors.where(F.col("size") == size)
        tasks = max(min(spark.sparkContext.defaultParallelism, n // LEAST_VECTORS), n // (4 * BLOCK_VECTORS), 1)
        own = materialize(own.repartition(tasks, "vec_id"))
        rounds = max(1, -(-asked.count() * size * 8 // ROUND_BYTES))
        for number in range(rounds):
            rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).select(columns).toArrow()
            if not len(rows):
                continue
            ids = rows["vec_id"].to_numpy()
            group = Anchors(ids, rows["label"].to_numpy(), rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), size),
                            np.full((len(ids), 1), _LOWEST), np.full((len(ids), 1), _HIGHEST))
            matched = materialize(_best_matches(own, group, True, positives).select(
                "anchor_id", F.col("rank").alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
            # One window for each positive; those that an anchor lacks stay empty.
            group.low, group.high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
            at = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
            for row in matched.collect():
                place = at[row["anchor_id"]], row["part"] - 1
                group.low[place], group.high[place] = -(-least_percent * row["positive_score"] // 100), most_percent * row["positive_score"] // 100
            found = _best_matches(own, group, False, negatives).withColumn("part", F.col("part") + 1)
            parts.append(materialize(found.join(matched, ["anchor_id", "part"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """Hard negatives from a table of vec_id, embedding and label; anchors are the rows
    whose vec_id is divisible by ``anchor_every``."""
    vectors = quantize_labelled(embeddings)
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % anchor_every == 0))
