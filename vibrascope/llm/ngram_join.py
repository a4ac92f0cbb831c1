"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. The join is size-aware. Shingles are put into one
global order, rare ones first, and a document is found through the head of its
set in that order, which every linked partner must share:

* small sets are indexed by all pairs of shingles of their head (fixed-size
  subsets), which few unrelated documents share,
* large sets are indexed by the single shingles of their head, and the inverted
  list of each shingle is scanned.

The set size at which one index gives way to the other is the one with the lowest
estimated cost over the whole corpus.

The index only finds candidates. The members of a list meet inside a task, which
returns the links that connect them and no row for every pair. Two are connected if
the place of the key in both sets and their sieves allow a link: a sieve holds how many
shingles fall in each of some hash ranges, and the smaller counts of two sieves add up
to at least the size of the intersection. Documents connected in this way, directly or
through others, are then compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.llm.components import connected_components
from vibrascope.llm.set_links import components_by, set_components, shingle_rows
from vibrascope.llm.slot_counts import slot_counts, slots
from vibrascope.llm.tables import read_table, with_columns_of, without_ids
from vibrascope.llm.words import mix, shingle_sets
from vibrascope.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# Sets above this size are never cheaper to find through pairs of shingles.
MOST_SMALL = 64
# A set's sieve has a range for about this many shingles, and a least number of ranges.
SIEVE_SHINGLES = 8
LEAST_RANGES = 64
# An inverted list is split into parts of about this many documents.
LIST_ROWS = 100_000
# Documents whose index entries are made at a time.
SLICE_ROWS = 1000

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _head_size(n: int, percent: int, shared: int) -> int:
    """How many shingles, rarest first, hold ``shared`` common ones with any linked set."""
    return min(n, n - (n * percent + 99) // 100 + shared)


def _sieve(hashes: np.ndarray) -> np.ndarray:
    """Shingles of one set in each of 2**k equal hash ranges."""
    bits = max(LEAST_RANGES, len(hashes) // SIEVE_SHINGLES).bit_length() - 1
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16)


def _coarse(sieves: list[bytes]) -> np.ndarray:
    """The sieves with LEAST_RANGES ranges each, as a matrix."""
    return np.stack([np.frombuffer(x, np.uint16).reshape(LEAST_RANGES, -1).sum(axis=1) for x in sieves]).astype(np.int32)


def _most_common(a: bytes, b: bytes) -> int:
    """The largest intersection that two sets with these sieves can have."""
    x, y = np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)
    ranges = min(len(x), len(y))
    return int(np.minimum(x.reshape(ranges, -1).sum(axis=1), y.reshape(ranges, -1).sum(axis=1)).sum())


def _shingle_heads(size: int, percent: int, frequencies) -> BatchMap:
    """From (doc_id, text) to each document's set size, head of its set, fingerprint (two marks) and sieve."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            sizes, marks, found, sieves = [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                order = np.argsort(counts[slots(own)], kind="stable")
                sizes.append(len(own))
                marks.append([mix(own).sum(), mix(own * own).sum()])
                found.append(own[order[:_head_size(len(own), percent, 2)]].tobytes())
                sieves.append(_sieve(own).tobytes())
            a, b = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(a), pa.array(b),
                                   pa.array(sieves, pa.binary())], ["doc_id", "n_shingles", "head", "mark_a", "mark_b", "sieve"])

    return heads


def _small_limit(heads: DataFrame, percent: int, frequencies) -> int:
    """The largest set size to index by pairs of shingles, by estimated cost:
    entries written plus, for inverted lists, the entries scanned."""

    def scan_cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        expected = counts.mean()
        cost = np.zeros((MOST_SMALL + 1, 2))
        for batch in batches:
            for n, head in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = np.frombuffer(head.as_buffer(), np.uint64)[:_head_size(n, percent, 1)]
                cost[n, 0] += len(keys) + np.maximum(counts[slots(keys)] - expected, 0).sum()
                pairs = _head_size(n, percent, 2)
                cost[n, 1] += pairs * (pairs - 1) / 2
        yield pa.record_batch([pa.array(range(MOST_SMALL + 1), pa.int64()), pa.array(cost[:, 0]), pa.array(cost[:, 1])],
                              ["n", "lists", "pairs"])

    small = heads.where(F.col("n_shingles").between(1, MOST_SMALL)).select("n_shingles", "head")
    cost = small.mapInArrow(scan_cost, "n long, lists double, pairs double").groupBy("n").agg(
        F.sum("lists").alias("lists"), F.sum("pairs").alias("pairs")).orderBy("n").collect()
    saved, best, limit = 0.0, 0.0, 0
    for row in cost:
        saved += row["lists"] - row["pairs"]
        if saved > best:
            best, limit = saved, row["n"]
    return limit


def _index_entries(heads: BatchMap, percent: int, small: int, frequencies) -> BatchMap:
    """One row per document and index key. ``spot`` holds the set size in its upper
    32 bits and the key's place in the set's order in the lower ones."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in (large.slice(low, SLICE_ROWS) for large in heads(batches) for low in range(0, len(large), SLICE_ROWS)):
            keys, lengths, places = [], [], []
            for n, head in zip(batch.column(1).to_pylist(), batch.column(2)):
                own, found, at = np.frombuffer(head.as_buffer(), np.uint64), [], []
                if n <= small and len(own) > 1:
                    i, j = np.triu_indices(len(own), 1)
                    found.append(mix(own[i] * np.uint64(0x9FB21C651E98DF25) + own[j]))
                    at.append(np.zeros(len(i), np.int32))
                # Sets just under the limit may be linked with larger ones.
                if n > small or 100 * n >= percent * (small + 1):
                    found.append(own[:_head_size(n, percent, 1)])
                    at.append(np.arange(len(found[-1]), dtype=np.int32))
                lengths.append(sum(map(len, found)))
                keys += found
                places += at
            if not keys:
                continue
            key = np.concatenate(keys)
            row = np.repeat(np.arange(len(lengths)), lengths)
            parts = (counts[slots(key)] - counts.mean()) // LIST_ROWS + 1
            parts = np.maximum(parts, 1).astype(np.int64)
            doc = batch.column(0).to_numpy()[row]
            part = (mix(doc.astype(np.uint64)) % parts.astype(np.uint64)).astype(np.int32)
            yield pa.record_batch(
                [pa.array(key.view(np.int64)), pa.array(doc),
                 pa.array((batch.column(1).to_numpy()[row] << 32) + np.concatenate(places)),
                 pa.array(np.where(parts > 1, part + 1, 0).astype(np.int32))],
                ["key", "doc_id", "spot", "part"])

    return entries


def _shared_lists(entries: DataFrame) -> DataFrame:
    """The entries of lists with several members; ``first`` is the first member of each (part of a) list."""
    in_list = Window.partitionBy("key", "part").orderBy("doc_id")
    rows = entries.withColumn("first", F.first("doc_id").over(in_list.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.lead("doc_id").over(in_list))
    return rows.where("next is not null or first <> doc_id or part > 0").drop("next")


@dataclass
class Members:
    """Members of one list or of several lists, one after the other."""

    ids: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    sieves: list[bytes]
    coarse: np.ndarray

    def linkable(self, i: int | np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the members ``others`` may be linked with member ``i`` (or each with its own)."""
        n, m = self.sizes[i], self.sizes[others]
        # No key of higher rank is shared, so the sets have at most what follows this one in common.
        most = np.minimum(n - self.places[i], m - self.places[others])
        able = (np.minimum(n, m) * 100 >= np.maximum(n, m) * percent) & (most * (100 + percent) >= (n + m) * percent)
        at = np.flatnonzero(able)
        own = np.broadcast_to(i, others.shape)[at]
        common = np.minimum(self.coarse[own], self.coarse[others[at]]).sum(axis=1)
        able[at] = common * (100 + percent) >= (self.sizes[own] + self.sizes[others[at]]) * percent
        for k in np.flatnonzero(able & (np.minimum(n, m) >= 2 * SIEVE_SHINGLES * LEAST_RANGES)):
            a = int(i if np.ndim(i) == 0 else i[k])
            both = _most_common(self.sieves[a], self.sieves[others[k]])
            able[k] = both * (100 + percent) >= (self.sizes[a] + self.sizes[others[k]]) * percent
        return able


def _connections(keys: np.ndarray, members: Members, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (id, other) that connect the linkable members of whole lists (equal, adjacent ``keys``)."""
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    length = np.diff(np.concatenate((start, [len(keys)])))
    leader, rows = np.repeat(start, length), np.arange(len(keys))
    near = (leader == rows) | members.linkable(leader, rows, percent)
    found, others = [rows[near]], [leader[near]]
    # Members that the first of their list does not connect may be linkable with each other.
    open_ = (np.add.reduceat((~near).astype(int), start) > 0) & (length > 2)
    for low, n in zip(start[open_], length[open_]):
        root = components_by(n, lambda i, left, low=low: left[members.linkable(low + i, low + left, percent)])
        found.append(np.arange(low, low + n))
        others.append(low + root)
    a, b = members.ids[np.concatenate(found)], members.ids[np.concatenate(others)]
    return a[a != b], b[a != b]


def _connected(shared: DataFrame, sieves: DataFrame, percent: int) -> DataFrame:
    """(doc_id, other) pairs that connect all members of a list that may be linked."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            spots, own = rows["spot"].to_numpy(), rows["sieve"].to_pylist()
            members = Members(rows["doc_id"].to_numpy(), spots >> 32, spots & (2**32 - 1), own, _coarse(own))
            found, others = _connections(rows["key"].to_numpy(), members, percent)
            return pa.record_batch([pa.array(found), pa.array(others)], ["doc_id", "other"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            # The last list may go on in the next batch.
            border = int(np.searchsorted(keys, keys[-1]))
            if border or (held and held[-1].column(0)[-1].as_py() != keys[-1]):
                if held or border:
                    yield links(pa.Table.from_batches([*held, batch.slice(0, border)]))
                held = []
            held.append(batch.slice(border))
        if held:
            yield links(pa.Table.from_batches(held))

    # The members of a very long list, which is split into parts, all count as connected.
    long_ = shared.where("part > 0")
    first = long_.groupBy("key").agg(F.min("first").alias("least"))
    heads = long_.select("key", "first").distinct().join(first, "key").select("first", "least")
    rows = shared.where("part = 0").select("key", "doc_id", "spot").join(sieves.dropDuplicates(["doc_id"]), "doc_id").select(
        "key", "doc_id", "spot", "sieve").repartition("key").sortWithinPartitions("key", "doc_id")
    return rows.mapInArrow(connect, "doc_id long, other long").union(long_.select("doc_id", "first")).union(heads)


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                              percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    ``docs`` has doc_id (long) and text (string); other columns are ignored. Words
    are split at ASCII white space and compared with A-Z lower-cased. Returns one
    row per row of ``docs`` with an id: doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id of its group). A text without words has no
    shingles and is its own component; one with fewer than ``shingle_words`` words
    has one shingle. Rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    frequencies = docs.sparkSession.sparkContext.broadcast(
        slot_counts(docs.select("text"), lambda batch: iter(
            [np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), shingle_words)])])))
    heads = _shingle_heads(shingle_words, percent, frequencies)
    # Heads take a third of the text's size, so those of larger sets are computed again when they are indexed.
    sizes = docs.mapInArrow(heads, "doc_id long, n_shingles long, head binary, mark_a long, mark_b long, sieve binary")
    sizes = materialize(sizes.withColumn("head", F.when(F.col("n_shingles") <= MOST_SMALL, F.col("head"))))
    small = _small_limit(sizes, percent, frequencies)
    # Copies have equal sets; only the first of them is indexed and compared.
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = materialize(sizes.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_copy"), F.count("*").alias("copies")))
    named = with_columns_of(sizes.select("doc_id", *same), classes.where("copies > 1"), same)
    others = materialize(named.where("doc_id <> first_copy").select("doc_id").distinct())

    indexed = without_ids(docs, others, "doc_id").mapInArrow(
        _index_entries(heads, percent, small, frequencies), "key long, doc_id long, spot long, part int")
    shared = materialize(_shared_lists(indexed))
    group = materialize(connected_components(_connected(shared, sizes.select("doc_id", "sieve"), percent)))
    members = materialize(group.select("node", F.col("component").alias("group")).union(
        group.select("component", "component").distinct()).withColumnRenamed("node", "doc_id"))
    linked = set_components(shingle_rows(with_columns_of(docs, members, "doc_id"), shingle_words), percent)

    found = classes.join(linked.withColumnRenamed("node", "first_copy"), "first_copy", "left").where(
        "copies > 1 or component is not null").select(*same, F.coalesce("component", "first_copy").alias("component"))
    return with_columns_of(sizes.select("doc_id", *same), materialize(found), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with only the smallest doc_id of each group of near duplicates."""
    others = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return without_ids(docs, materialize(others), "doc_id")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
