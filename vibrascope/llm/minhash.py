"""Near-duplicate documents by MinHash: an inverted join on signature coordinates.

Each distinct set of word shingles gets a signature of SIGNATURE minimum hashes.
Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, so linked sets agree in at least MATCHES of them (see ``least_matches``).

* Sets are posted under coordinate-value pairs. In one global order of these pairs,
  rare ones first, a prefix of SIGNATURE - MATCHES + 1 of them is enough: two sets
  with MATCHES pairs in common share one of their prefixes. Values that very many
  sets have are thereby hardly ever posted.
* In each list the collisions of the signatures are counted, and a set is skipped as
  soon as the coordinates left cannot bring it to the threshold.
* What the lists connect is compared on whole sets, so every link returned is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.components import connected_components
from vibrascope.llm.set_links import components_by, set_components, shingle_rows
from vibrascope.llm.slot_counts import slot_counts, slots
from vibrascope.llm.tables import read_table, with_columns_of
from vibrascope.llm.words import mix, shingle_sets
from vibrascope.session import materialize

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
SIGNATURE = 48
# Chance that two sets just similar enough agree in fewer coordinates than asked for.
MISSED = 1e-9
# Coordinates that are compared before sets are skipped.
EARLY = 36
# Members of a list that are compared with each other. All members of a longer list count
# as connected, which leaves more to the comparison of whole sets and loses nothing.
LIST_DOCS = 50_000
_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """The most coordinates that sets of this similarity agree in with a chance of 1 - MISSED."""
    share, total = percent / 100, 0.0
    for matches in range(SIGNATURE + 1):
        total += comb(SIGNATURE, matches) * share**matches * (1 - share) ** (SIGNATURE - matches)
        if total > MISSED:
            return max(matches, 1)
    return SIGNATURE


def signature(elements: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the elements of a set."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(elements), 4096):
        least = np.minimum(least, (elements[low:low + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(column: pa.Array) -> np.ndarray:
    """A binary column of signatures as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SIGNATURE)


def _posted(signatures: np.ndarray) -> np.ndarray:
    """A hash of every coordinate-value pair."""
    return mix((signatures.astype(np.uint64) << np.uint64(8)) + np.arange(SIGNATURE, dtype=np.uint64))


def _colliding(signatures: np.ndarray, matches: int):
    def near(i: int, left: np.ndarray) -> np.ndarray:
        found = (signatures[left, :EARLY] == signatures[i, :EARLY]).sum(axis=1)
        able = found >= matches - (SIGNATURE - EARLY)
        left, found = left[able], found[able]
        return left[found + (signatures[left, EARLY:] == signatures[i, EARLY:]).sum(axis=1) >= matches]

    return near


def collisions(keys: np.ndarray, ids: np.ndarray, signatures: np.ndarray, matches: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (id, other) that connect what collides in whole lists (equal, adjacent ``keys``)."""
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    length = np.diff(np.concatenate((start, [len(keys)])))
    leader = np.repeat(start, length)
    with_leader = (signatures == signatures[leader]).sum(axis=1) >= matches
    found, others = [ids[with_leader]], [ids[leader[with_leader]]]
    # Members that do not collide with the first of their list may do so with each other.
    apart = np.add.reduceat(~with_leader, start)
    for low, n in zip(start[(apart > 0) & (length > 2)], length[(apart > 0) & (length > 2)]):
        root = components_by(n, _colliding(signatures[low:low + n], matches))
        found.append(ids[low:low + n])
        others.append(ids[low + root])
    found, others = np.concatenate(found), np.concatenate(others)
    return found[found != others], others[found != others]


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, other) pairs that connect all sets whose signatures collide often enough."""
    matches = least_matches(percent)
    prefix = SIGNATURE - matches + 1
    counts = classes.sparkSession.sparkContext.broadcast(
        slot_counts(classes.select("signature"), lambda batch: iter([_posted(_signatures(batch.column(0))).reshape(-1)])))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = _signatures(batch.column(1))
            pairs = _posted(signatures)
            order = np.lexsort((pairs, counts.value[slots(pairs)]))[:, :prefix]
            # One byte of each value is enough to count collisions: it can only add some.
            marks = np.repeat(signatures.astype(np.uint8), prefix, axis=0)
            yield pa.record_batch(
                [pa.array(np.take_along_axis(pairs, order, axis=1).reshape(-1).view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(), prefix)),
                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(SIGNATURE), len(marks), [None, pa.py_buffer(marks.tobytes())]).cast(pa.binary())],
                ["key", "doc_id", "marks"])

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, marks = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8)
        long_list = None

        def links(found: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(found), pa.array(others)], ["doc_id", "other"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            ids = np.concatenate((ids, batch.column(1).to_numpy()))
            marks = np.concatenate((marks, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SIGNATURE)))
            if long_list == keys[0]:
                rest = int(np.argmax(keys != keys[0])) or len(keys)
                yield links(ids[1:rest], np.repeat(ids[:1], rest - 1))
                low = rest if rest < len(keys) else 0
                keys, ids, marks = (x[low:] if low else x[:1] for x in (keys, ids, marks))
            border = int(np.searchsorted(keys, keys[-1]))
            if border:
                yield links(*collisions(keys[:border], ids[:border], marks[:border], matches))
                keys, ids, marks = keys[border:], ids[border:], marks[border:]
            if len(keys) > LIST_DOCS:
                long_list = keys[0]
                yield links(ids[1:], np.repeat(ids[:1], len(ids) - 1))
                keys, ids, marks = keys[:1], ids[:1], marks[:1]
        if len(keys) > 1:
            yield links(*collisions(keys, ids, marks, matches))

    posted = classes.select("first_copy", "signature").mapInArrow(post, "key long, doc_id long, marks binary")
    return posted.repartition("key").sortWithinPartitions("key").mapInArrow(collide, "doc_id long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    ``docs`` has doc_id (long) and text (string); other columns are ignored. Words are
    split at ASCII white space and compared with A-Z lower-cased. Returns one row per row
    of ``docs`` with an id: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id of its group) and kept (whether it is that document). A text without words has
    no shingles and is its own group; one with fewer than ``shingle_words`` words has one
    shingle. Rows that repeat a doc_id must have the same text and count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, signatures = [], [], [], []
            for own in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(own))
                a.append(int(mix(own).sum().view(np.int64)))
                b.append(int(mix(own * own).sum().view(np.int64)))
                signatures.append(signature(own).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                   pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "mark_a", "mark_b", "signature"])

    signed = materialize(docs.mapInArrow(sign, "doc_id long, n_shingles long, mark_a long, mark_b long, signature binary"))
    same = ["n_shingles", "mark_a", "mark_b"]
    # Copies have equal sets; the first of them stands for all.
    classes = materialize(signed.where("n_shingles > 0").groupBy(*same, "signature").agg(
        F.min("doc_id").alias("first_copy"), F.count("*").alias("copies")))
    connected = materialize(connected_components(_candidates(classes, percent)))
    members = materialize(connected.select(F.col("component").alias("group"), F.col("node").alias("doc_id")).union(
        connected.select("component", "component").distinct()))
    linked = set_components(shingle_rows(with_columns_of(docs, members, "doc_id"), shingle_words), percent).withColumnRenamed("node", "first_copy")
    named = materialize(classes.join(linked, "first_copy", "left").where("copies > 1 or component is not null").select(
        *same, F.coalesce("component", "first_copy").alias("component")))
    component = F.coalesce("component", "doc_id")
    return with_columns_of(signed, named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
