"""Remove passages that already occur earlier in the corpus.

A passage is a run of words; a window of W words is a repeat if the same words
also start earlier, and repeats that overlap form one maximal passage. Every text
is cut into fixed blocks of half a window, so that each window holds at least one
whole block. The blocks are indexed, every rolling half-window of every text
probes the index, and only windows around a hit go on to the exact comparison.
The index is a bit filter of fixed size: false hits cost time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.llm.words import WordBlock, hash_words, mix, text_blocks, window_hashes

WINDOW_WORDS = 20
# 32 MB; keep at least 16 bits for every block of the corpus, or most windows are compared.
FILTER_BITS = 1 << 28
_SLICES = 64
_HASHES = 4


def _bits(hashes: np.ndarray, slice_bits: int) -> Iterator[np.ndarray]:
    """The bit places of each hash within its slice of the filter."""
    step = mix(hashes)
    for k in range(_HASHES):
        yield (((hashes + np.uint64(k) * step) & np.uint64(0xFFFFFFFF)) % np.uint64(slice_bits)).astype(np.int64)


def _slice_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _found(filter_bytes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are (almost surely) in the filter."""
    slice_bits = len(filter_bytes) * 8 // _SLICES
    base = _slice_of(hashes) * slice_bits
    out = np.ones(len(hashes), dtype=bool)
    for place in _bits(hashes, slice_bits):
        place += base
        out &= (filter_bytes[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
    return out


def _packed(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """One row per filter slice with its hashes."""
    every = np.sort(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    ends = np.searchsorted(_slice_of(every), np.arange(_SLICES + 1))
    return pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array(
        [every[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["slice", "hashes"])


def _build_filters(packed: DataFrame, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A filter of all hashes and one of those that occur more than once."""
    slice_bits = filter_bits // _SLICES

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, more = slices.setdefault(part, (np.zeros(slice_bits, bool), np.zeros(slice_bits, bool)))
                hashes, counts = np.unique(np.frombuffer(data.as_buffer(), np.uint64), return_counts=True)
                places = list(_bits(hashes, slice_bits))
                again = (counts > 1) | np.logical_and.reduce([once[place] for place in places])
                for place in places:
                    once[place] = True
                    more[place[again]] = True
        yield pa.record_batch([pa.array(slices, pa.int32()), *(
            pa.array([np.packbits(bits[k]).tobytes() for bits in slices.values()], pa.binary()) for k in (0, 1))],
            ["slice", "once", "more"])

    out = np.zeros((2, _SLICES, slice_bits // 8), dtype=np.uint8)
    for row in packed.repartition(_SLICES, "slice").mapInArrow(build, "slice int, once binary, more binary").toLocalIterator():
        out[0, row["slice"]] = np.frombuffer(row["once"], np.uint8)
        out[1, row["slice"]] = np.frombuffer(row["more"], np.uint8)
    return out[0].reshape(-1), out[1].reshape(-1)


def _half_windows(texts: pa.Array, half: int) -> Iterator[tuple[int, int, WordBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with the hash of every half window and whether a fixed block starts there."""
    for low, high in text_blocks(texts):
        words = hash_words(texts[low:high])
        hashes, first = window_hashes(words, half)
        place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
        yield low, high, words, hashes, first, place % half == 0


def _repeated_windows(docs: DataFrame, size: int, filter_bits: int) -> DataFrame:
    """(doc_id, start) of every window whose words also start earlier."""
    half = (size + 1) // 2
    texts, schema = docs.select("text"), "slice int, hashes binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed([hashes[fixed] for _, _, _, hashes, _, fixed in _half_windows(batch.column(0), half)])

    index, repeated = _build_filters(texts.mapInArrow(blocks, schema), filter_bits)
    sc = docs.sparkSession.sparkContext
    shared_index = sc.broadcast(index)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for _, _, _, hashes, _, fixed in _half_windows(batch.column(0), half):
                rolling = hashes[~fixed]
                hits.append(rolling[_found(shared_index.value, rolling)])
            yield _packed(hits)

    hit, _ = _build_filters(texts.mapInArrow(probes, schema), filter_bits)
    shared_hits = sc.broadcast(hit | repeated)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            keys, owners, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for low, high, words, hashes, first, _ in _half_windows(batch.column(1), half):
                total = np.concatenate(([0], np.cumsum(_found(shared_hits.value, hashes))))
                full, full_first = window_hashes(words, size)
                counts = np.diff(full_first)
                start = np.arange(len(full)) - np.repeat(full_first[:-1], counts)
                at = start + np.repeat(first[:-1], counts)
                near = total[at + size - half + 1] > total[at]
                keys.append(full[near])
                owners.append(np.repeat(ids[low:high], counts)[near])
                starts.append(start[near])
            key, doc, start = map(np.concatenate, (keys, owners, starts))
            # Of equal windows in this batch only the first is compared with other batches.
            order = np.lexsort((start, doc, key))
            key, doc, start = key[order], doc[order], start[order]
            new = np.ones(len(key), dtype=bool)
            new[1:] = key[1:] != key[:-1]
            lead = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (doc != doc[lead]) | (start != start[lead])
            key = np.where(later, mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64)), key)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
                                   pa.array(later)], ["window", "doc_id", "start", "later"])

    windows = docs.select("doc_id", "text").mapInArrow(extend, "window long, doc_id long, start int, later boolean")
    rank = F.dense_rank().over(Window.partitionBy("later", "window").orderBy("doc_id", "start"))
    return windows.withColumn("rank", rank).where("later or rank > 1").select("doc_id", "start")


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                              filter_bits: int = FILTER_BITS) -> DataFrame:
    """Remove every word that lies in a repeated window.

    ``docs`` has doc_id (long) and text (string); other columns are ignored. Words
    are split at ASCII white space and compared as they are. A window of
    ``window_words`` words of one document is repeated if the same words also start
    in a document with a smaller doc_id, or earlier in the same one. Returns doc_id,
    n_words, n_removed and text (the remaining words, joined by one space; empty for
    a null text). Rows that repeat a doc_id count as one document; rows without one
    are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    starts = _repeated_windows(docs, window_words, filter_bits).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, own in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if own.is_valid:
                    start = own.values.to_numpy()
                    edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(
                        start + window_words, minlength=len(words) + 1)
                    kept = np.flatnonzero(np.cumsum(edges)[:len(words)] == 0)
                    words = [words[i] for i in kept.tolist()]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(starts, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def substring_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document of ``documents`` without its repeated passages."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
