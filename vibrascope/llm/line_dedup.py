"""Remove lines that many documents share, keeping each in one document.

Line hashes are range-partitioned and sorted by document and position, newest
document first, so one streaming pass over a partition sees each line's
documents in order and holds only the line at hand. Ranges are cut inside a very
common line if need be; such lines (at most one per cut) get their totals from a
small aggregation first. What comes back per document is a compressed bitmap of
the lines to keep, never the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.session import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SPACE = " \t\n\v\f\r"


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash, document and position of every line whose key is long enough."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars:
                        keys.append(xxhash.xxh3_64_intdigest(line.encode().lower()))
                        ids.append(doc)
                        places.append(place)
            yield pa.record_batch([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()),
                                   pa.array(places, pa.int32())], ["line", "doc_id", "place"])

    return docs.mapInArrow(lines, "line long, doc_id long, place int")


def _cut_lines(ordered: DataFrame, min_documents: int) -> dict[int, int | None]:
    """Lines that lie in several partitions, with the document that keeps them
    (None if too few documents have them). There are fewer than partitions."""
    ends = ordered.groupBy(F.spark_partition_id()).agg(F.min("line").alias("low"), F.max("line").alias("high")).collect()
    # A line that fills whole partitions is the lowest of several; the one that goes on to another line is the last of them.
    ends.sort(key=lambda row: (row["low"], row["high"]))
    cut = {b["low"] for a, b in zip(ends, ends[1:]) if a["high"] == b["low"]}
    if not cut:
        return {}
    totals = ordered.where(F.col("line").isin(list(cut))).select("line", "doc_id").distinct().groupBy("line").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    return {row["line"]: row["last"] if row["documents"] >= min_documents else None for row in totals.collect()}


def _dropped_lines(ordered: DataFrame, min_documents: int, cut: dict[int, int | None]) -> DataFrame:
    """Stream the sorted lines and return (doc_id, place) of those to drop."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, keeper, last, documents = None, None, None, 0
        waiting: list[tuple[int, int]] = []
        for batch in batches:
            ids, places = [], []
            for key, doc, place in zip(*(column.to_pylist() for column in batch.columns)):
                if key != line:
                    line, keeper, last, documents = key, doc, doc, 1
                    waiting = []
                    if key in cut:
                        keeper, documents = cut[key], min_documents if cut[key] is not None else -1
                elif doc != last and documents >= 0:
                    last, documents = doc, documents + 1
                if doc == keeper or documents < 0:
                    continue
                # Held back until enough documents have shown the line.
                waiting.append((doc, place))
                if documents >= min_documents:
                    ids += [x for x, _ in waiting]
                    places += [x for _, x in waiting]
                    waiting = []
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(places, pa.int32())], ["doc_id", "place"])

    return ordered.select("line", "doc_id", "place").mapInArrow(stream, "doc_id long, place int")


def _bitmap(places: list[int]) -> bytes:
    keep = np.ones(max(places) // 8 * 8 + 8, dtype=bool)
    keep[places] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines to keep, for every document that loses some.

    ``docs`` has doc_id (long) and text (string). Lines end at ``\\n`` and are
    compared without white space at both ends and with A-Z lower-cased. A line of
    at least ``min_chars`` characters that at least ``min_documents`` documents
    hold stays only in the one with the largest doc_id, there as often as it
    occurs. Returns doc_id, n_dropped and keep: a zlib-compressed bit per line up
    to the last dropped one (0: drop). Rows that repeat a doc_id count as one
    document; null ids and texts hold no lines.
    """
    lines = _long_lines(docs.select("doc_id", "text").where("doc_id is not null and text is not null"), min_chars)
    # The order is fixed before it is cut up, so that every later pass sees the same partitions.
    newest = F.col("doc_id").desc()
    ordered = materialize(lines.repartitionByRange("line", newest).sortWithinPartitions("line", newest, "place"))
    dropped = _dropped_lines(ordered, min_documents, _cut_lines(ordered, min_documents))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_bitmap(places) for places in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(map(len, batch.column(1).to_pylist()), pa.int64()),
                                   pa.array(keep, pa.binary())], ["doc_id", "n_dropped", "keep"])

    return dropped.groupBy("doc_id").agg(F.collect_set("place").alias("places")).mapInArrow(
        bitmaps, "doc_id long, n_dropped long, keep binary")


def kept_text(text: str, keep: bytes | None) -> tuple[int, int, str]:
    """Number of lines, number of dropped lines, and the text that stays."""
    lines = text.split("\n")
    if keep is None:
        return len(lines), 0, text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    gone = set(np.flatnonzero(bits[:len(lines)] == 0).tolist())
    return len(lines), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)


def without_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines of ``keep_bitmaps`` removed from ``text``, and the
    columns n_lines (before) and n_dropped. A null text counts as one empty line."""
    keep = keep_bitmaps(docs, min_chars, min_documents).select(F.col("doc_id").alias("_doc"), F.col("keep").alias("_keep"))
    joined = docs.join(keep, F.col("doc_id") == F.col("_doc"), "left").drop("_doc", "n_lines", "n_dropped")
    schema = joined.drop("_keep").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    at, keep_at = joined.columns.index("text"), joined.columns.index("_keep")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [kept_text(text.as_py() or "", keep.as_py()) for text, keep in zip(batch.column(at), batch.column(keep_at))]
            columns = batch.columns
            columns[at] = pa.array([text for _, _, text in done], batch.schema.field(at).type)
            columns.pop(keep_at)
            yield pa.record_batch([*columns, pa.array([n for n, _, _ in done], pa.int64()),
                                   pa.array([n for _, n, _ in done], pa.int64())], schema.names)

    return joined.mapInArrow(apply, schema)


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document of ``documents`` without its shared lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
