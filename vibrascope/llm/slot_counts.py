"""How often hashed items occur in a corpus, as an array of fixed size.

Items are counted in slots by the upper bits of their hash, so items that share a
slot share a count. The counts only put items into an order, rare ones first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# 8 MB of counts, whatever the size of the corpus.
SLOTS = 1 << 20
_SLICES = 256


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def slot_counts(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Occurrences in each slot of all hashes (uint64) that ``hashes`` gives for the batches of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(SLOTS, dtype=np.int64), False
        for batch in batches:
            for part in hashes(batch):
                total += np.bincount(slots(part), minlength=SLOTS)
                seen = True
        if seen:
            yield pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array(
                [part.tobytes() for part in np.split(total, _SLICES)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.record_batch([pa.array(total, pa.int32()), pa.array(
            [counts.tobytes() for counts in total.values()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    out = np.zeros((_SLICES, SLOTS // _SLICES), dtype=np.int64)
    for row in rows.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)
