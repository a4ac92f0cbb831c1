"""Word and word-window hashes of whole Arrow text columns, vectorised with NumPy.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Hashes are 64-bit polynomial hashes of the UTF-8 bytes, the same in every task
and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in blocks of about this many bytes, so the working arrays stay
# small. A longer text is one block of its own; shingle sets take it in pieces.
BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


@dataclass
class WordBlock:
    """Words of some consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    return _powers(base, max(BLOCK_BYTES, 1 << (size - 1).bit_length()) + 1)[:size]


def _range_hash(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair of positions."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values) + 1)[:-1], out=total[1:])
    return mix((total[end] - total[start]) * powers(pow(base, -1, 2**64), len(values) + 1)[start])


def hash_words(texts: pa.Array, fold_case: bool = False) -> WordBlock:
    """The words of every text (none for a null); ``fold_case`` treats A-Z as a-z."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return _words_of(data, offsets - offsets[0], fold_case)


def _in_word(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data - np.uint8(9)) > 4)


def _words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> WordBlock:
    """The words of the texts that ``offsets`` cut the bytes ``data`` into."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _in_word(data)
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    before, after = inside[:-1], inside[1:]
    start = np.flatnonzero(after & (~before | border))
    end = np.flatnonzero(before & (~after | border))
    hashes = _range_hash((_FOLDED if fold_case else _VALUES)[data], _BYTE_BASE, start, end)
    return WordBlock(data, start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text.

    Returns (hashes, first): text ``i`` has the windows first[i]:first[i + 1],
    in order, the k-th starting at its k-th word.
    """
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return _range_hash(words.hashes, _WORD_BASE, start, start + size), first


def shingle_hashes(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``window_hashes``, but a text of fewer than ``size`` words has one
    window over all of them (and one without words has none)."""
    n_words = np.diff(words.first)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return _range_hash(words.hashes, _WORD_BASE, start, start + np.repeat(np.minimum(n_words, size), counts)), first


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about BLOCK_BYTES each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    low, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > BLOCK_BYTES:
            yield low, row
            low, held = row, 0
        held += int(size)
    if low < len(sizes):
        yield low, len(sizes)


def _long_shingles(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Shingle hashes of one long text, by pieces that overlap by ``size`` - 1 words."""
    low, length = 0, BLOCK_BYTES
    while low + length < len(data):
        gaps = np.flatnonzero(~_in_word(data[low:low + length]))
        high = low + int(gaps[-1]) if len(gaps) else low
        words = _words_of(data[low:high], np.array([0, high - low]), fold_case=True)
        if len(words.start) < 2 * size:  # very long words
            length *= 2
            continue
        yield window_hashes(words, size)[0]
        low += int(words.start[len(words.start) - size + 1]) if size > 1 else high - low
        length = BLOCK_BYTES
    words = _words_of(data[low:], np.array([0, len(data) - low]), fold_case=True)
    yield (window_hashes if low else shingle_hashes)(words, size)[0]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text in ascending order, A-Z taken as a-z.

    A null, or a text without words, has none; one of fewer than ``size`` words has
    one. Texts of any length take about 30 bytes of memory a word.
    """
    for low, high in text_blocks(texts):
        if high - low == 1 and texts[low].is_valid and len(texts[low].as_buffer()) > 2 * BLOCK_BYTES:
            yield np.unique(np.concatenate(list(_long_shingles(np.frombuffer(texts[low].as_buffer(), np.uint8), size))))
            continue
        hashes, first = shingle_hashes(hash_words(texts[low:high], fold_case=True), size)
        for i in range(high - low):
            yield np.unique(hashes[first[i]:first[i + 1]])
