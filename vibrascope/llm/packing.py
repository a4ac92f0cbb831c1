"""Pack tokenised documents into training sequences of fixed length.

Pieces are dealt into random partitions, and each is packed best-fit decreasing:
the longest piece first, into the fullest sequence that has room. Dual feasible
functions give a lower bound on the sequences a partition needs; one that meets
its bound is certified and stays, but for its emptiest sequence. The others keep
only their full sequences. The pieces of all other sequences are exchanged: dealt
again into fewer partitions and packed anew, until one partition holds them or
nothing is gained.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.session import materialize

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
# Pieces that one task packs at a time.
PARTITION_PIECES = 50_000
# Distinct words whose ids a task remembers (about 100 MB).
REMEMBERED_WORDS = 400_000

# How the byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern has to step back over white space; runs of this length are cut out first.
LONG_RUN = 10_000
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Remembered(dict):
    """Ids of words after ``prefix``, each encoded when it is first looked up."""

    def __init__(self, prefix: str, encode: Callable[[str], bytes]):
        super().__init__()
        self._prefix, self._encode = prefix, encode

    def __missing__(self, word: str) -> bytes:
        found = self._encode(self._prefix + word)
        if len(word) < 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class ByteTokenizer:
    """Token ids of a byte-level BPE tokenizer file (``tokenizer.json``).

    Merges run in tiktoken, and the ids of frequent words are remembered.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        # The file writes bytes as characters: printable ones as themselves, the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._special = tuple(token for token in special if " " in token)
        self._first, self._later = _Remembered("", self._encode), _Remembered(" ", self._encode)

    def _encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if len(text) < LONG_RUN:
            return self._ids(text)
        out, low = [], 0
        for run in LONG_SPACE.finditer(text):
            # White space is one unit, but for the last character before other text.
            end = run.end() - (run.end() < len(text))
            out.append(self._ids(text[low:run.start()]))
            out.append(self._unsplit.encode_to_numpy(text[run.start():end]).astype("<u4").tobytes())
            low = end
        return b"".join(out) + self._ids(text[low:]) if out else self._ids(text)

    def _ids(self, text: str) -> bytes:
        # A single space always starts a new unit of the split pattern; of several, the last one does.
        if "  " in text or any(token in text for token in self._special):
            return self._encode(text)
        first, *later = text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     separator: int = SEPARATOR_ID) -> DataFrame:
    """Tokenise every text, end it with ``separator`` and cut it where it is longer than a sequence.

    ``tokenizer`` is the content of a byte-level tokenizer.json. All pieces but the
    first of a document fill a sequence. A null text has only the separator.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([separator], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or ByteTokenizer(definition.value).ids
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // sequence_tokens)):
                    length = (n - start - 1) % sequence_tokens + 1
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, _TYPES)], _NAMES)

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences of ``size`` tokens that hold pieces of these lengths.

    The largest bound over two families of dual feasible functions: one rounds
    large pieces up and drops small ones, one rounds to multiples of size / k.
    """
    count = np.bincount(lengths, minlength=size + 1)[:size + 1].astype(np.int64)
    length = np.arange(size + 1, dtype=np.int64)
    number, total = np.cumsum(count), np.cumsum(count * length)
    best = -(-total[-1] // size)
    for low in range(1, size // 2 + 1):
        large = number[-1] - number[size - low]
        best = max(best, large - (-(total[size - low] - total[low - 1]) // size))
    for k in range(1, 64):
        scaled = length * (k + 1)
        # In units of 1 / (size * k), so that all sums are whole numbers.
        value = np.where(scaled % size == 0, length * k, scaled // size * size)
        best = max(best, -(-int((count * value).sum()) // (size * k)))
    return int(best)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece (given longest first), and the room left in each sequence."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some sequence has r tokens of room
    left: list[int] = []
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = size, len(left)
            left.append(size)
        where[i], offset[i] = own, size - room
        left[own] = room - length
        if left[own]:
            by_room[left[own]].append(own)
            rooms |= 1 << left[own]
    return where, offset, np.array(left, np.int64)


def _pack_partitions(pieces: DataFrame, size: int, turn: int) -> DataFrame:
    """Pack each partition; ``open`` marks pieces that the next turn may move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_arrays([pa.array([], t) for t in _TYPES], _NAMES)])
        # The order does not depend on how rows arrive, so a repeated task gives the same sequences.
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"),
                               ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        where, offset, left = best_fit_decreasing(lengths, size)
        gap = len(left) > fewest_sequences(lengths, size) if len(left) else False
        emptiest = left.argmax() if len(left) else -1
        first = (turn << 56) | (TaskContext.get().partitionId() << 32)
        yield from table.append_column("sequence_id", pa.array(where + first)).append_column(
            "offset", pa.array(offset)).append_column(
            "open", pa.array((left[where] > 0) & (gap | (where == emptiest)))).combine_chunks().to_batches()

    return pieces.mapInArrow(pack, f"{_PIECES}, sequence_id long, offset long, open boolean")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``size`` tokens."""
    pieces = materialize(pieces)
    whole = F.col("length") == size
    done = pieces.where(whole).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    moving, before, turn = pieces.where(~whole), None, 0
    while True:
        parts = -(-moving.count() // PARTITION_PIECES)
        if not parts:
            return done
        dealt = moving.select(_NAMES).repartition(parts, F.xxhash64(F.lit(turn), "doc_id", "piece"))
        packed = materialize(_pack_partitions(dealt, size, turn))
        used = packed.select("sequence_id").distinct().count()
        if before is not None and used >= before:
            return done.unionByName(moving.drop("open"))
        done = done.unionByName(packed.where("not open").drop("open"))
        moving = packed.where("open")
        before, turn = moving.select("sequence_id").distinct().count(), turn + 1
        if parts == 1:
            # All pieces that could be exchanged have just been packed together.
            return done.unionByName(moving.drop("open"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   separator: int = SEPARATOR_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and place every token in a sequence.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit integers),
    sequence_id and offset. Sequences have no gap before or between their pieces.
    Every row of ``docs`` is packed, also those that repeat or lack a doc_id.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer, sequence_tokens, separator), sequence_tokens)


def byte_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file of a folder (default: the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), byte_tokenizer())
