"""Token counts under a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass, and
dynamic programming carries the best score and its number of pieces to each
position. Words are independent, so each distinct word is solved once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from vibrascope.llm.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Distinct words whose count a task remembers (about 100 MB).
REMEMBERED_WORDS = 600_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores; characters in no piece become one token per byte."""

    pieces: tuple[tuple[str, float], ...]

    @staticmethod
    def from_sentencepiece(path: str) -> UnigramVocabulary:
        """The pieces and scores of a SentencePiece model with byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if sum(map(model.is_byte, ids)) != 256:
            raise ValueError(f"{path} has no byte pieces for unknown characters")
        plain = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
        return UnigramVocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain))


class WordCounter(dict):
    """Number of tokens by word; a missing word is solved and remembered."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self._solve(SPACE + word)
        if len(word) < 64:
            self[word] = count
        return count

    def _solve(self, text: str) -> int:
        """Best-scoring split. Of equal scores the one whose last piece starts first
        wins: matches that end at one place come longest first, and only a better
        score replaces an earlier one."""
        score: list[float | None] = [0.0] + [None] * len(text)
        count = [0] * (len(text) + 1)
        single, unknown, done = self._single, self._unknown, 0

        def close(end: int) -> None:
            """Offer unknown characters as bytes, up to this place."""
            for at in range(done, end):
                if text[at] not in single:
                    other = score[at] + unknown
                    if score[at + 1] is None or other > score[at + 1]:
                        score[at + 1], count[at + 1] = other, count[at] + len(text[at].encode())

        for last, (length, own) in self._automaton.iter(text):
            if last > done:
                close(last)
                done = last
            start = last + 1 - length
            new = score[start] + own
            if score[last + 1] is None or new > score[last + 1]:
                score[last + 1], count[last + 1] = new, count[start] + 1
        close(len(text))
        return count[-1]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text).

    The text is split before each space, which joins the word after it, and a text
    starts as if after a space. Returns doc_id and n_tokens (long) for every row; a
    null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = WordCounter(shared.value) if counter is None else counter
            totals = []
            for text in batch.column(1):
                words = (text.as_py() or "").replace(SPACE, " ").split(" ")
                # A leading space is the one that a text starts with anyway.
                words = words[1:] if len(words) > 1 and not words[0] else words
                totals.append(sum(map(counter.__getitem__, words)) if words != [""] or text.as_py() else 0)
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every row of ``documents``, with the 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
