from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from vibrascope.llm.token_counts import UnigramVocabulary, WordCounter, count_tokens

VOCABULARY = UnigramVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
# Small whole scores, so that many splits tie.
TIES = UnigramVocabulary((("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("bb", -1.0),
                          ("▁a", -3.0), ("abab", -4.0)))


def library(vocabulary):
    """The same vocabulary in the tokenizer library's own unigram model."""
    special = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    low = min(score for _, score in vocabulary.pieces)
    pieces = [(piece, low) for piece, _ in special] + list(vocabulary.pieces)
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return tokenizer


EXACT, EXACT_TIES = library(VOCABULARY), library(TIES)


def own_count(spark_free_counter, text):
    words = text.replace("▁", " ").split(" ")
    return sum(spark_free_counter[w] for w in (words[1:] if len(words) > 1 and not words[0] else words)) if text else 0


COUNTER, COUNTER_TIES = WordCounter(VOCABULARY), WordCounter(TIES)


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from(list("the and of\n\té漢😀▁")) | st.characters(exclude_categories=["Cs"])))
def test_same_count_as_the_library(text):
    assert own_count(COUNTER, text) == len(EXACT.encode(text).ids)


@settings(max_examples=500, deadline=None)
@given(st.text("ab c"))
def test_same_ties_as_the_library(text):
    assert own_count(COUNTER_TIES, text) == len(EXACT_TIES.encode(text).ids)


def test_tables(spark):
    texts = [None, "", " ", "  ", "hello world", " hello world", "x" * 20_000, "漢" * 3000, "a▁b"]
    docs = spark.createDataFrame([*enumerate(texts), (4, "hello world"), (None, "b")], "doc_id long, text string")
    got = count_tokens(docs, VOCABULARY).collect()
    assert [r.n_tokens for r in got] == [len(EXACT.encode(t or "").ids) for t in [*texts, "hello world", "b"]]
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
