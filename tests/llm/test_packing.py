from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import random_text
from vibrascope.llm import packing
from vibrascope.llm.packing import ByteTokenizer, best_fit_decreasing, byte_tokenizer, fewest_sequences, pack_documents

SCHEMA = "doc_id long, text string"
EXACT = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
OWN = ByteTokenizer(byte_tokenizer())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab'sE1é \n\t.  \x1f\u0085漢😀<|")) | st.characters(exclude_categories=["Cs"])))
def test_same_ids_as_the_tokenizer_library(text):
    for t in (text, text.replace(" ", " word"), text + "<|endoftext|>" + text):
        assert np.frombuffer(OWN.ids(t), "<u4").tolist() == EXACT.encode(t, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\u3000\t"])
def test_very_long_white_space(space):
    run = space * 1_000_000
    for text in (run, "a" + run, run + "b", "a " + run + "b <|endoftext|>" + run + " ?"):
        assert np.frombuffer(OWN.ids(text), "<u4").tolist() == EXACT.encode(text, add_special_tokens=False).ids


def check(rows, got, size):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in rows:
        ids = EXACT.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == size for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(sequences)


@pytest.mark.parametrize("partition, slack", [(50_000, 1), (40, 8)])
def test_round_trip_and_number_of_sequences(spark, monkeypatch, partition, slack):
    """In one partition, and in many far too small ones that exchange pieces."""
    monkeypatch.setattr(packing, "PARTITION_PIECES", partition)
    rng = random.Random(2)
    rows = list(enumerate([None, "", " ", "x" * 9000] + [random_text(rng, rng.randrange(1, 120)) for _ in range(400)]))
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), byte_tokenizer(), 256).collect()
    used = check(rows, got, 256)
    assert used <= fewest_sequences(np.array([r.length for r in got]), 256) + slack


def test_bound_never_exceeds_a_packing():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.choice([10, 100, 1024])
        lengths = np.array(sorted((rng.randint(1, size) for _ in range(rng.randrange(1, 80))), reverse=True))
        where, offset, left = best_fit_decreasing(lengths, size)
        assert fewest_sequences(lengths, size) <= len(left)
        assert (np.bincount(where, lengths) + left == size).all()
    # Three pieces just above a third: two fit, whatever their sum says.
    assert fewest_sequences(np.full(300, 342), 1024) == 150


def test_odd_tables(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), byte_tokenizer()).count() == 0
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], SCHEMA)
    got = pack_documents(docs, byte_tokenizer()).collect()
    assert len(got) == 3 and sorted(r.offset for r in got) == [0, 2, 4]
