from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import edited, random_text, words
from vibrascope.llm import minhash, set_links
from vibrascope.llm import words as hashing
from vibrascope.llm.minhash import near_duplicates

SCHEMA = "doc_id long, text string"


def brute_force(rows, size=3, percent=85):
    sets = {}
    for doc, text in rows:
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    low = {d: d for d in sets}

    def root(d):
        while low[d] != d:
            d = low[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {(d, len(sets[d]), root(d), d == root(d)) for d in ids}


def corpus(seed):
    rng = random.Random(seed)
    texts = [None, "", "  \n\t", "one", "ONE", "one two", "a b c d e", "A b c d e", "é É é É é É é", "x " * 500]
    for size in (4, 8, 14, 30, 60, 150, 150):
        base = random_text(rng, size)
        texts += [base, base.upper()] + [edited(rng, base, rng.randrange(1, 2 + size // 12)) for _ in range(15)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_pairs(spark, seed):
    rows = corpus(seed)
    assert set(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows)


def test_long_lists_and_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    """Lists of more than 20 and groups of many blocks; some members are linked only through others."""
    monkeypatch.setattr(minhash, "LIST_DOCS", 20)
    monkeypatch.setattr(set_links, "TASK_ELEMENTS", 600)
    monkeypatch.setattr(set_links, "SHARED_MEMBERS", 2)
    rng = random.Random(3)
    text, rows = random_text(rng, 60), []
    for doc in range(120):
        rows.append((doc, text if doc % 3 else edited(rng, text, rng.randrange(1, 6))))
        if doc % 10 == 9:
            text = edited(rng, text, 1)
    rng.shuffle(rows)
    assert set(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows)


def test_similar_but_unlinked_documents_give_few_rows(spark):
    """2,000 texts that share two thirds of their words: no link, and no row for a pair."""
    rng = random.Random(4)
    common = random_text(rng, 60)
    rows = [(0, doc, np.unique(next(hashing.shingle_sets(pa.array([common + random_text(rng, 30)]), 3))).view(np.int64).tolist())
            for doc in range(2000)]
    sets = spark.createDataFrame(rows, "part long, doc_id long, elements array<long>")
    assert set_links._compare(sets, 85).count() == 0


def test_odd_tables(spark):
    empty = near_duplicates(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id", "kept"] and empty.count() == 0
    rows = [(3, "a b c d", 1, "x"), (3, "a b c d", 1, "x"), (None, "a b c d", 1, "x"), (2, "A b c d", 1, None)]
    clash = spark.createDataFrame(rows, SCHEMA + ", copies long, signature string")
    assert sorted(map(tuple, near_duplicates(clash).collect())) == [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False)]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rng = random.Random(5)
    texts = pa.array([random_text(rng, 3000), "x" * 5000 + " a b c", " " * 9000 + "a b", None, "w " * 4000])
    whole = list(hashing.shingle_sets(texts, 3))
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 700)
    for a, b in zip(whole, hashing.shingle_sets(texts, 3), strict=True):
        assert np.array_equal(a, b)
