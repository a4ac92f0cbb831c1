from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import edited, random_text, words
from vibrascope.llm import ngram_join
from vibrascope.llm.ngram_join import near_duplicate_components

SCHEMA = "doc_id long, text string"


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    low = {d: d for d in sets}

    def root(d):
        while low[d] != d:
            d = low[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def corpus(seed):
    rng = random.Random(seed)
    texts = [None, "", "  \n\t", "one", "ONE", "one two", "a b c d e", "A b c d e", "é É é É é É é", "x " * 500]
    common = random_text(rng, 30)
    for size in (6, 8, 12, 20, 40, 150, 150):
        base = random_text(rng, size)
        texts += [base, base.upper()]
        texts += [edited(rng, base, rng.randrange(1, 2 + size // 15)) for _ in range(12)]
        texts += [common + " " + random_text(rng, size // 3) for _ in range(8)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, small", [(1, None), (2, 0), (3, 30)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, seed, small):
    """With the cost-based boundary, and with inverted lists or subsets forced."""
    if small is not None:
        monkeypatch.setattr(ngram_join, "_small_limit", lambda *_: small)
    rows = corpus(seed)
    assert found(near_duplicate_components(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_split_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LIST_ROWS", 3)
    rng = random.Random(5)
    base = random_text(rng, 60)
    rows = list(enumerate([edited(rng, base, rng.randrange(4)) for _ in range(60)]))
    assert found(near_duplicate_components(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_odd_tables(spark):
    empty = near_duplicate_components(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id"] and empty.count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    more = spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("x")).withColumn("key", F.lit(0))
    assert sorted(map(tuple, near_duplicate_components(more).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_similar_but_unlinked_documents_are_not_paired(spark):
    """2,000 texts that share most of their words, none linked: no step has a row for every pair."""
    rng = random.Random(6)
    common = random_text(rng, 50)
    rows = [(doc, common + random_text(rng, 20)) for doc in range(2000)]
    connected = []
    original = ngram_join._connected

    def counted(*args):
        pairs = original(*args)
        connected.append(pairs.count())
        return pairs

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngram_join, "_connected", counted)
        result = near_duplicate_components(spark.createDataFrame(rows, SCHEMA))
        assert result.where("doc_id <> component_id").count() == 0
    assert connected[0] < 70 * len(rows)
