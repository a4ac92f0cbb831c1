from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import random_text, words
from vibrascope.llm.substring_dedup import without_repeated_passages

SCHEMA = "doc_id long, text string"


def brute_force(rows, size=20):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        w, gone = words(text), set()
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            if key in seen:
                gone.update(range(i, i + size))
            seen.add(key)
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


@pytest.mark.parametrize("bits, parts", [(1 << 20, 7), (1 << 12, 1)])
def test_equals_brute_force(spark, bits, parts):
    """Also with a filter so full that nearly every window is compared."""
    rng = random.Random(8)
    passages = [random_text(rng, n) for n in (19, 20, 21, 35, 300)]
    texts = [None, "", " \n", "x " * 90, "a b " * 40, "É é " * 30, passages[4], passages[4]]
    for _ in range(80):
        parts_ = [random_text(rng, rng.randrange(60)) for _ in range(3)]
        parts_.insert(1, rng.choice(passages))
        parts_.insert(3, rng.choice(passages))
        texts.append(" ".join(parts_))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert found(without_repeated_passages(docs, filter_bits=bits)) == brute_force(rows)


def test_odd_tables(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], SCHEMA).withColumn("window", F.lit("x"))
    got = without_repeated_passages(docs, filter_bits=1 << 16)
    assert sorted((r.doc_id, r.n_removed, r.text) for r in got.collect()) == [(1, 0, text), (1, 0, text), (2, 25, "")]
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA), filter_bits=1 << 16).count() == 0
