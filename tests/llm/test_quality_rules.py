from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import random_text, words
from vibrascope.llm import quality_rules
from vibrascope.llm.quality_rules import judge_quality, learn_rules, text_statistics

SCHEMA = "doc_id long, text string"


def brute_force(text):
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("long_text", [quality_rules.LONG_TEXT_WORDS, 40])
def test_statistics_equal_brute_force(spark, monkeypatch, long_text):
    monkeypatch.setattr(quality_rules, "LONG_TEXT_WORDS", long_text)
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a a a", "a a a a", "a b c a b c", "é x # *$%&|<>", "x y\nx y\n x y\n\n\n",
             "spam " * 70_000]
    texts += [random_text(rng, rng.randrange(300), rng.choice([3, 10, 200])) for _ in range(150)]
    got = text_statistics(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: brute_force(t) for i, t in enumerate(texts)}


def labelled(rng, n):
    """Made-up documents: bad ones hold many symbols or very long words."""
    rows, marks = [], []
    for i in range(n):
        text, kind = random_text(rng, rng.randrange(60, 120)), rng.choice(["good", "good", "good", "symbols", "long"])
        if kind == "symbols":
            text = text.replace(" ", "# ")
        if kind == "long":
            text = text.replace("w", "wwwwwwwwwwwwwww")
        rows.append((i, text))
        marks.append((i, int(kind == "good")))
    return rows, marks


def test_held_out_accuracy(spark):
    rows, marks = labelled(random.Random(6), 1500)
    known = spark.createDataFrame(marks[:1000], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.kept for r in judge_quality(docs, known).collect()}
    assert sum(got[i] == bool(good) for i, good in marks[1000:]) >= 495


def test_no_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (2, " ".join(map(str, range(60)))), (2, "short")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = judge_quality(docs, none)
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in got.collect()) == [(0, 1, False), (1, 0, False), (2, 1, False), (2, 60, True)]
    assert judge_quality(docs.limit(0), none).count() == 0


def test_random_labels_give_no_rule():
    rng = random.Random(1)
    names = ["words", "word_length", "symbols_per_word", "repeated_lines_per_word", "repeated_word_share"]
    assert learn_rules([{n: rng.random() for n in names} | {"good": rng.random() < 0.8} for _ in range(3000)]) == []


def test_text_of_millions_of_different_words(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: F.hex(i)))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert [(r.n_words, r.n_repeat_words) for r in text_statistics(docs).collect()] == [(4_000_000, 0)]
