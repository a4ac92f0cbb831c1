from __future__ import annotations

import random
from collections import defaultdict

import pytest

from vibrascope.llm.mixing import leaf_budgets, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(tree, weights, budget, path=()):
    """Fill the children evenly by weight, a full child leaving its rest to the others."""
    if not isinstance(tree, dict):
        return {path: min(budget, tree)}

    def room(node):
        return sum(map(room, node.values())) if isinstance(node, dict) else node

    given, open_ = dict.fromkeys(tree, 0.0), {k for k in tree if weights.get((*path, k), 1.0) > 0}
    while open_ and budget > 1e-9:
        unit = budget / sum(weights.get((*path, k), 1.0) for k in open_)
        for k in sorted(open_):
            more = min(unit * weights.get((*path, k), 1.0), room(tree[k]) - given[k])
            given[k] += more
            budget -= more
        open_ = {k for k in open_ if room(tree[k]) - given[k] > 1e-9}
    out = {}
    for k, part in given.items():
        out |= brute_force(tree[k], weights, part, (*path, k))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_budgets_equal_repeated_filling(spark, seed):
    rng = random.Random(seed)
    tree = {a: {b: {c: float(rng.choice([5, 50, 500])) for c in "xyz"[:rng.randint(1, 3)]} for b in "pqr"} for a in "kl"}
    weights = {("k",): 3.0, ("k", "p"): 0.0, ("l", "q"): 4.0, ("k", "q", "x"): 2.0}
    rows = [("\x1f".join((a, b, c)), v) for a, t in tree.items() for b, u in t.items() for c, v in u.items()]
    leaves = spark.createDataFrame(rows, "path string, capacity double")
    total = sum(v for _, v in rows)
    for share in (0.1, 0.5, 2.0):
        got = {tuple(r.path.split("\x1f")): r.budget for r in leaf_budgets(leaves, 3, weights, total * share).collect()}
        assert got == pytest.approx(brute_force(tree, weights, total * share), abs=1e-6)


def test_chosen_tokens_follow_the_weights(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 40), lang := rng.choice(["en", "en", "en", "de", None]), f"s{rng.randrange(3)}")
            for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    size = {i: len(text.split()) for i, text, _, _ in rows}
    supply = defaultdict(int)
    for i, _, lang, _ in rows:
        supply[lang] += size[i]
    total = sum(size.values())
    got = mix_sources(docs, ["lang", "source"], {("de",): 2.0}, share=0.8, max_epochs=2, seed=1).collect()
    used = defaultdict(int)
    for r in got:
        used[r.lang] += size[r.doc_id]
    # Half of the budget is for "de", more than two epochs hold; the rest is shared by the others.
    full = 2 * supply["de"]
    assert used["de"] == full
    rest = (0.8 * total - full) / 2
    assert used[None] == pytest.approx(min(rest, 2 * supply[None]), abs=130)
    assert sum(used.values()) == pytest.approx(0.8 * total, abs=400)
    again = mix_sources(docs.repartition(7), ["lang", "source"], {("de",): 2.0}, share=0.8, max_epochs=2, seed=1)
    key = lambda r: (r.doc_id, r.epoch)
    assert sorted(map(key, got)) == sorted(map(key, again.collect())) and len(set(map(key, got))) == len(got)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None), (None, "a b", "en", "s"), (2, "a", "en", "s"), (2, "a", "en", "s")], SCHEMA)
    assert mix_sources(docs, ["lang", "source"], {}, share=1.0).count() == 3
    assert mix_sources(docs.limit(0), ["lang", "source"], {}, share=1.0).count() == 0
