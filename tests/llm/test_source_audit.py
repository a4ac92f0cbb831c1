from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from vibrascope.llm import source_audit
from vibrascope.llm.source_audit import source_divergence

SCHEMA = "text string, lang string, source string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, top):
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)

        def shares(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in names - {s}]
            terms = [((p[s][t] - q[t])**2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(items if part == "pair" else items[:top], 1):
                    out.append((lang, s, part, item, value, rank))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "kltmé中" for b in ("a", "E", "ïo", "u ", "Ünd")]
    rows = [(None, "en", "a"), ("", None, None), ("12 34", "xx", "b"), ("12 34", "xx", None), ("word " * 5000, "en", "long"), ("solo", "yy", "one")]
    for _ in range(150):
        source = rng.choice("aaaabcd")
        text = "".join(rng.choice(words[ord(source) % 5:]) + rng.choice([" ", "\n", "1", "_", "\x00", "\x7f", "--"]) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "de", "fr"]), source))
    return rows + rows[:20]


@pytest.mark.parametrize("top, held", [(200, 400_000), (4, 10)])
def test_equals_plain_counting(spark, monkeypatch, top, held):
    monkeypatch.setattr(source_audit, "HELD_ROWS", held)
    rows = corpus(top)
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), top=top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, top)


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts, total = np.array([0, 10**12, 8 * 10**14 + 7]), 9 * 10**14 + 13
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_odd_tables(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [("a b", "en", "x", "t", 1, 2), ("a c", "en", "y", "t", 1, 2), ("a", "en", "y", "t", 1, 2)]
    clash = spark.createDataFrame(rows, SCHEMA + ", term string, n long, docs long")
    assert sorted(map(tuple, source_divergence(clash).collect())) == brute_force([r[:3] for r in rows], 200)
