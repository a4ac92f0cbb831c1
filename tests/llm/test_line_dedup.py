from __future__ import annotations

import random
from collections import defaultdict

from vibrascope.llm.line_dedup import _cut_lines, _dropped_lines, keep_bitmaps, without_shared_lines

SCHEMA = "doc_id long, text string"


def brute_force(rows):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and doc != max(holders[key(x)]))]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def corpus():
    rng = random.Random(3)
    pool = ["short line", "exactly twenty chars", "é" * 20, "É" * 20, "é" * 19, "x" * 50_000] + [
        f"shared line number {i} of the pool" for i in range(40)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "\r\n" + "A" * 30)]
    for doc in range(4, 120):
        lines = []
        for _ in range(rng.randrange(1, 30)):
            line = rng.choice(pool) if rng.random() < 0.6 else f"own line {rng.random()} of document {doc}"
            lines.append(rng.choice(["", " ", "\t", "\r"]) + (line.upper() if rng.random() < 0.2 and line.isascii() else line))
        rows.append((doc, "\n".join(lines)))
    # One line that is in every document, and so in several ranges.
    return [(d, t and t + "\nTHE SAME LINE IN ALL DOCUMENTS\nend") for d, t in rows]


def test_equals_brute_force(spark):
    rows = corpus()
    for parts in (1, 40):
        got = without_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == brute_force(rows)


def test_common_line_cut_by_ranges(spark):
    rows = [(i, "a line that is in every document\n" + ("" if i % 2 else "a line in half of the documents")) for i in range(3000)]
    got = without_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == brute_force(rows)


def test_shared_lines_cut_after_lines_that_fill_partitions(spark):
    """Even lines fill five partitions each; the odd line after each is cut at the next border."""
    parts = []
    for line in range(0, 12, 2):
        parts += [[(line, doc, 0)] for doc in range(20, 15, -1)]
        parts += [[(line, 15, 0), (line + 1, 9, 1), (line + 1, 8, 1)], [(line + 1, 7, 1), (line + 1, 6, 1)]]
    ordered = spark.createDataFrame(spark.sparkContext.parallelize(parts, len(parts)).flatMap(list), "line long, doc_id long, place int")
    # As on a large table, whose partitions are too big to be read back as one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = _cut_lines(ordered, 3)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert cut == {line: 9 if line % 2 else 20 for line in range(12)}
    dropped = sorted(tuple(row) for row in _dropped_lines(ordered, 3, cut).collect())
    assert dropped == sorted(6 * ([(doc, 0) for doc in range(15, 20)] + [(doc, 1) for doc in (6, 7, 8)]))


def test_other_columns_stay_and_odd_rows_pass(spark):
    rows = [(i, "a line that three documents have", "x", 5) for i in (1, 2, 2, 3)] + [(None, "a line that three documents have", "y", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string, n_lines int")
    got = without_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect()) == [
        (0, "a line that three documents have", 0), (1, "", 1), (2, "", 1), (2, "", 1), (3, "a line that three documents have", 0)]
    assert keep_bitmaps(spark.createDataFrame([], SCHEMA)).count() == 0
