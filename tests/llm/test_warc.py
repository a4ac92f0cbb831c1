from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vibrascope.llm import warc
from vibrascope.llm.warc import LoserTree, capture_histories, read_index, url_key, write_archive

SCHEMA = "page_id long, url string, html string"


def round_trip(spark, tmp_path, pages, min_bytes=0):
    write_archive(pages, f"{tmp_path}/archive", F.col("page_id"), min_bytes)
    return capture_histories(read_index(spark, f"{tmp_path}/archive")).orderBy("part", "position").collect()


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip(spark, tmp_path, monkeypatch, min_bytes):
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 37)
    rng = random.Random(1)
    bodies = [None, "", "é", "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 200_000, "<p>\x00</p>", *(f"page {i}" for i in range(60))]
    urls = [None, "", "no scheme", "http://b.a.com/x y\r\n%0A", "http://a.com/é", *(f"http://h{i % 7}.org/{i}" for i in range(30))]
    rows = [(i, rng.choice(urls), rng.choice(bodies)) for i in range(400)]
    got = round_trip(spark, tmp_path, spark.createDataFrame(rows, SCHEMA).repartition(6), min_bytes)
    assert len(got) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = i
    for r in got:
        payload = (rows[r.page_id][2] or "").encode()
        stored = last[rows[r.page_id][2] or ""]
        first = r.page_id == stored or len(payload) < min_bytes
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", stored))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys) and len({r.part for r in got}) > 5


def test_url_key():
    assert url_key("http://WWW.example.com/A?b") == "com,example,www)/A?b"


def test_loser_tree_merges():
    rng = random.Random(2)
    for n in range(12):
        runs = [sorted((str(rng.randrange(9)), rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(8))) for _ in range(n)]
        assert list(LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_odd_tables(spark, tmp_path):
    rows = [(1, "http://a/", "x"), (1, "http://a/", "x"), (None, "http://a/", "x")]
    got = round_trip(spark, tmp_path, spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)))
    assert [(r.page_id, r.record_type) for r in got] == [(1, "response"), (1, "response")]


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path, spark.createDataFrame([], SCHEMA)) == []
