"""WARC archives of captured pages, and their index in URL and time order.

Pages are written as WARC 1.1 records into gzip files; a payload that several
pages share is stored once, and the others are revisit records that refer to it.
Reading an archive back gives one sorted run of index entries per file. The key
range is cut into even parts, and each part merges its pieces of all runs with a
loser tree, so the parts in order are one capture history of every URL.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.tables import BROADCAST_IDS, read_table
from vibrascope.session import materialize, shared_dir

# Records of one archive file; each file is read by one task.
FILE_RECORDS = 4096
# Index entries that one merging task holds.
RANGE_ENTRIES = 50_000
END_OF_RECORD = "\r\n\r\n"

_ENTRY = ("url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, archive string")
_NAMES = [field.split()[0] for field in _ENTRY.split(", ")]


def url_key(url: str) -> str:
    """A key that sorts the pages of a site together: host from the top down, then the path."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def warc_record(page_id: int, url: str, captured_at: int, payload: bytes, refers_to: int | None) -> bytes:
    """One record without its closing line breaks; with ``refers_to`` a revisit without payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {datetime.fromtimestamp(captured_at, UTC):%Y-%m-%dT%H:%M:%SZ}",
        # Characters that would break the header line are escaped; % marks an escape.
        f"WARC-Target-URI: {quote(url, safe=_URL_CHARACTERS)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body


_URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record of an uncompressed stream."""

    def headers(source: io.BufferedIOBase) -> dict[str, str]:
        lines = iter(lambda: source.readline().rstrip(b"\r\n"), b"")
        return dict(line.decode().partition(": ")[::2] for line in lines)

    while stream.readline().startswith(b"WARC/"):
        head = headers(stream)
        body = io.BytesIO(stream.read(int(head["Content-Length"])))
        body.readline()
        yield head, headers(body), body.read()
        stream.read(len(END_OF_RECORD))


def write_archive(pages: DataFrame, folder: str, captured_at: Column, min_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into gzip files in a new folder.

    Of pages whose payloads of at least ``min_bytes`` bytes are equal, the one with
    the largest page_id is stored and the others revisit it. A null html is an empty
    payload, a null url an empty one; rows without page_id are left out.
    ``captured_at`` is in seconds since 1970.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), captured_at.cast("long").alias("captured_at"),
        F.coalesce("html", F.lit("")).alias("html"))
    digests = materialize(pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("digest")))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = materialize(digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to"))
    small = F.broadcast(revisits) if revisits.count() <= BROADCAST_IDS // 4 else revisits
    joined = pages.withColumn("digest", F.sha2("html", 256)).join(small.distinct(), ["page_id", "digest"], "left").select(
        "page_id", "url", "captured_at", "html", "refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, times, _, refers = (column.to_pylist() if i != 3 else None for i, column in enumerate(batch.columns))
            found = [warc_record(page, url, time, html.as_buffer().to_pybytes(), other)
                     for page, url, time, html, other in zip(ids, urls, times, batch.column(3), refers)]
            yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    # The text writer puts bytes out as they are and ends each record with its separator.
    joined.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.options(
        lineSep=END_OF_RECORD, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One index entry per record of an archive folder, with size and digest of the payload.
    A revisit has those of the page it refers to, from its own headers."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    for head, http, payload in read_records(io.BufferedReader(stream)):
                        page, other = (int(head[k][10:-1]) if k in head else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        size = int(http["Content-Length"])
                        if other is None and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                            raise ValueError(f"{path}: the payload of page {page} is damaged")
                        time = int(datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC).timestamp())
                        rows.append((url_key(head["WARC-Target-URI"]), time, page, size, digest, head["WARC-Type"], other, path))
                if rows:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(sorted(rows, key=_order), columns=_NAMES).astype({"refers_to": "Int64"}),
                                                     schema=_SCHEMA, preserve_index=False)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(entries, _ENTRY)


_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64()}[kind]) for name, kind in
                     (field.split() for field in _ENTRY.split(", "))])


def _order(entry: Sequence) -> tuple:
    return entry[0], entry[1], entry[2]


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next
    smallest entry takes one comparison per level."""

    def __init__(self, runs: Sequence[Sequence[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run, first=True)

    def _before(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and (_order(x), a) < (_order(y), b))

    def _play(self, run: int, first: bool = False) -> None:
        """Replay the matches from a run's leaf to the top; the winner ends up in node 0."""
        node = (run + len(self._runs)) // 2
        while node > 0:
            other = self._losers[node]
            if first and other < 0:
                self._losers[node] = run
                return
            if self._before(other, run):
                self._losers[node], run = run, other
            node //= 2
        self._losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and (entry := self._heads[winner := self._losers[0]]) is not None:
            yield entry
            self._heads[winner] = next(self._runs[winner], None)
            self._play(winner)


def capture_histories(index: DataFrame) -> DataFrame:
    """Merge the sorted run of every archive file into one order by URL key, time and page.

    Returns the entries with ``part`` and ``position``: sorted by both, they are in
    order over the whole archive.
    """
    # The ranges are chosen from a sample of the stored entries, so a repeated task gets the same ones.
    index = materialize(index)
    parts = index.count() // RANGE_ENTRIES + 1

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = pd.concat([pd.DataFrame(columns=_NAMES), *batches])
        # A file's entries are a sorted run; the shuffle may only have mixed the runs.
        runs = [sorted(run[_NAMES].itertuples(index=False, name=None), key=_order) for _, run in entries.groupby("archive")]
        merged = pd.DataFrame(LoserTree(runs), columns=_NAMES).astype({"refers_to": "Int64"})
        yield merged.assign(part=TaskContext.get().partitionId(), position=range(len(merged)))

    ranges = index.repartitionByRange(parts, "url_key", "captured_at", "page_id")
    return ranges.mapInPandas(merge, f"{_ENTRY}, part int, position long")


def archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archive back and return its merged index.
    Page ids count the captures, so they stand in for the seconds of the capture times."""
    archive = shared_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive, F.col("page_id"))
    return capture_histories(read_index(spark, archive)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "part", "position")
