"""How far the sources of each language differ in their words.

Terms are counted with Arrow's own functions while the texts are read, so only
partial counts are shuffled. The counts of one term of one language meet in one
shard and become one row (the counts of all its sources); the divergences are sums
over such rows. Everything is computed in whole numbers.

With ``p`` = 1 + floor(10**9 * (count + 1) / (N + V)) for the smoothed share of a term,
where N is the number of all counted terms of a source and V the number of different
terms of its language, a term adds floor((p - q)**2 / q) to the divergence of p from q.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.llm.tables import read_table
from vibrascope.llm.words import text_blocks
from vibrascope.session import materialize

# Terms are runs of letters: A-Z, a-z and every character beyond ASCII.
NOT_A_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Rows of partial counts that a task holds before it merges them or passes them on.
HELD_ROWS = 400_000
# Values of the matrices that compare sources, at a time.
MATRIX_VALUES = 2_000_000
COUNTS = "lang string, source string, term string, n long, docs long"


@dataclass
class Sources:
    """The sources of one language in ascending order, their numbers of terms and the language's vocabulary."""

    names: pa.Array
    totals: np.ndarray
    vocabulary: int


def _count_block(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """Partial counts of one block of texts. A term '' without counts stands for each source seen."""
    words = pc.split_pattern_regex(pc.ascii_lower(text), pattern=NOT_A_TERM)
    terms = words.flatten().dictionary_encode()
    langs, sources = lang.dictionary_encode(), source.dictionary_encode()
    group = pc.add(pc.multiply(langs.indices.cast(pa.int64()), len(sources.dictionary)), sources.indices.cast(pa.int64()))
    by_text = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices}).group_by(
        ["row", "term"], use_threads=False).aggregate([([], "count_all")])
    counts = pa.table({"group": group.take(by_text["row"].combine_chunks()), "term": by_text["term"], "n": by_text["count_all"]}).group_by(
        ["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    code = counts["group"].to_numpy()
    found = pa.table({
        "lang": langs.dictionary.take(pa.array(code // len(sources.dictionary))),
        "source": sources.dictionary.take(pa.array(code % len(sources.dictionary))),
        "term": terms.dictionary.take(counts["term"].combine_chunks()),
        "n": counts["n_sum"].cast(pa.int64()), "docs": counts["n_count"].cast(pa.int64())})
    seen = pa.table({"lang": lang, "source": source}).group_by(["lang", "source"], use_threads=False).aggregate([])
    zero = pa.array(np.zeros(len(seen), np.int64))
    marks = pa.table({"lang": seen["lang"], "source": seen["source"], "term": pa.array([""] * len(seen)), "n": zero, "docs": zero})
    return pa.concat_tables([found.filter(pc.not_equal(found["term"], "")), marks])


def _merged(parts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    return pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")]).select(
        keys + ["n_sum", "docs_sum"]).rename_columns(keys + ["n", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        lang, source, text = (pc.fill_null(batch.column(i), "") for i in range(3))
        for low, high in text_blocks(text):
            held.append(_count_block(lang[low:high], source[low:high], text[low:high]))
            if sum(map(len, held)) > HELD_ROWS:
                held = [_merged(held)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def _shard(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One row for each term of a language that is in ``least`` documents (and for '')."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) > 2 * size + HELD_ROWS:
            held = [_merged(held)]
            size = len(held[0])
    if not held:
        return
    rows = _merged(held).group_by(["lang", "term"], use_threads=False).aggregate([("source", "list"), ("n", "list"), ("docs", "sum")])
    kept = pc.or_(pc.greater_equal(rows["docs_sum"], least), pc.equal(rows["term"], ""))
    yield from rows.filter(kept).select(["lang", "term", "source_list", "n_list"]).rename_columns(
        ["lang", "term", "sources", "counts"]).to_batches(max_chunksize=10_000)


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / totals), exact for totals below 9 * 10**15."""
    whole, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts + 1
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + part
    return whole + 1


def _matrices(batch: pa.RecordBatch, languages: dict[str, Sources]) -> Iterator[tuple[str, Sources, pa.Array, np.ndarray]]:
    """(language, its sources, terms, counts of these terms by source) for the rows of a batch."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        known = languages[lang]
        rows = batch.filter(pc.and_(pc.equal(batch.column(0), lang), pc.not_equal(batch.column(1), "")))
        step = max(1, MATRIX_VALUES // len(known.names))
        for low in range(0, rows.num_rows, step):
            part = rows.slice(low, step)
            counts = np.zeros((part.num_rows, len(known.names)), np.int64)
            at = pc.index_in(part.column(2).flatten(), value_set=known.names).to_numpy()
            counts[pc.list_parent_indices(part.column(2)).to_numpy(), at] = part.column(3).flatten().to_numpy()
            yield lang, known, part.column(1), counts


def _languages(shards: DataFrame) -> dict[str, Sources]:
    """The sources of every language. The report has a row for each pair of sources, so this
    table is at most about the square root of its size."""
    each = shards.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
    totals = each.groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("n")).collect()
    vocabulary = {row["lang"]: row["n"] for row in shards.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n")).collect()}
    found = {}
    for lang, size in vocabulary.items():
        own = sorted((row["source"], row["n"]) for row in totals if row["lang"] == lang)
        found[lang] = Sources(pa.array([name for name, _ in own], pa.string()), np.array([n for _, n in own], np.int64), size)
    return found


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ in their words, and in which.

    ``docs`` has text, lang and source (strings; null counts as ''); other columns are
    ignored and every row counts as a document. Terms are compared with A-Z lower-cased;
    those in fewer than ``least_documents`` documents of their language are left out.
    Returns lang, source, part, item, value and rank (by value, then item):

    * part 'pair': how far the source diverges from each other source of its language,
      0 if the language has no terms,
    * part 'term': the ``top`` terms that the source has more often than its language.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count, COUNTS)
    shards = materialize(counted.repartition("lang", "term").mapInArrow(
        lambda batches: _shard(batches, least_documents), "lang string, term string, sources array<string>, counts array<long>"))
    languages = docs.sparkSession.sparkContext.broadcast(_languages(shards))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                n = len(languages.value[lang].names)
                sums.setdefault(lang, np.zeros((n, n), np.int64))
            for lang, known, _, counts in _matrices(batch, languages.value):
                p = shares(counts, known.totals + known.vocabulary)
                for own in range(len(known.names)):
                    gap = p[:, own:own + 1] - p
                    sums[lang][own] += (gap * gap // p).sum(axis=0)
        for lang, total in sums.items():
            names, n = languages.value[lang].names, len(total)
            for own in range(n):
                others = np.flatnonzero(np.arange(n) != own)
                yield pa.record_batch([pa.array([lang] * len(others), pa.string()), pa.array([names[own].as_py()] * len(others), pa.string()),
                                       names.take(pa.array(others)), pa.array(total[own, others])], ["lang", "source", "item", "value"])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, known, names, counts in _matrices(batch, languages.value):
                p = shares(counts, known.totals + known.vocabulary)
                q = shares(counts.sum(axis=1), int(known.totals.sum()) + known.vocabulary)[:, None]
                row, own = np.nonzero((counts > 0) & (p > q))
                gap = (p - q)[row, own]
                yield pa.record_batch([pa.array([lang] * len(row), pa.string()), known.names.take(pa.array(own)), names.take(pa.array(row)),
                                       pa.array(gap * gap // q[row, 0])], ["lang", "source", "item", "value"])

    schema = "lang string, source string, item string, value long"
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    compared = shards.mapInArrow(pairs, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    typical = shards.mapInArrow(terms, schema).withColumn("rank", rank).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return compared.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns).union(
        typical.withColumn("part", F.lit("term")).select(columns))


def source_divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
