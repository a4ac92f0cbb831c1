"""From raw documents to packed training sequences.

The stages run one after the other. Each takes the session, the documents that are
left and the folder of the stored tables; all but the last return documents with
the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.llm.line_dedup import without_shared_lines
from vibrascope.llm.mixing import LANGUAGE_WEIGHTS, mix_sources, with_domain
from vibrascope.llm.ngram_join import without_near_duplicates
from vibrascope.llm.packing import byte_tokenizer, pack_documents
from vibrascope.llm.quality_rules import without_low_quality
from vibrascope.llm.tables import read_table
from vibrascope.session import shared_dir

# Share of the words that is left after mixing; some languages and sources have less than their weight asks for.
MIXED_SHARE = 0.9


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from the labels."""
    return without_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return without_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights of languages and sources, each at most once."""
    return mix_sources(with_domain(docs), ["domain", "lang", "source"], LANGUAGE_WEIGHTS, MIXED_SHARE).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
