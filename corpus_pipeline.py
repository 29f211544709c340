"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and all but the last return the columns of ``documents``:
quality rules drop poor documents, one of each group of near duplicates stays, passages of 50 words are cut out wherever
they occur again, secrets are replaced by a mark, and what is left is tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import near_duplicates, packing, quality, secrets, substrings
from ebbtide.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs, shingle=5, percent=80)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 or more words that an earlier document, or an earlier part of the same one, has."""
    return _measured(substrings.without_repeated_passages(docs, window=50)).select(docs.columns)


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with secrets replaced by a mark."""
    rest = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")
    safe = secrets.scan_secrets(rest, id_column="rest").select("doc_id.*", F.col("redacted").alias("text"))
    return _measured(safe).select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of documents with their places in sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("secrets", safe_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
