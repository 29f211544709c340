"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bpe, centroids, near_duplicates, packing, page_text, periodic_runs, quality, repeated_bytes, secrets, sharding, similar_vectors, substrings


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of at least 0.85."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir), shingle=4, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, and its length."""
    return page_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE tokens and of what they decode to."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_documents(spark, data_dir), path), path)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    found = substrings.remove_repeated_passages(_documents(spark, data_dir), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in strings of 100 bytes that also start earlier in the corpus, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(_documents(spark, data_dir), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secrets.scan_secrets(_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of at most 4,096 tokens, and digests of their tokens."""
    pieces = packing.token_pieces(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    # Only the digests are asked for, so the tokens need not be moved.
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, capacity=4096)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of every document and whether it is kept."""
    judged = quality.judge(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"), "kept", "rejected_by")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding among all others, on components in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return similar_vectors.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components, in steps of 1/64, after three rounds of k-means."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = centroids.cluster_vectors(vectors, dim=64, clusters=16, rounds=3, seed=1)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose counts differ by one at most, equal texts together."""
    shards = sharding.balanced_shards(_documents(spark, data_dir), shards=24)
    return shards.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs of words it has, the longest of them, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.find_periodic_runs(docs, least=6, power=4)
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("least"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", F.array_min(order).alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.least")).alias("length"),
        F.col("top.period").alias("period"), F.expr("1000 * -top.least div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
