"""Ready-made corpus jobs: each takes a session and a data folder and returns a DataFrame.

They apply the operators of this package to the whole ``documents`` table (or
``conversations``) with production parameters. Tokenizer files are read from the
folder named by TOKENIZER_DIR, which every executor must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    divergence,
    exact_dedup,
    fingerprints,
    infill,
    language_model,
    minhash_dedup,
    packing,
    passages,
    quality,
    sharding,
    simhash_dedup,
)
from .common import read_table, whole_text


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), words=3, bits=2)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of even row counts, equal texts together where they fit."""
    text = whole_text()
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return sharding.balanced_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted-sampling fingerprints of every document, and of it with its last quarter replaced."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the class model and under word frequencies."""
    return language_model.score_texts(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    return passages.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends and rearranged, with digests of the result and of the text rebuilt from it."""
    return infill.infill_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(), 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash near-duplicate group of every document, at 85 percent of equal runs of five words."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), words=5, percent=85)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
