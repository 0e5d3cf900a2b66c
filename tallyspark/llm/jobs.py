"""Corpus jobs: each takes a Spark session and a folder of tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    byte_bpe, decontaminate, fill_middle, html_text, itq, packing, pii, quality, secrets, sharding, simhash, suffix_tree,
)

SEQUENCE_TOKENS = 4096
SHARDS = 8
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the tokenizer file, in the folder that TOKENIZER_DIR names unless another is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def byte_tokenizer(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary, in the folder that TOKENIZER_DIR names unless another is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether to keep it."""
    return quality.classify_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like those labelled good, and whether to keep it."""
    return quality.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.scan_report(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by format and by context."""
    return pii.personal_data(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash.group_near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer(), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they leak."""
    return decontaminate.contaminated_documents(_table(spark, tables_dir, "documents"),
                                                _table(spark, tables_dir, "benchmark"))


def copied_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark items whose passages they repeat word for word."""
    return decontaminate.shared_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree, and by word frequency alone."""
    return suffix_tree.score_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, near in metadata, copies together."""
    dealt = sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return itq.link_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def gap_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with hashes of the result and of its inverse."""
    texts = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as hashes."""
    coded = byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), byte_tokenizer())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
