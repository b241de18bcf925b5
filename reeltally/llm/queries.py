"""Queries that run each corpus operator with default settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import bpe
from reeltally.llm.corpus import CORPUS_SCHEMAS, TEXT, read_corpus_table
from reeltally.llm.exact_dedup import find_exact_duplicates
from reeltally.llm.mixing import (
    cycling_weights,
    compute_copy_counts,
    compute_source_targets,
)
from reeltally.llm.quality import classify_quality
from reeltally.llm.sharding import write_shards
from reeltally.llm.simhash import find_near_duplicates
from reeltally.llm.substring_dedup import remove_repeated_spans
from reeltally.llm.toxicity import score_toxicity, train_toxicity_on_labels
from reeltally.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reeltally.llm.vocabulary import Vocabulary, load_vocabulary
from reeltally.operators.joins import size_aware_join
from reeltally.sources.folders import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    path = new_scratch_path(spark)
    shard_directory = write_shards(
        read_corpus_table(spark, data_dir, "documents"), path
    )
    sharded_df = spark.read.schema(
        f"{CORPUS_SCHEMAS['documents']}, shard STRING"
    ).parquet(path)
    assignments = sharded_df.selectExpr(
        "doc_id", f"BIGINT(octet_length({TEXT})) AS n_bytes", "shard"
    )
    return size_aware_join(
        assignments, shard_directory, ["shard"], ["doc_id"], "left"
    ).select(
        "doc_id", "n_bytes", "shard", "depth", "shard_rows", "shard_bytes", "oversized"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return per-document word counts and a digest of the result."""
    deduped_df = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents' labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_HELD_OUT})"
    )
    return score_toxicity(
        documents, train_toxicity_on_labels(documents, train_labels)
    ).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", "INT(score >= 0.5) AS predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix 1.5 times the corpus size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    copy_counts = compute_copy_counts(
        documents, compute_source_targets(documents, cycling_weights(SOURCE_WEIGHTS))
    )
    return copy_counts.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded_df = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "*",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
    )
    summary_columns = ["doc_id", "n_tokens", "ids_sha256"]
    decoded_df = bpe.decode(encoded_df, vocabulary, summary_columns)
    return decoded_df.selectExpr(*summary_columns, "sha2(text, 256) AS decoded_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for a high-quality target and its ``kept`` flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by matching rules against its URL or an alias."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
