"""Preprocess raw documents into a tokenized training data mix.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input schema.

Usage: ``python corpus_pipeline.py --data FOLDER --save NEW_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.bpe import encode_and_decode
from reeltally.llm.corpus import ScratchWorkspace, read_corpus_table, materialize_result
from reeltally.llm.exact_dedup import drop_exact_duplicates
from reeltally.llm.mixing import cycling_weights, mix_sources
from reeltally.llm.quality import drop_low_quality_documents
from reeltally.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labeled high quality, or all of them if none is labeled."""
    return drop_low_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty text are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source toward its weight. Repeated rows keep their ``doc_id``."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (none for null text) and a hash of the decoded text."""
    return encode_and_decode(
        docs, load_default_vocabulary(), keep=["doc_id", "source"]
    ).selectExpr(
        "* EXCEPT (decoded)",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchWorkspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized mix."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--save", required=True, help="the new Parquet folder for the token ids"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.save)
