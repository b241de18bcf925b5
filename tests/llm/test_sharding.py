from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from reeltally.llm import queries, sharding
from reeltally.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_rows


def split_recursively(rows, max_bytes, prefix="b"):
    """Return the expected (id, text, shard) multiset by recursively splitting oversized buckets."""

    def hash_to_bits(row):
        doc_id, text = row[:2]
        key = (
            text.encode()
            if doc_id is None
            else doc_id.to_bytes(8, "little", signed=True)
        )
        return f"b{xxh64_intdigest(key, 42):064b}"

    total_bytes = sum(len((row[1] or "").encode()) for row in rows)
    if total_bytes <= max_bytes or len(set(map(hash_to_bits, rows))) == 1:
        return Counter((*row[:2], prefix) for row in rows)
    child_buckets = (
        [row for row in rows if hash_to_bits(row).startswith(prefix + bit)]
        for bit in "01"
    )
    assignments = (
        split_recursively(bucket, max_bytes, prefix + bit)
        for bucket, bit in zip(child_buckets, "01")
    )
    return sum(assignments, Counter())


@pytest.mark.parametrize(
    "limit, broadcast_rows", [(150, 0), (2_000, 1_000), (10**9, 1_000)]
)
def test_splits_only_oversized_buckets(spark, monkeypatch, limit, broadcast_rows):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [(doc_id, "é" * (doc_id % 90)) for doc_id in range(600)]
    documents = samples.make_documents(spark, rows)
    assigned = assign_shards(documents, plan_shards(documents, limit))
    assert collect_multiset(assigned, "doc_id", "text", "shard") == split_recursively(
        rows, limit
    )


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    documents = samples.make_documents(spark, [(1, "abc"), (2, "de")])
    assert collect_multiset(plan_shards(documents, 5), "shard", "shard_bytes") == {
        ("b", 5): 1
    }


def test_writes_edge_case_rows_intact_with_one_file_per_shard(
    spark, odd_documents, tmp_path
):
    path = tmp_path / "shards"
    manifest = collect_rows(write_shards(odd_documents, str(path), 1_000))
    written = spark.read.parquet(str(path))
    assert sorted(written.columns) == sorted(odd_documents.columns)
    assert collect_multiset(written, "doc_id", "text", "shard") == split_recursively(
        samples.make_edge_case_rows(), 1_000
    )
    assert len(list(path.glob("*/*.parquet"))) == len(manifest)
    assert [shard["shard_rows"] for shard in manifest if shard["oversized"]] == [1, 1]


def test_empty_input_produces_no_shards(no_documents, tmp_path):
    assert write_shards(no_documents, str(tmp_path / "shards")).isEmpty()


def test_query_assigns_every_document_to_a_shard(spark, small_dir):
    documents = read_table_rows(small_dir, "documents")
    sizes = [(row["doc_id"], len(row["text"].encode())) for row in documents]
    result_df = queries.document_shards(spark, small_dir).filter("NOT oversized")
    assert collect_multiset(result_df, "doc_id", "n_bytes") == Counter(sizes)
