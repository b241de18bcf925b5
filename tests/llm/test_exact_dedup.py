import re
from collections import Counter
from hashlib import sha256

import pytest

from reeltally.llm import queries, queries_sql
from reeltally.llm.exact_dedup import (
    build_chunk_manifests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import samples
from tests.llm.support import collect_multiset, get_physical_plan, query_rows
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        matching_ids = [other[0] for other in rows if (other[1] or "") == (text or "")]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected[doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest] += 1
    return expected


def test_query_matches_group_by_text_reference(spark, small_dir):
    actual = collect_rows(queries.exact_duplicates(spark, small_dir))
    assert_same_rows(actual, query_rows(small_dir, queries_sql.EXACT_DUPLICATES))


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert collect_multiset(
        find_exact_duplicates(odd_documents), *COLUMNS
    ) == reference_exact_dedup(samples.make_edge_case_rows())
    assert drop_exact_duplicates(no_documents).isEmpty()


@pytest.mark.parametrize("digest_bits", [1, 64])
def test_distinguishes_texts_with_reordered_repeated_or_colliding_chunks(
    spark, tiny_pieces, digest_bits
):
    texts = [
        "a.b.",
        "b.a.",
        "a.b.b.",
        "a.b",
        "a.b. ",
        "A.b.",
        "c.d.",
        "c.d.",
        *["hot.\ncopy"] * 40,
    ]
    rows = list(enumerate(texts))
    actual = find_exact_duplicates(samples.make_documents(spark, rows), 1, digest_bits)
    assert collect_multiset(actual, *COLUMNS) == reference_exact_dedup(rows)


def test_insertion_leaves_later_chunks_unchanged(spark):
    text = samples.generate_prose(0, 2_400)
    documents = samples.make_documents(
        spark, [(0, text), (1, "Something new. " + text)]
    )
    original, modified = (
        row["recipe"] for row in collect_rows(build_chunk_manifests(documents))
    )
    assert len(original) > 5 and original != modified
    assert original[-4:] == modified[-4:]


def test_chunk_size_is_bounded_without_content_defined_boundaries(spark):
    (row,) = collect_rows(
        build_chunk_manifests(samples.make_documents(spark, [(0, "a." * 600)]), 10**9)
    )
    assert len(row["recipe"]) == 3


def test_dedup_shuffles_each_join_side_once(odd_documents, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(drop_exact_duplicates(odd_documents))
    assert len(re.findall("Exchange .*row_key", plan)) == 2


def test_dedup_keeps_one_row_per_text_with_all_columns(odd_documents):
    deduplicated = drop_exact_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    expected_ids = [2, 3, 4, 5, 6, 8, 9, 9, None, -(2**63), 2**63 - 1]
    assert collect_multiset(deduplicated, "doc_id", "kept") == Counter(
        (doc_id, "extra") for doc_id in expected_ids
    )
