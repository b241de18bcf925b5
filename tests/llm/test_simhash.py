import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from reeltally.llm import queries
from reeltally.llm.components import connected_components
from reeltally.llm.corpus import ScratchWorkspace
from reeltally.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("radius, seed", [(0, 0), (1, 0), (2, 5), (3, 0), (3, 1)])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius, seed):
    masks = np.array(build_covering_masks(radius, seed)).view(np.uint64)
    flips = [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(64), radius)
    ]
    assert (np.array(flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_query_matches_all_pairs_comparison(spark, small_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    rows += [
        (-n, " ".join(samples.generate_prose(0, 3_000).split()[12 * n :]))
        for n in range(1, 30)
    ]
    samples.make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(fingerprints, similar_pairs)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in fingerprints
    ]
    assert not all(
        is_near_duplicate(fingerprints[n], fingerprints[component_ids[n]])
        for n in fingerprints
    )
    assert collect_tuples(queries.near_duplicates(spark, str(tmp_path))) == sorted(
        expected
    )


@pytest.mark.parametrize("max_bucket", [16, 2_048])
def test_preserves_connectivity_in_dense_fingerprint_cluster(spark, max_bucket):
    rng = random.Random(0)
    flips = (rng.sample(range(63), rng.choice([1, 2, 3, 4, 5])) for _ in range(900))
    fingerprints = sorted(
        {-12345 ^ sum(1 << bit for bit in bits) for bits in flips} | {0, -(2**63)}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with ScratchWorkspace(spark) as scratch:
        edges = collect_tuples(
            link_fingerprints(fingerprints_df, scratch, 3, max_bucket).distinct()
        )
    similar_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if is_near_duplicate(*pair)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)
    if max_bucket >= len(fingerprints):
        assert len(edges) < len(similar_pairs) / 2


def test_connected_components_of_chain_star_and_degenerate_edges(spark, setting):
    setting("spark.reeltally.minPieceRows", 8)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(1_000, n) for n in range(500, 800)]
        + [(90, 91)] * 2
    )
    a, b = zip(*edges, (7, None), (95, 95))
    with ScratchWorkspace(spark) as scratch:
        edges_df = spark.createDataFrame(pa.table({"a": a, "b": b}))
        actual = collect_tuples(connected_components(edges_df, scratch))
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in actual] == nodes and len(
        {component_id for _, component_id in actual}
    ) == 3
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_handles_edge_case_rows(odd_documents, no_documents):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text, _ in samples.make_edge_case_rows()
    ]
    expected = Counter()
    for doc_id, fingerprint in rows:
        matching_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint == fingerprint and other_id is not None
        ]
        expected[
            doc_id,
            fingerprint - (fingerprint >> 63 << 64),
            min(matching_ids, default=None),
        ] += 1
    result_df = find_near_duplicates(odd_documents)
    assert (
        collect_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert drop_near_duplicates(no_documents).isEmpty()


def test_deduplication_keeps_one_full_row_per_component(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_ids = [1, 4, 6, 7, 9, 9, None, -(2**63), 2**63 - 1]
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "extra") for doc_id in expected_ids
    )
