"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

For a Hamming radius r, each of the 64 bit positions is assigned a nonzero vector of r + 1 bits.
Every nonzero vector v defines a mask of the positions whose vector has an odd dot product with v.
For any r vectors, some v is orthogonal to all of them, so two fingerprints that differ in at most
r bits collide under at least one mask. There are no false negatives.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A bucket too large for
one task is split by another mask family with the same guarantee. Each bucket emits only the edges
of a spanning forest instead of all its matching pairs.
"""

from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reeltally.functions.sql import aggregate
from reeltally.llm.batches import map_rows
from reeltally.llm.components import connected_components
from reeltally.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT_BYTES,
    ScratchWorkspace,
    filter_by_verdicts,
    materialize_result,
)
from reeltally.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 2048

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_COLUMNS = ["mask", "masked"]


def compute_simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit ``fingerprint``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words, or the whole text if shorter, is joined by spaces and hashed with XXH64. A bit is set if
    more than half of the hashes have it set, so a tie gives 0, as does null text or text with no
    words.
    """
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words)
    return map_rows(
        documents, IDENTITY_COLUMNS, [TEXT_BYTES], simhash_fn, "fingerprint BIGINT"
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build signed 64-bit masks such that, for any ``radius`` bits, some mask excludes them all."""
    vectors = np.arange(1, 2 ** (radius + 1))
    permute = np.random.default_rng(seed).permutation
    position_vectors = permute(np.resize(permute(vectors), _BITS))
    parity = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(parity, axis=1).view(np.int64).ravel().tolist()


def link_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchWorkspace,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Link distinct fingerprints by edges ``a``, ``b`` with the connectivity of all near pairs."""
    if max_bucket_size < 2**max_distance:
        raise ValueError("no mask can split a bucket of 2 ** max_distance fingerprints")
    members = fingerprints.selectExpr("fingerprint", "0L AS mask")
    small_bucket_dfs = []
    pending_count = members.count()
    for level in count():
        masks = build_covering_masks(max_distance, level)
        store = partial(scratch.store_narrow, size=pending_count * len(masks))
        mask_column = F.explode(F.lit(masks).cast("array<bigint>"))
        members = members.select("*", mask_column.alias("more")).selectExpr(
            "fingerprint",
            "mask | more AS mask",
            "fingerprint & (mask | more) AS masked",
        )
        if level:
            members = store(members.distinct())
        bucket_sizes = store(
            aggregate(members, _BUCKET_COLUMNS, "count(*) AS size").filter("size > 1")
        )
        members = store(
            salted_join(
                members, bucket_sizes, _BUCKET_COLUMNS, ["fingerprint"], "inner"
            )
        )
        small_bucket_dfs.append(members.filter(f"size <= {max_bucket_size}"))
        members = members.filter(f"size > {max_bucket_size}")
        if not (pending_count := members.count()):
            break
    candidates = reduce(DataFrame.union, small_bucket_dfs)
    buckets = aggregate(
        candidates, _BUCKET_COLUMNS, "collect_list(fingerprint) AS held"
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = map_rows(
        buckets, [], ["held"], find_edges, "a ARRAY<BIGINT>, b ARRAY<BIGINT>"
    )
    return edges.selectExpr("inline(arrays_zip(a, b))")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster rows by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id
    in its cluster) and ``kept`` (whether it is the cluster's canonical row). ``max_bucket_size``
    bounds per-task memory and does not affect the result.

    Texts with no words have fingerprint 0 and are linked like any other. Duplicate rows are all
    returned. Null ids sort last, and ties on id are broken by the smaller ``text_hash``. Other
    columns are ignored, and empty input returns no rows.
    """
    with ScratchWorkspace(documents.sparkSession) as scratch:
        hashed_df = scratch.store(
            compute_simhash_fingerprints(documents, shingle_words)
        )
        store = partial(scratch.store_narrow, size=hashed_df.count())
        sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
        distinct_df = store(
            aggregate(hashed_df, ["fingerprint"], f"min({sort_key}) AS leader")
        )
        edges = link_fingerprints(distinct_df, scratch, max_distance, max_bucket_size)
        components = connected_components(edges, scratch).toDF(
            "fingerprint", "component"
        )
        clustered_df = distinct_df.join(components, "fingerprint", "left")
        clustered_df = store(
            clustered_df.withColumn("component", F.nvl("component", "fingerprint"))
        )
        canonical_docs = store(
            aggregate(clustered_df, ["component"], "min(leader) AS leader")
        )
        canonical_lookup = salted_join(
            clustered_df.drop("leader"),
            canonical_docs,
            ["component"],
            ["fingerprint"],
            "inner",
        )
        flagged_df = salted_join(
            hashed_df, canonical_lookup, ["fingerprint"], ["doc_id"], "inner"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "fingerprint",
            "leader.doc_id AS component_id",
            f"{sort_key} = leader AS kept",
        )
        return materialize_result(flagged_df)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, with all its columns."""
    verdicts = find_near_duplicates(documents, shingle_words, max_distance)
    return filter_by_verdicts(documents, verdicts, once=True)


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def _find_spanning_edges(
    held: list[int], max_distance: int
) -> tuple[list[int], list[int]]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    unvisited = np.sort(np.array(held, np.int64))
    sources, targets = [], []
    while len(unvisited) > 1:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        root = frontier.item()
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            is_neighbour = distances.min(axis=0) <= max_distance
            frontier = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            sources += [root] * len(frontier)
            targets += frontier.tolist()
    return sources, targets
