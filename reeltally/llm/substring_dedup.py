"""Substring deduplication by compacting a sparse De Bruijn graph of the corpus.

1. **Edges.** Each document is a walk through its k-mers, word sequences half a window long. Every
   window selects its minimizer, the k-mer with the smallest hash, and these form the graph's edges.
   Identical windows select the same edge, and consecutive edges are adjacent or overlap, so no
   duplicate is missed even though only about a tenth of the k-mers are shuffled.
2. **Compaction.** Edges are counted, and repeated edges are joined to their successors. Two edges
   are merged if there is no branch between them: the first always leads to the second, and nothing
   else does. Any walk that enters such a path traverses all of it, so joining the paths' endpoints
   back to the documents gives the position of every path without iterating over its length.
3. **Verification.** The words at those positions are reread from the source. A path at least one
   window long is verified with a single SHA-256 digest. Only windows that cross a path boundary,
   where the graph branches, need their own digest. A span is a duplicate if its digest occurs more
   than once.

Words are split on ASCII whitespace and compared without normalization.
"""

from functools import partial
from hashlib import sha256

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.llm.batches import hash_words, map_rows
from reeltally.llm.corpus import (
    ROW_KEY,
    TEXT_BYTES,
    ScratchWorkspace,
    materialize_result,
)
from reeltally.operators.joins import salted_join

WINDOW_WORDS = 35

_DIGEST_BYTES = 16
_WINDOWS_AT_ONCE = 1 << 16


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and all are detected on the
    original input. Returns each row's ``doc_id``, ``text`` (remaining words joined by single
    spaces), ``n_words``, ``n_removed`` and ``removed`` (the zero-based ``start`` and ``stop`` word
    offsets of each removed span).

    Null text is treated as empty, and text shorter than the window keeps all its words. Duplicate
    rows count as separate occurrences and are all returned. Ids may be null, other columns are
    ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.selectExpr(ROW_KEY, f"{TEXT_BYTES} AS text")
    with ScratchWorkspace(documents.sparkSession) as scratch:
        with ScratchWorkspace(documents.sparkSession) as graph_scratch:
            paths = scratch.store(
                _find_repeated_paths(
                    _build_document_walks(texts, window, graph_scratch), graph_scratch
                )
            )
        false_positives = _find_false_positive_spans(
            texts.join(paths, "row_key"), window
        )
        verified_paths = materialize_result(
            paths.join(false_positives, "row_key", "left")
        )
    deduped_df = map_rows(
        texts.join(verified_paths, "row_key", "left"),
        ["row_key.doc_id AS doc_id"],
        ["text", "firsts", "lasts", "refuted"],
        partial(_remove_confirmed_spans, window=window),
        "text BINARY, n_words BIGINT, n_removed BIGINT, start ARRAY<INT>, stop ARRAY<INT>",
    )
    return deduped_df.selectExpr(
        "doc_id",
        "CAST(text AS STRING) AS text",
        "n_words",
        "n_removed",
        "arrays_zip(start, stop) AS removed",
    )


def _build_document_walks(
    texts: DataFrame, window: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Return one row per walk step: its ``edge``, ``position``, next edge and distance to it."""
    minimizer_fn = partial(_select_minimizers, window=window)
    minimizers = map_rows(
        texts,
        ["row_key"],
        ["text"],
        minimizer_fn,
        "position ARRAY<INT>, edge ARRAY<LONG>",
    )
    shifted_df = scratch.store(minimizers).selectExpr(
        "*",
        "slice(position, 2, size(position)) AS next_position",
        "slice(edge, 2, size(edge)) AS next_edge",
    )
    steps = shifted_df.selectExpr(
        "row_key", "inline(arrays_zip(position, edge, next_position, next_edge))"
    )
    stride_expr = "coalesce(next_position - position, 0) AS stride"
    return steps.selectExpr("row_key", "position", "edge", "next_edge", stride_expr)


def _find_repeated_paths(steps: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Return the endpoint positions (``firsts``, ``lasts``) of each document's repeated paths."""
    has_single_successor = (
        "min(next_edge) = max(next_edge) AND min(stride) = max(stride)"
    )
    edges = aggregate(
        steps,
        ["edge"],
        "count(*) AS walks",
        f"IF({has_single_successor}, min(next_edge), NULL) AS successor",
    )
    repeated_edges = scratch.store(edges.filter("walks > 1"))
    # A successor with the same traversal count as the preceding edge has no other predecessor.
    merged_edges = salted_join(
        repeated_edges.filter("successor IS NOT NULL"),
        repeated_edges.selectExpr("edge AS successor", "walks"),
        ["successor", "walks"],
        ["edge"],
        "left_semi",
    )
    endpoint_flags = repeated_edges.selectExpr(
        "edge", "true AS is_first", "true AS is_last"
    ).union(
        merged_edges.selectExpr("stack(2, edge, true, false, successor, false, true)")
    )
    endpoints = aggregate(
        endpoint_flags,
        ["edge"],
        "every(is_first) AS is_first",
        "every(is_last) AS is_last",
    )
    endpoints = scratch.store(endpoints.filter("is_first OR is_last"))
    edge_positions = steps.select("edge", "row_key", "position")
    return aggregate(
        salted_join(
            edge_positions, endpoints, ["edge"], ["row_key", "position"], "inner"
        ),
        ["row_key"],
        "sort_array(collect_set(position) FILTER (WHERE is_first)) AS firsts",
        "sort_array(collect_set(position) FILTER (WHERE is_last)) AS lasts",
    )


def _find_false_positive_spans(texts_with_paths: DataFrame, window: int) -> DataFrame:
    """Return, per document, the indices of the candidate spans whose text occurs only once.

    Finding false positives instead of confirmed duplicates avoids a join: a unique digest retains
    its only location through aggregation, and frequent digests are pre-aggregated map-side.
    """
    digests = map_rows(
        texts_with_paths,
        ["row_key"],
        ["text", "firsts", "lasts"],
        partial(_hash_spans, window=window),
        "digests ARRAY<BINARY>",
    )
    spans = digests.selectExpr("row_key.*", "posexplode(digests) AS (span, digest)")
    location_exprs = (
        f"min({name}) AS {name}" for name in ("doc_id", "text_hash", "span")
    )
    unique_spans = aggregate(
        spans, ["digest"], "count(*) AS places", *location_exprs
    ).filter("places = 1")
    group_keys = ["struct(doc_id, text_hash) AS row_key"]
    return aggregate(unique_spans, group_keys, "collect_list(span) AS refuted")


def _min_kmer_size(window: int) -> int:
    """Return the smallest k that leaves no gap between the minimizers of adjacent windows."""
    return window // 2 + 1


def _select_minimizers(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimizers of a text's sliding windows."""
    words, k = text.split(), _min_kmer_size(window)
    if len(words) < window:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    multipliers = hash_words([b"%d" % offset for offset in range(k)]) | np.uint64(1)
    kmer_hashes = np.correlate(hash_words(words), multipliers).view(np.int64)
    windows = sliding_window_view(kmer_hashes, window - k + 1)
    is_minimizer = np.zeros(len(kmer_hashes), bool)
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        min_offsets = windows[start : start + _WINDOWS_AT_ONCE].argmin(axis=1)
        is_minimizer[start + np.arange(len(min_offsets)) + min_offsets] = True
    return np.flatnonzero(is_minimizer).astype(np.int32), kmer_hashes[is_minimizer]


def _get_candidate_spans(
    firsts: list[int], lasts: list[int], word_count: int, window: int
) -> np.ndarray:
    """Return start and stop offsets of long paths and of windows that cross any path boundary."""
    k = _min_kmer_size(window)
    window_count = word_count - window + 1
    starts = np.array(firsts)
    stops = np.array(lasts) + k
    is_long = stops - starts >= window
    overlaps_path = _build_coverage_mask(
        starts + k - window, stops - k + 1, window_count
    )
    within_path = _build_coverage_mask(
        starts[is_long], stops[is_long] - window + 1, window_count
    )
    boundary_starts = np.flatnonzero(overlaps_path & ~within_path)
    return np.hstack(
        [(starts[is_long], stops[is_long]), (boundary_starts, boundary_starts + window)]
    )


def _hash_spans(
    text: bytes, firsts: list[int], lasts: list[int], window: int
) -> tuple[list]:
    words = text.split()
    normalized_text = b" ".join(words)
    offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    spans = offsets[_get_candidate_spans(firsts, lasts, len(words), window)].tolist()
    return (
        [
            sha256(normalized_text[start : stop - 1]).digest()[:_DIGEST_BYTES]
            for start, stop in zip(*spans)
        ],
    )


def _remove_confirmed_spans(
    text: bytes,
    firsts: list | None,
    lasts: list | None,
    refuted: list | None,
    window: int,
) -> tuple:
    """Remove confirmed spans and return the remaining text, word counts and removed ranges."""
    words = text.split()
    if firsts is None:
        return b" ".join(words), len(words), 0, [], []
    confirmed_spans = np.delete(
        _get_candidate_spans(firsts, lasts, len(words), window), refuted or [], axis=1
    )
    is_removed = _build_coverage_mask(*confirmed_spans, len(words))
    transitions = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    boundaries = [0, *transitions, len(words)]
    remaining_words = [
        word
        for start, stop in zip(boundaries[::2], boundaries[1::2])
        for word in words[start:stop]
    ]
    return (
        b" ".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        transitions[::2],
        transitions[1::2],
    )


def _build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of the indices below ``size`` covered by any half-open range."""
    start_counts, stop_counts = (
        np.bincount(offsets.clip(0, size), minlength=size + 1)
        for offsets in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0
