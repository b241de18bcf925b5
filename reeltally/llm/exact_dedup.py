"""Exact deduplication using content-defined chunking.

Texts are split after each sentence whose hash has a given remainder, so a passage gets the same
chunk boundaries wherever it appears. Chunks are deduplicated by content, which is the only step
that shuffles text. This also detects hash collisions: different chunks with the same digest get
distinct variant numbers. A text's manifest (the ``recipe`` column) lists its chunk identifiers, so
two texts are equal if and only if their manifests are, even when hashes collide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate, let, string_literal
from reeltally.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT,
    ScratchWorkspace,
    filter_by_verdicts,
    materialize_result,
)
from reeltally.operators.joins import salted_join, size_aware_join

SENTENCES_PER_CHUNK = 16

# A sentence ends at the next full stop or newline, or after at most 1,024 characters.
_SENTENCE = string_literal(r"(?s)[^.\n]{0,1023}.")
_MAX_SENTENCES_PER_CHUNK = 256

_SOURCE = (
    f"struct({', '.join(IDENTITY_COLUMNS)}, sha2({TEXT}, 256) AS text_sha256) AS source"
)


def build_chunk_manifests(
    documents: DataFrame,
    sentences_per_chunk: int = SENTENCES_PER_CHUNK,
    digest_bits: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``text_sha256`` and manifest (``recipe``).

    A manifest lists the ``digest`` and ``variant`` of each chunk in order, and is empty for null
    or empty text. The variant is 0 unless different chunks in these documents share the digest.
    Lowering ``digest_bits`` therefore increases run time, but never causes false matches.
    """
    chunks = _split_into_chunks(TEXT, sentences_per_chunk)
    digest = f"shiftright(xxhash64(chunk), {64 - digest_bits})"
    manifests = documents.selectExpr(
        _SOURCE, f"transform({chunks}, chunk -> {digest}) AS digests"
    )
    variant = "0"
    with ScratchWorkspace(documents.sparkSession) as scratch:
        distinct_chunks = documents.selectExpr(f"explode({chunks}) AS chunk").distinct()
        digest_counts = aggregate(
            distinct_chunks, [f"{digest} AS digest"], "count(*) AS chunks"
        )
        collisions = scratch.store(digest_counts.filter("chunks > 1").select("digest"))
        if not collisions.isEmpty():
            doc_chunks = documents.selectExpr(_SOURCE, f"{chunks} AS chunks")
            doc_chunks = doc_chunks.selectExpr(
                "source", "posexplode_outer(chunks) AS (place, chunk)"
            )
            doc_chunks = doc_chunks.filter("chunk IS NOT NULL").selectExpr(
                "*", f"{digest} AS digest"
            )
            manifests = manifests.join(
                _resolve_digest_collisions(doc_chunks, collisions, scratch),
                "source",
                "left",
            )
            variant = "coalesce(try_element_at(variants, place), 0)"
        manifest = f"transform(digests, (d, place) -> struct(d AS digest, {variant} AS variant))"
        return materialize_result(
            manifests.selectExpr("source.*", f"{manifest} AS recipe")
        )


def find_exact_duplicates(
    documents: DataFrame,
    sentences_per_chunk: int = SENTENCES_PER_CHUNK,
    digest_bits: int = 64,
) -> DataFrame:
    """Group rows by identical text and return each row's ``keep_id`` and ``group_size``.

    The row with the largest id in each group is marked as ``kept``; null ids rank lowest. The output
    also includes ``doc_id``, ``text_sha256`` and ``text_hash``. Null and empty texts form one
    group. Every occurrence of a duplicate row is counted and returned. Other columns are ignored,
    and empty input yields no rows.
    """
    manifests = build_chunk_manifests(documents, sentences_per_chunk, digest_bits)
    manifests = manifests.withColumn("recipe", F.col("recipe").cast("string"))
    groups = aggregate(
        manifests, ["recipe"], "max(doc_id) AS largest_id", "count(*) AS copies"
    )
    duplicate_groups = materialize_result(groups.filter("copies > 1"))
    return salted_join(
        manifests, duplicate_groups, ["recipe"], ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(largest_id, doc_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "doc_id <=> coalesce(largest_id, doc_id) AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id and all its columns."""
    return filter_by_verdicts(documents, find_exact_duplicates(documents), once=True)


def _split_into_chunks(text: str, sentences_per_chunk: int) -> str:
    """Return SQL that splits a text into chunks whose concatenation is the original text."""
    is_boundary = f"pmod(xxhash64(sentence), {sentences_per_chunk}) = 0 OR i + 1 = size(sentences)"
    max_sentences = _MAX_SENTENCES_PER_CHUNK
    forced_boundaries = (
        f"reverse(sequence(cut, coalesce(get(cuts, i - 1), 0) + 1, -{max_sentences}))"
    )
    start = "coalesce(get(stops, i - 1), 0)"
    chunk = f"array_join(slice(sentences, {start} + 1, stop - {start}), '')"
    boundary_markers = (
        f"transform(sentences, (sentence, i) -> IF({is_boundary}, i + 1, 0))"
    )
    return let(
        f"transform(stops, (stop, i) -> {chunk})",
        sentences=f"regexp_extract_all({text}, {_SENTENCE}, 0)",
        cuts=f"filter({boundary_markers}, cut -> cut > 0)",
        stops=f"flatten(transform(cuts, (cut, i) -> {forced_boundaries}))",
    )


def _resolve_digest_collisions(
    doc_chunks: DataFrame, collisions: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Map the position of each colliding chunk to its variant number, per source document."""
    salt_cols = ["source", "place"]
    colliding_chunks = scratch.store(
        size_aware_join(doc_chunks, collisions, ["digest"], salt_cols, "left_semi")
    )
    variant = "row_number() OVER (PARTITION BY digest ORDER BY chunk) - 1 AS variant"
    variant_lookup = scratch.store(
        colliding_chunks.select("digest", "chunk").distinct().selectExpr("*", variant)
    )
    resolved = salted_join(
        colliding_chunks, variant_lookup, ["digest", "chunk"], salt_cols, "inner"
    )
    variants = "map_from_entries(collect_set(struct(place, variant))) AS variants"
    return aggregate(resolved, ["source"], variants)
