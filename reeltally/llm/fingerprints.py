"""Fingerprints that identify which paragraphs differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (IBLT) sketch. The digest of each distinct
paragraph is inserted into one cell in each of three rows. A cell stores the count of its digests,
their XOR and the XOR of their checksums. Subtracting one sketch from another cancels all shared
paragraphs, regardless of their number. The difference is decoded by peeling: a digest is recovered
from a pure (single-digest) cell and removed from its other cells, which may become pure in turn. If
peeling stalls, the difference was too large for the sketch, and both texts are sketched again at
four times the width.

A paragraph is a non-blank line; order and duplicates are ignored. Everything is a per-row SQL
expression, so no shuffle is needed. Sketches are sorted lists of their non-empty cells, which keeps
the cost near O(n log n) for a text of n paragraphs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reeltally.functions.sql import identifier, let

_SKETCH_ROWS = 3
_FINGERPRINT_WIDTH = 8
_RETRY_WIDTHS = [_FINGERPRINT_WIDTH * 4**retry for retry in range(14)]
# Peeling that needs more steps than this has nearly stalled, so retry with a wider sketch instead.
_PEELING_STEPS = 24

# Cell fields and their widths, in hex digits, in a serialized fingerprint.
_FIELD_DIGITS = {"entries": 8, "digests": 16, "checksums": 8}
_CELL_DIGITS = sum(_FIELD_DIGITS.values())

_EMPTY_DIGESTS = "CAST(array() AS ARRAY<BIGINT>)"
_UNDECODED_DIFF = (
    "CAST(NULL AS STRUCT<removed: ARRAY<BIGINT>, added: ARRAY<BIGINT>, cells: INT>)"
)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a fixed-length ``fingerprint`` of 768 hex digits.

    Null, empty and blank texts yield all zeros. Duplicate rows and null ids are preserved.
    """
    return documents.selectExpr("doc_id", f"{_fingerprint_expr('text')} AS fingerprint")


def compare_versions(
    documents: DataFrame, versions: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's ``text`` with the text columns listed in ``versions``.

    Returns the ``keep`` columns, the ``fingerprint`` of the text, and a struct column named after
    each version, containing:

    - ``fingerprint``: the fingerprint of the version,
    - ``removed`` and ``added``: the sorted digests (``xxhash64``) of the paragraphs found only in
      the text and only in the version, respectively,
    - ``cells``: the size of the sketch that decoded the difference, and
    - ``likeness``: the Jaccard similarity of the two paragraph sets.

    Null text is treated as empty, and two texts without paragraphs have similarity 1. Every input
    row produces one output row, including duplicates. Other columns are ignored.
    """
    keep_cols = list(map(identifier, keep))
    version_cols = list(map(identifier, versions))
    old = f"struct(text, {_fingerprint_expr('text')} AS fingerprint) AS _old"
    sketched = documents.selectExpr(*keep_cols, *version_cols, old)
    comparisons = (
        f"{_compare_version_expr('_old', version)} AS {version}"
        for version in version_cols
    )
    return sketched.selectExpr(*keep_cols, "_old.fingerprint", *comparisons)


def _compare_version_expr(old: str, new_text: str) -> str:
    def sketch_expr(stored: str, text: str) -> str:
        return f"IF(width = {_FINGERPRINT_WIDTH}, {stored}, {_build_sketch(text, 'width')})"

    difference = _subtract_sketches(
        sketch_expr("old_cells", f"{old}.text"), sketch_expr("new_cells", new_text)
    )
    widths = ", ".join(map(str, _RETRY_WIDTHS))
    retry = (
        f"(solved, width) -> coalesce(solved, {_peel_difference(difference, 'width')})"
    )
    similarity = (
        "try_divide(paragraphs - size(found.removed), paragraphs + size(found.added))"
    )
    return let(
        "struct(new_print AS fingerprint, found.removed AS removed, found.added AS added,"
        f" found.cells AS cells, coalesce({similarity}, 1D) AS likeness)",
        new_print=_fingerprint_expr(new_text),
        old_cells=_sketch_from_hex(f"{old}.fingerprint"),
        new_cells=_sketch_from_hex("new_print"),
        paragraphs=f"aggregate(old_cells, 0L, (total, c) -> total + c.entries) DIV {_SKETCH_ROWS}",
        found=f"aggregate(array({widths}), {_UNDECODED_DIFF}, {retry})",
    )


def _fingerprint_expr(text: str) -> str:
    hex_fields = ", ".join(
        f"lpad(hex(coalesce(c.{field}, 0L)), {num_digits}, '0')"
        for field, num_digits in _FIELD_DIGITS.items()
    )
    cell = let(f"concat({hex_fields})", c="try_element_at(by_place, place)")
    indices = f"sequence(0L, {_SKETCH_ROWS * _FINGERPRINT_WIDTH - 1}L)"
    return let(
        f"lower(array_join(transform({indices}, place -> {cell}), ''))",
        occupied=_build_sketch(text, str(_FINGERPRINT_WIDTH)),
        by_place="map_from_arrays(occupied.place, occupied)",
    )


def _sketch_from_hex(fingerprint: str) -> str:
    fields, start = [], 1
    for num_digits in _FIELD_DIGITS.values():
        fields.append(
            f"CAST(conv(substr(digits, {start}, {num_digits}), 16, -10) AS BIGINT)"
        )
        start += num_digits
    cells = f"regexp_extract_all({fingerprint}, '.{{{_CELL_DIGITS}}}', 0)"
    return f"transform({cells}, (digits, place) -> {_build_cell('CAST(place AS BIGINT)', *fields)})"


def _build_sketch(text: str, width: str) -> str:
    lines = rf"split(replace(coalesce({text}, ''), '\r\n', '\n'), '\n')"
    paragraphs = rf"filter({lines}, line -> btrim(line, ' \t\r') != '')"
    digests = (
        f"array_distinct(transform({paragraphs}, paragraph -> xxhash64(paragraph)))"
    )
    return _merge_cells(_digests_to_cells(digests, width, "1L"))


def _build_cell(index: str, entries: str, digests: str, checksums: str) -> str:
    return (
        f"named_struct('place', {index}, 'entries', {entries},"
        f" 'digests', {digests}, 'checksums', {checksums})"
    )


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}), 32)"


def _digests_to_cells(digests: str, width: str, sign: str) -> str:
    """Return SQL for the single-digest cells that insert each digest, or delete it with sign -1."""
    indices = (
        f"{row} * {width} + pmod(xxhash64(d, {row}), {width})"
        for row in range(_SKETCH_ROWS)
    )
    cells = ", ".join(
        _build_cell(index, sign, "d", _checksum("d")) for index in indices
    )
    return f"flatten(transform({digests}, d -> array({cells})))"


def _merge_cells(cells: str) -> str:
    """Return SQL that merges cells with the same index and drops those that cancel out."""
    combined = _build_cell(
        "x.place",
        "x.entries + y.entries",
        "x.digests ^ y.digests",
        "x.checksums ^ y.checksums",
    )
    run_tail = "slice(sorted, start + 2, coalesce(get(starts, run + 1), size(sorted)) - start - 1)"
    sums = f"transform(starts, (start, run) -> aggregate({run_tail}, sorted[start], (x, y) -> {combined}))"
    return let(
        f"filter({sums}, c -> c.entries != 0 OR c.digests != 0 OR c.checksums != 0)",
        sorted=f"sort_array({cells})",
        starts="filter(transform(sorted, (c, i) -> i),"
        " i -> i = 0 OR sorted[i].place != sorted[i - 1].place)",
    )


def _subtract_sketches(old: str, new: str) -> str:
    negated = _build_cell("c.place", "-c.entries", "c.digests", "c.checksums")
    return _merge_cells(f"concat({old}, transform({new}, c -> {negated}))")


def _peel_difference(difference: str, width: str) -> str:
    """Return SQL that decodes the removed and added digests, or yields null if peeling stalls."""

    def pure_digests_expr(sign: int) -> str:
        is_pure = f"c.entries = {sign} AND c.checksums = {_checksum('c.digests')}"
        return f"array_distinct(transform(filter(state.rest, c -> {is_pure}), c -> c.digests))"

    def state_expr(remaining: str, removed: str, added: str, stalled: str) -> str:
        return f"struct({remaining} AS rest, {removed} AS removed, {added} AS added, {stalled} AS stuck)"

    inverse_cells = f"{_digests_to_cells('lost', width, '-1L')}, {_digests_to_cells('gained', width, '1L')}"
    next_state = state_expr(
        _merge_cells(f"concat(state.rest, {inverse_cells})"),
        "concat(state.removed, lost)",
        "concat(state.added, gained)",
        "size(lost) + size(gained) = 0",
    )
    step = let(next_state, lost=pure_digests_expr(1), gained=pure_digests_expr(-1))
    decoded = (
        "struct(sort_array(state.removed) AS removed, sort_array(state.added) AS added,"
        f" {_SKETCH_ROWS} * {width} AS cells)"
    )
    return (
        f"aggregate(sequence(1, {_PEELING_STEPS}),"
        f" {state_expr(difference, _EMPTY_DIGESTS, _EMPTY_DIGESTS, 'false')},"
        f" (state, step) -> IF(state.stuck OR size(state.rest) = 0, state, {step}),"
        f" state -> IF(size(state.rest) = 0, {decoded}, NULL))"
    )
