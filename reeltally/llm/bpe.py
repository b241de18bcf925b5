"""Byte-pair encoding (BPE) and decoding, using an inverted index of pair positions.

Instead of merging word by word, each task concatenates the distinct pre-tokens of its partition and
maps each pair of adjacent symbols to all its positions. Merges are then applied in ascending rank
order, each to all of its positions at once, and only the pairs adjacent to a merge are reindexed.
Large partitions are indexed a few megabytes at a time to bound memory use. No shuffle is needed.
"""

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reeltally.functions.sql import identifier
from reeltally.llm.batches import blocks, map_arrow_blocks
from reeltally.llm.corpus import TEXT
from reeltally.llm.vocabulary import NO_RANK, Vocabulary

_VALID_TEXT = f"CAST(make_valid_utf8({TEXT}) AS BINARY)"
_INDEXED_BYTES = 8 << 20
_SPLIT_BYTES = 1 << 18

# Sentinel symbols: the boundary between two pre-tokens, and the right half of a merged pair.
_BORDER, _ABSORBED = -1, -2


def encode(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text, returning the ``keep`` columns and ``token_ids``.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding. A special token that appears literally in a text is encoded as that token. Null or
    empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded,
    including duplicates, and other columns are ignored.
    """
    keep_cols = list(map(identifier, keep))
    encoder = partial(_encode_block, vocabulary=vocabulary)
    return map_arrow_blocks(
        documents,
        keep_cols,
        [_VALID_TEXT],
        encoder,
        "token_ids ARRAY<INT>",
        _INDEXED_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and ``text``.

    Special tokens are included in the text. Null and unknown ids are skipped, a null list yields an
    empty string, and an incomplete UTF-8 character is replaced with U+FFFD.
    """
    decoder = partial(_decode_block, tokens=vocabulary.tokens)
    return map_arrow_blocks(
        encoded, list(map(identifier, keep)), ["token_ids"], decoder, "text STRING"
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the output of ``encode`` plus the round-tripped text as ``decoded``, in one pass."""

    def round_trip(texts: pa.Array) -> tuple:
        (token_ids,) = _encode_block(texts, vocabulary)
        parts = blocks([pa.record_batch({"token_ids": token_ids})], 0, _SPLIT_BYTES)
        decoded = [
            text
            for part in parts
            for text in _decode_block(part[0], vocabulary.tokens)[0]
        ]
        return token_ids, decoded

    keep_cols = list(map(identifier, keep))
    output_schema = "token_ids ARRAY<INT>, decoded STRING"
    return map_arrow_blocks(
        documents, keep_cols, [_VALID_TEXT], round_trip, output_schema, _INDEXED_BYTES
    )


class _PairIndex:
    """A doubly linked list of symbols, with pair positions indexed by merge rank."""

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._rank_at = np.full(len(symbols), NO_RANK, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(np.arange(len(symbols) - 1, dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all possible merges in rank order and return the remaining symbols."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _ABSORBED]

    def _merge(self, rank: int) -> None:
        left = np.concatenate(self._positions.pop(rank))
        left = left[self._rank_at[left] == rank]
        if not len(left):
            return
        if self._symbols[left[0]] == self._symbols[self._after[left[0]]]:
            left = self._without_overlaps(np.sort(left))
        right = self._after[left]
        self._symbols[left] = self._vocabulary.merged_ids[rank]
        self._symbols[right], self._rank_at[right] = _ABSORBED, NO_RANK
        self._after[left] = self._after[right]
        self._before[self._after[left]] = left
        previous = self._before[left]
        # A predecessor that still has this rank was just merged, so it is already in ``left``.
        self._file(np.concatenate([left, previous[self._rank_at[previous] != rank]]))

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(left))
        continues_run = np.append(False, self._after[left[:-1]] == left[1:])
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return left[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions. Older entries for them become stale."""
        symbols = self._symbols
        ranks = self._vocabulary.ranks(
            symbols[positions], symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=NO_RANK)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.ListArray]:
    parts = blocks([pa.record_batch({"text": texts})], 0, _SPLIT_BYTES)
    pretokens = pa.concat_arrays(
        [vocabulary.split(part[0].to_pylist()) for part in parts]
    )
    dict_encoded = pretokens.values.dictionary_encode()
    ids = _encode_pieces(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    return (pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values),)


def _encode_pieces(pretokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each pre-token. The pre-tokens must be distinct."""
    ends = np.cumsum(pc.binary_length(pretokens).to_numpy())
    byte_ids = vocabulary.byte_ids[
        np.frombuffer(b"".join(pretokens.to_pylist()), np.uint8)
    ]
    for token, token_id in vocabulary.added_ids.items():
        if (index := pretokens.index(token).as_py()) >= 0:
            byte_ids[ends[index] - len(token) : ends[index]] = _ABSORBED
            byte_ids[ends[index] - 1] = token_id
    symbols = np.insert(byte_ids, np.append(0, ends), _BORDER)
    merged = _PairIndex(symbols, vocabulary).merge_all()
    boundaries = np.flatnonzero(merged == _BORDER)
    return pa.ListArray.from_arrays(
        boundaries - np.arange(len(boundaries)), merged[merged != _BORDER]
    )


def _decode_block(token_ids: pa.ListArray, tokens: pa.Array) -> tuple[list[str]]:
    ids = token_ids.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
    ends = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, ends), token_bytes), b""
    )
    return ([text.decode(errors="replace") for text in texts.to_pylist()],)
