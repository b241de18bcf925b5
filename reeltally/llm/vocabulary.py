"""An array-backed byte-level BPE vocabulary and its pre-tokenizer."""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
# English contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

NO_RANK = -1


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a tokenizer file, small enough to serialise with each task."""

    # Lookups from token id to bytes, and from a single byte to its token id.
    tokens: pa.Array
    byte_ids: np.ndarray
    # Mergeable id pairs packed into sorted integer keys, and the merge rank of each.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    # The token id produced by each merge, indexed by rank.
    merged_ids: np.ndarray
    # Added tokens, such as the end-of-document marker, which are matched before pre-tokenization.
    added_ids: dict[bytes, int]
    character_classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``NO_RANK`` if it has no merge rule."""
        keys = _pack_pair_keys(left, right)
        positions = np.searchsorted(self.pairs, keys).clip(max=len(self.pairs) - 1)
        return np.where(
            self.pairs[positions] == keys, self.pair_ranks[positions], NO_RANK
        )

    def split(self, texts: list[bytes]) -> pa.ListArray:
        """Split each UTF-8 text into pre-tokens. No token crosses a pre-token boundary.

        A pre-token is an added token, a contraction, or a run of letters, numbers or other symbols
        with at most one leading space. Remaining whitespace also forms pre-tokens, with the last
        whitespace character before a word split from the rest.
        """
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        # The byte offset of each character, plus an end sentinel.
        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        code_points = np.frombuffer((data + b" ").decode().encode("utf-32-le"), "<u4")
        added_spans = np.searchsorted(
            char_offsets, self._added_spans(data, text_offsets)
        )
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
            added_spans.ravel()
        ] = True
        is_start = _find_pretoken_starts(
            code_points, self.character_classes[code_points], is_boundary
        )
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        pretoken_offsets = char_offsets[is_start].astype(np.int32)
        buffers = [None, pa.py_buffer(pretoken_offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.binary(), len(pretoken_offsets) - 1, buffers
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(pretoken_offsets, text_offsets), pretokens
        )

    def _added_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.added_ids:
            longest_first = sorted(self.added_ids, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, stop in zip(
                text_offsets[:-1].tolist(), text_offsets[1:].tolist()
            ):
                spans += [match.span() for match in pattern.finditer(data, start, stop)]
        return np.array(spans, np.int64).reshape(-1, 2)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format. Other types raise ``ValueError``."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    added_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {token_id: text for text, token_id in added_ids.items()}
    for token, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(
                char_to_byte[character] for character in token
            )
    merges = [
        r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
    ]
    left, right, merged = np.array(
        [[vocab[a], vocab[b], vocab[a + b]] for a, b in merges]
    ).T
    pairs = _pack_pair_keys(left, right)
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        ),
        byte_ids=np.array(
            [vocab[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        pairs=np.sort(pairs),
        pair_ranks=np.argsort(pairs).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        added_ids=added_ids,
        character_classes=_build_character_classes(),
    )


def _find_pretoken_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, given a mask of text and added-token boundaries."""
    is_start = is_boundary.copy()
    is_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-1] |= (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible bytes use Latin-1, the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return visible | {chr(256 + i): byte for i, byte in enumerate(remapped)}


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    What counts as a letter depends on the Unicode version, which differs between Python and the
    ``tokenizers`` library. The classes are therefore read from the library; that is its only use here.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            all_chars
        )
        for _, (start, stop) in matches:
            classes[start:stop] = char_class
    return classes


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
