import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import bpe, queries
from reeltally.llm.vocabulary import load_vocabulary
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_rows

FRAGMENTS = [
    *"'''   \t\n\u00a0\u0085\x1cstmdS1٣é😀.!-a",
    *("re", "ve", "ll", "aaaa", "....", " the", "<|endoftext|>", "<|endof", "text|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_encode_matches_tokenizers_library(vocabulary, library, texts):
    (ids,) = bpe._encode_block(pa.array(texts, pa.binary()), vocabulary)
    assert ids.to_pylist() == encode_with_library(library, texts)


def test_pre_tokenization_matches_tokenizers_library_for_all_characters(
    vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    pre_tokens = vocabulary.split([text.encode()]).values.to_pylist()
    spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert pre_tokens == [text[start:stop].encode() for start, stop in spans]


@settings(max_examples=200, deadline=None, database=None)
@given(
    ids=st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)), min_size=1
    )
)
def test_decode_matches_tokenizers_library(vocabulary, library, ids):
    (texts,) = bpe._decode_block(pa.array(ids, pa.list_(pa.int32())), vocabulary.tokens)
    assert texts == library.decode_batch(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(odd_documents, no_documents, vocabulary, library):
    rows = [(doc_id, text or "") for doc_id, text, _ in samples.make_edge_case_rows()]
    encoded = bpe.encode(odd_documents, vocabulary)
    actual = sorted(row["token_ids"] for row in collect_rows(encoded))
    assert actual == sorted(encode_with_library(library, [text for _, text in rows]))
    assert collect_multiset(
        bpe.decode(encoded, vocabulary), "doc_id", "text"
    ) == Counter(rows)
    assert collect_multiset(
        bpe.encode_and_decode(odd_documents, vocabulary), "doc_id", "decoded"
    ) == Counter(rows)
    assert bpe.decode(bpe.encode(no_documents, vocabulary), vocabulary).isEmpty()


def test_decode_handles_null_ids_and_invalid_utf8(spark, vocabulary):
    token_ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, -1, 64)) AS rows(doc_id, token_ids)"
    )
    assert collect_multiset(bpe.decode(token_ids_df, vocabulary), "doc_id", "text") == {
        (1, ""): 1,
        (2, "a"): 1,
    }
    # The invalid UTF-8 byte is synthetic test data.
    invalid_df = bpe.encode(
        spark.sql("SELECT 1 AS doc_id, STRING(X'61FF') AS text"), vocabulary
    )
    assert collect_multiset(bpe.decode(invalid_df, vocabulary), "text") == {
        ("a\ufffd",): 1
    }


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, small_dir, library):
    documents = read_table_rows(small_dir, "documents")
    expected = Counter()
    for row, ids in zip(
        documents, encode_with_library(library, [row["text"] for row in documents])
    ):
        hash_inputs = (",".join(map(str, ids)), row["text"])
        expected[
            row["doc_id"],
            len(ids),
            *(sha256(s.encode()).hexdigest() for s in hash_inputs),
        ] += 1
    assert collect_multiset(queries.token_round_trip(spark, small_dir), "*") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
