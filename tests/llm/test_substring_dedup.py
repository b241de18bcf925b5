import random
from collections import Counter

import pytest

from reeltally.llm import queries, queries_sql, substring_dedup
from reeltally.llm.corpus import ROW_KEY, TEXT_BYTES, ScratchWorkspace
from reeltally.llm.substring_dedup import remove_repeated_spans
from tests.llm import samples
from tests.llm.support import collect_multiset, query_rows
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("doc_id", "text", "n_words", "n_removed")


def reference_substring_dedup(rows, window):
    tokenized_texts = [tuple((row[1] or "").encode().split()) for row in rows]
    window_starts = [range(len(words) - window + 1) for words in tokenized_texts]
    window_counts = Counter(
        words[i : i + window]
        for words, starts in zip(tokenized_texts, window_starts)
        for i in starts
    )
    expected = Counter()
    for row, words, starts in zip(rows, tokenized_texts, window_starts):
        removed_positions = {
            j
            for i in starts
            if window_counts[words[i : i + window]] > 1
            for j in range(i, i + window)
        }
        deduplicated_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            row[0], deduplicated_text.decode(), len(words), len(removed_positions)
        ] += 1
    return expected


def make_distinct_words(prefix, count):
    return " ".join(f"{prefix}{number}" for number in range(count))


def test_query_matches_brute_force_window_counts(spark, small_dir):
    actual = collect_rows(queries.repeated_spans(spark, small_dir))
    assert_same_rows(actual, query_rows(small_dir, queries_sql.REPEATED_SPANS))


@pytest.mark.parametrize(
    "window, letters", [(1, "abcdefghij"), (12, "ab"), (35, "abc")]
)
def test_matches_reference_on_highly_branching_graph(
    spark, tiny_pieces, window, letters
):
    rng = random.Random(window)
    passage = rng.choices(letters, k=300)
    texts = ["a " * 80, "a b " * 60, "z " * window, "y " * (window + 1), "lonely"]
    for _ in range(60):
        start = rng.randrange(250)
        copied_span = passage[start : start + rng.randrange(90)]
        texts.append(" ".join(rng.choices(letters, k=rng.randrange(40)) + copied_span))
    rows = list(enumerate(texts))
    result_df = remove_repeated_spans(samples.make_documents(spark, rows), window)
    assert collect_multiset(result_df, *COLUMNS) == reference_substring_dedup(
        rows, window
    )


def test_removes_only_repeated_spans_at_least_one_window_long(spark):
    short_span = make_distinct_words("s", 34)
    full_span = make_distinct_words("f", 35)
    rows = [
        (0, f"a {short_span} b {full_span} c"),
        (1, f"{full_span}\nd\t{short_span}"),
    ]
    actual = collect_rows(remove_repeated_spans(samples.make_documents(spark, rows)))
    assert {row["doc_id"]: (row["text"], row["removed"]) for row in actual} == {
        0: (f"a {short_span} b c", [{"start": 36, "stop": 71}]),
        1: (f"d {short_span}", [{"start": 0, "stop": 35}]),
    }


def test_long_repeated_span_compacts_to_one_path(spark):
    passage = make_distinct_words("p", 3_000)
    documents = samples.make_documents(
        spark, [(0, passage), (1, f"before {passage} after")]
    )
    texts = documents.selectExpr(ROW_KEY, f"{TEXT_BYTES} AS text")
    with ScratchWorkspace(spark) as scratch:
        walks = substring_dedup._build_document_walks(texts, 35, scratch)
        paths = collect_rows(substring_dedup._find_repeated_paths(walks, scratch))
    assert [len(row["firsts"]) for row in paths] == [1, 1]
    assert all(row["lasts"][0] - row["firsts"][0] > 2_900 for row in paths)


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    original_hash_words = substring_dedup.hash_words
    monkeypatch.setattr(
        substring_dedup,
        "hash_words",
        lambda words: original_hash_words([w[1:] for w in words]),
    )
    rows = [(0, make_distinct_words("a", 200)), (1, make_distinct_words("b", 200))]
    assert collect_multiset(
        remove_repeated_spans(samples.make_documents(spark, rows)), "n_removed"
    ) == {(0,): 2}


def test_handles_edge_case_rows(odd_documents, no_documents):
    actual = collect_multiset(remove_repeated_spans(odd_documents), *COLUMNS)
    assert actual == reference_substring_dedup(samples.make_edge_case_rows(), 35)
    assert remove_repeated_spans(no_documents).isEmpty()
