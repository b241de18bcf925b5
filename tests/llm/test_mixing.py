import math
from collections import Counter, defaultdict

import pytest

from reeltally.llm import queries
from reeltally.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    compute_copy_counts,
    compute_source_targets,
)
from reeltally.operators import joins
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_rows


def collect_targets(spark, sizes, weight_fn, **options):
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    targets = compute_source_targets(
        samples.make_documents(spark, rows), weight_fn, **options
    )
    return {row["source"]: row["target"] for row in collect_rows(targets)}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, tiny_pieces):
    # In code point order, the weights are B 5, a 2, b 1, é 5 and null 2. Of 1,500 words, B is capped
    # at 20 first. Redistributing the excess caps a, and only a's excess then caps the null source.
    sizes = {"a": 130, None: 151, "B": 10, "b": 309, "é": 400}
    expected = {"B": 20, "a": 260, None: 302, "b": 918 / 6, "é": 918 * 5 / 6}
    assert collect_targets(spark, sizes, cycling_weights([5, 2, 1])) == pytest.approx(
        expected
    )


def test_unweighted_or_empty_sources_get_zero_target(spark):
    weight_fn = named_weights({"a": 1, None: 1, "empty": 9})
    targets = collect_targets(
        spark, {"a": 10, None: 20, "empty": 0, "other": 500}, weight_fn
    )
    assert targets == {"a": 20, None: 40, "empty": 0, "other": 0}
    with pytest.raises(ValueError, match="negative"):
        collect_targets(spark, {"a": 1}, named_weights({"a": -1}))


def test_query_samples_close_to_each_source_target(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    documents = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    by_source = defaultdict(list)
    for row in collect_rows(queries.source_mix(spark, data_dir)):
        document = documents.pop(row["doc_id"])
        assert row["size"] == len(document["text"].encode().split())
        by_source[document["source"]].append(row)
    assert not documents
    for rows in by_source.values():
        target = rows[0]["target"]
        size = sum(row["size"] for row in rows)
        rate = target / size
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row["size"] ** 2 for row in rows)
        )
        assert rows[0]["source_size"] == size and rate <= 2
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["taken"] for row in rows) - target) <= 4 * stddev
    targets, sizes = zip(
        *((row["target"], row["source_size"]) for row, *_ in by_source.values())
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))


def test_edge_case_mix_matches_copy_counts_regardless_of_execution_plan(
    odd_documents, tiny_pieces, monkeypatch
):
    weight_fn = cycling_weights([5, 2, 1])
    expected = Counter()
    for row in collect_rows(
        compute_copy_counts(
            odd_documents, compute_source_targets(odd_documents, weight_fn)
        )
    ):
        expected[tuple(row["document"].values())] += row["copies"]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    mixed = mix_sources(odd_documents.repartition(3), weight_fn)
    assert mixed.columns == odd_documents.columns
    assert collect_multiset(mixed, "*") == expected and expected.total() > len(
        samples.make_edge_case_rows()
    )


def test_handles_empty_input(no_documents):
    assert mix_sources(no_documents, cycling_weights([1])).isEmpty()
