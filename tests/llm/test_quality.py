import math

import numpy as np
import pytest

from reeltally.llm import queries
from reeltally.llm.quality import (
    drop_low_quality_documents,
    fit_importance,
    importance_resample,
)
from tests.llm import samples
from tests.llm.support import collect_multiset, read_table_rows
from tests.support import collect_rows


def compute_holdout_retention(spark, data_dir, label_filter="true"):
    """Return the retention rates of low- and high-quality documents on a one-third holdout set."""
    documents, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 3 != 0").filter(label_filter)
    retained_ids = collect_multiset(
        drop_low_quality_documents(documents, train_labels), "doc_id"
    )
    held_out = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    return (
        np.mean(
            [
                (row["doc_id"],) in retained_ids
                for row in held_out
                if row["quality"] == quality
            ]
        )
        for quality in (0, 1)
    )


def test_keeps_high_quality_and_drops_low_quality_on_holdout(spark, test_data):
    low_quality_retention, high_quality_retention = compute_holdout_retention(
        spark, str(test_data / "sf0.1")
    )
    assert high_quality_retention > 0.99 and low_quality_retention < 0.1


def test_keeps_high_quality_documents_with_balanced_labels(spark, test_data):
    balanced_filter = "quality = 0 OR pmod(xxhash64(doc_id), 6) = 0"
    low_quality_retention, high_quality_retention = compute_holdout_retention(
        spark, str(test_data / "sf0.1"), balanced_filter
    )
    assert high_quality_retention > 0.98 and low_quality_retention < 0.1


def test_query_keeps_largest_gumbel_keys(spark, small_dir):
    rows = collect_rows(queries.quality_verdicts(spark, small_dir))
    keep_flags = [
        row["kept"] for row in sorted(rows, key=lambda row: row["gumbel_key"])
    ]
    assert len(rows) == len(read_table_rows(small_dir, "documents"))
    assert keep_flags == sorted(keep_flags) and 0.8 < np.mean(keep_flags) < 0.95


def test_importance_weight_is_smoothed_likelihood_ratio(spark):
    target = samples.make_documents(spark, [(0, "good")] * 3)
    raw = samples.make_documents(spark, [(0, "Good"), (1, "bad")])
    actual = collect_rows(
        importance_resample(raw, fit_importance(target, raw, buckets=97), 1.0)
    )
    assert {
        row["doc_id"]: math.exp(row["log_weight"]) for row in actual
    } == pytest.approx({0: (4 / 100) / (2 / 99), 1: (1 / 100) / (2 / 99)})


def test_samples_exactly_k_rows_in_proportion_to_weight(spark, tiny_pieces):
    documents = samples.make_documents(
        spark, [(n, "word" if n % 2 else "") for n in range(20_000)]
    )
    sampled_df = importance_resample(documents, np.array([math.log(3)]), 0.05).filter(
        "kept"
    )
    sample_counts = collect_multiset(
        sampled_df.selectExpr("doc_id % 2 AS heavy"), "heavy"
    )
    assert sample_counts.total() == 1_000
    assert sample_counts[(1,)] / 1_000 == pytest.approx(0.75, abs=0.05)


def test_duplicate_rows_are_kept_or_dropped_together(spark):
    documents = samples.make_documents(spark, [(1, "a")] * 3 + [(2, "")] * 3)
    result_df = importance_resample(documents, np.array([100.0]), 0.2)
    assert collect_multiset(result_df, "doc_id", "kept") == {
        (1, True): 3,
        (2, False): 3,
    }


@pytest.mark.parametrize(
    "labels", [[], [(4, 0, 0)], [(1, 1, 0), (7, 1, 0), (4, None, 0), (None, 0, 0)]]
)
def test_keeps_all_edge_case_rows_when_a_label_class_is_missing(
    spark, odd_documents, labels
):
    labels = samples.with_conflicting_columns(samples.make_labels(spark, labels))
    assert collect_multiset(
        drop_low_quality_documents(odd_documents, labels), "*"
    ) == collect_multiset(odd_documents, "*")


def test_keeps_all_rows_when_high_quality_documents_have_no_words(spark, odd_documents):
    labels = samples.make_labels(spark, [(n, int(n < 4), 0) for n in range(1, 10)])
    assert collect_multiset(
        drop_low_quality_documents(odd_documents, labels), "*"
    ) == collect_multiset(odd_documents, "*")


def test_handles_empty_input(spark, no_documents):
    assert drop_low_quality_documents(
        no_documents, samples.make_labels(spark, [(1, 1, 0)])
    ).isEmpty()
