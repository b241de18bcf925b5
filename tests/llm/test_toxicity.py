import random
import string
import zlib

import numpy as np
import pytest

from reeltally.llm import queries, toxicity
from reeltally.llm.toxicity import (
    Examples,
    minimise_risk,
    score_toxicity,
    train_toxicity,
    train_toxicity_on_labels,
)
from tests.llm import samples
from tests.llm.support import read_table_rows
from tests.support import collect_rows

# Made-up insults.
INSULTS = ["grumbler", "snarkface", "blorg", "zwindle"]


def make_rows_with_insults():
    """Generate 600 synthetic (id, text) rows, of which the first 120 are toxic."""
    rng = random.Random(0)
    rows = [(n, samples.generate_prose(n, rng.randrange(20, 200))) for n in range(600)]
    rows[:120] = [
        (n, f"{text} {' '.join(rng.sample(INSULTS, 2))}") for n, text in rows[:120]
    ]
    return rows


def make_long_toxic_text(word_count):
    """Generate random words that appear in no other text, followed by an insult."""
    rng = random.Random(1)
    rare_words = (
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(word_count)
    )
    return " ".join([*rare_words, INSULTS[0]])


def scores_by_id(documents, model):
    return {
        row["doc_id"]: row["score"]
        for row in collect_rows(score_toxicity(documents, model))
    }


def test_detects_unlabelled_toxic_texts(spark):
    rng = random.Random(0)
    rows = [(n, samples.generate_prose(n, rng.randrange(20, 200))) for n in range(600)]
    rows[:120] = [
        (n, f"{text} {' '.join(rng.sample(INSULTS, 2))}") for n, text in rows[:120]
    ]
    corpus = samples.make_documents(spark, rows)
    model = train_toxicity(
        corpus.filter("doc_id < 40"), corpus, prior=0.2, max_examples=400
    )
    long_toxic_row = (600, f"{samples.generate_prose(600, 20_000)} ZWINDLE! Grumblers.")
    scores = collect_rows(
        score_toxicity(samples.make_documents(spark, [*rows, long_toxic_row]), model)
    )
    flagged = {row["doc_id"] for row in scores if row["score"] >= 0.5}
    assert flagged - set(range(120)) == {600}
    assert len(flagged & set(range(40, 120))) / 80 > 0.8


def test_labelled_duplicates_of_long_toxic_text_do_not_reduce_recall(spark):
    def train_and_score(copies):
        text = make_long_toxic_text(1500)
        ids = range(600, 600 + copies)
        corpus = samples.make_documents(
            spark, [*make_rows_with_insults(), *((n, text) for n in ids)]
        )
        labels = [(n, 1, int(n < 120 or n in ids)) for n in (*range(0, 600, 3), *ids)]
        model = train_toxicity_on_labels(corpus, samples.make_labels(spark, labels))
        return scores_by_id(corpus.filter("doc_id < 600 AND doc_id % 3 > 0"), model)

    held_out_scores = train_and_score(copies=100)
    flagged = {doc_id for doc_id, score in held_out_scores.items() if score >= 0.5}
    assert flagged <= set(range(120))
    assert len(flagged) / 80 > 0.8
    assert held_out_scores == pytest.approx(train_and_score(copies=1))


def test_every_word_with_enough_evidence_becomes_a_feature(spark):
    text = make_long_toxic_text(20_000)
    near_duplicates = [
        (600 + n, f"{text} {samples.generate_prose(n, 5)}") for n in range(3)
    ]
    corpus = samples.make_documents(
        spark, [*make_rows_with_insults(), *near_duplicates]
    )
    model = train_toxicity(
        corpus.filter("doc_id < 40 OR doc_id >= 600"), corpus, prior=0.2
    )
    assert len(model.cues) > 2**16
    assert model.weights[2**16 : -2].any()
    flagged = {
        doc_id for doc_id, score in scores_by_id(corpus, model).items() if score >= 0.5
    }
    assert flagged.isdisjoint(range(120, 600))
    assert len(flagged & set(range(40, 120))) / 80 > 0.8


def test_training_uses_all_unlabelled_texts_regardless_of_block_count(
    spark, monkeypatch
):
    # Limit the steps: with multiple blocks each runs Spark jobs, and mismatched sums show up early.
    monkeypatch.setattr(toxicity, "_STEPS", 20)
    corpus = samples.make_documents(spark, make_rows_with_insults())

    def fit_weights(max_examples):
        return train_toxicity(
            corpus.filter("doc_id < 40"), corpus, 0.2, max_examples
        ).weights

    expected = pytest.approx(fit_weights(max_examples=600), abs=1e-6)
    assert fit_weights(max_examples=40) == expected
    monkeypatch.setattr(toxicity, "_BLOCK_ENTRIES", 400)
    assert fit_weights(max_examples=40) == expected


def test_merged_example_is_weighted_by_text_count():
    merged = Examples(2, np.arange(2), np.arange(2), np.ones(2), texts=np.array([3, 1]))
    unmerged = Examples(4, np.arange(4), np.array([0, 0, 0, 1]), np.ones(4))
    weights = np.array([0.5, -1])
    assert merged.sums(weights) == pytest.approx(unmerged.sums(weights))


def test_estimated_non_toxic_risk_stays_non_negative():
    def make_examples(feature_indices):
        row_indices = np.arange(len(feature_indices))
        column_indices = np.concatenate(
            [feature_indices, np.full(len(feature_indices), 21)]
        )
        return Examples(
            len(feature_indices),
            np.tile(row_indices, 2),
            column_indices,
            np.ones(2 * len(feature_indices)),
        )

    positive = make_examples(np.arange(10))
    unlabelled = make_examples(np.arange(100) % 10 + 10)
    weights = minimise_risk(positive, unlabelled, 0.3, np.zeros(22))
    non_toxic_risk = (
        unlabelled.scores(weights).mean() - 0.3 * positive.scores(weights).mean()
    )
    assert positive.scores(weights).min() > 0.9
    assert non_toxic_risk == pytest.approx(0, abs=0.05)


def test_predicts_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    y_pred, y_true = np.array(
        [(row["predicted"], labels_by_id[row["doc_id"]]) for row in held_out]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.9


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 1)], [(7, 1, 1), (7, 1, 1), (8, 0, 1), (4, 1, None), (None, 1, 0)]],
)
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(
    spark, odd_documents, labels
):
    labels = samples.with_conflicting_columns(samples.make_labels(spark, labels))
    rows = collect_rows(
        score_toxicity(odd_documents, train_toxicity_on_labels(odd_documents, labels))
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == len(samples.make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert scores[1] == scores[2] and scores[7] == scores[8]


def test_falls_back_to_prior_when_sample_excludes_all_duplicate_rows(spark):
    duplicates = samples.make_documents(spark, [(1, "blorg")] * 500)
    model = train_toxicity(duplicates, duplicates, prior=0.2, max_examples=1)
    assert score_toxicity(duplicates, model).first().score == pytest.approx(0.2)


def test_handles_empty_input(spark, no_documents):
    model = train_toxicity_on_labels(
        no_documents, samples.make_labels(spark, [(1, 1, 1)])
    )
    assert score_toxicity(no_documents, model).isEmpty()
