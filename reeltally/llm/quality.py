"""Document quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models, each a bag of hashed unigrams and bigrams, are fitted: one on target texts
and one on the raw corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, each in proportion to its weight.
"""

import math
import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.llm.batches import count_features, hash_words, map_rows
from reeltally.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT_BYTES,
    ScratchWorkspace,
    filter_by_verdicts,
    sample_labelled_documents,
    materialize_result,
    deterministic_uniform,
)
from reeltally.operators.pieces import Pieces, Sum, running

BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 100_000

# Fraction of high-quality labels held out of the target set to calibrate the cutoff.
_HOLDOUT_FRACTION = 0.25
# Cost of dropping a high-quality document, relative to keeping a low-quality one.
_FALSE_REJECT_COST = 10

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_DITTO = 1
_PIECES_PER_TASK = 4
_BIGRAM_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fit_importance(
    target_df: DataFrame, raw_df: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each n-gram bucket.

    Counts cover all texts in both inputs and use add-one smoothing. If either input has no words,
    there is nothing to fit and all log ratios are 0.
    """
    featurize = partial(_hash_ngrams, buckets=buckets)
    counts = np.array(
        [count_features(df, featurize, buckets) for df in (target_df, raw_df)]
    )
    if not counts.any(axis=1).all():
        return np.zeros(buckets)
    target_log_probs, raw_log_probs = np.log(
        (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    )
    return target_log_probs - raw_log_probs


def importance_resample(
    documents: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``log_weight``, ``gumbel_key`` and ``kept``.

    Exactly ``fraction`` of the rows, rounded up, is kept, except that duplicate rows are kept or
    dropped together. Null or empty text has weight 1. The noise comes from a hash of the row, so
    results are deterministic and ids may be null. Other columns are ignored, and empty input
    returns no rows. Ranking is distributed, so k can be arbitrarily large.
    """
    with ScratchWorkspace(documents.sparkSession) as scratch:
        scored_df = scratch.store(_compute_gumbel_keys(documents, log_ratios, seed))
        return _flag_top_k(scored_df, math.ceil(fraction * _count_rows(scored_df)))


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Resample toward a target set of up to ``max_target_documents`` labelled ``quality`` 1.

    False rejects cost more than false accepts, so k is the larger of two estimates. The first
    treats the labels as a random sample and uses their positive rate. The second also works for
    biased labels: it finds the Gumbel key cutoff that best separates low-quality from high-quality
    documents, a quarter of the latter being held out of the target set for this purpose.

    Null labels and labels with no matching document are ignored, and duplicate labels each count.
    If there are no low-quality labels, or the target set has no words, all rows are kept. See
    ``importance_resample`` for the output schema.
    """
    valid_labels = labels.filter("quality IS NOT NULL").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    in_target = f"quality = 1 AND {deterministic_uniform('target', seed, 'doc_id')} > {_HOLDOUT_FRACTION}"
    with ScratchWorkspace(documents.sparkSession) as scratch:
        valid_labels = valid_labels.selectExpr(
            "doc_id", "quality = 1 AS good", f"{in_target} AS in_target"
        )
        valid_labels = scratch.store(valid_labels)
        target_df = sample_labelled_documents(
            documents, valid_labels.filter("in_target"), max_target_documents
        )
        log_ratios = fit_importance(target_df, documents)
        scored_df = scratch.store(_compute_gumbel_keys(documents, log_ratios, seed))
        k = row_count = _count_rows(scored_df)
        if log_ratios.any():
            k = max(
                _estimate_high_quality_rows(valid_labels, row_count),
                _count_rows_above_cutoff(scored_df, valid_labels, scratch),
            )
        return _flag_top_k(scored_df, k)


def drop_low_quality_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows kept by ``classify_quality``, with all their columns."""
    return filter_by_verdicts(documents, classify_quality(documents, labels))


def _compute_gumbel_keys(
    documents: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    """Compute each distinct row's ``log_weight``, ``gumbel_key`` and count (``repeats``)."""

    def compute_log_weight(text: bytes) -> tuple[float]:
        return (log_ratios[_hash_ngrams(text, len(log_ratios))].sum(),)

    weighted_df = map_rows(
        documents,
        IDENTITY_COLUMNS,
        [TEXT_BYTES],
        compute_log_weight,
        "log_weight DOUBLE",
    )
    distinct_df = aggregate(weighted_df, weighted_df.columns, "count(*) AS repeats")
    noise = f"-ln(-ln({deterministic_uniform('quality', seed, 'doc_id', 'text_hash')}))"
    return distinct_df.selectExpr("*", f"log_weight + {noise} AS gumbel_key")


def _flag_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    negated_df = scored_df.selectExpr("*", "-gumbel_key AS negated_key")
    num_ranges = _PIECES_PER_TASK * int(
        scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = Pieces.plan(
        negated_df, [], ["negated_key", "text_hash", "doc_id"], num_ranges
    )
    flagged_df = ranges.running(
        ranges.label(negated_df), rank=Sum("repeats")
    ).selectExpr(
        "doc_id",
        "text_hash",
        "log_weight",
        "gumbel_key",
        f"rank - repeats < {k} AS kept",
        "explode(sequence(1, repeats)) AS repeat",
    )
    return materialize_result(flagged_df.drop("repeat"))


def _count_rows(scored_df: DataFrame) -> int:
    return scored_df.selectExpr("coalesce(sum(repeats), 0)").first()[0]


def _estimate_high_quality_rows(labels: DataFrame, size: int) -> int:
    """Scale the labels' positive rate, plus two standard errors, to ``size`` rows."""
    label_count, positive_rate = labels.selectExpr("count(*)", "avg(INT(good))").first()
    unlabelled_fraction = max(0.0, 1 - label_count / size)
    return math.ceil(
        (
            positive_rate
            + 2
            * math.sqrt(
                positive_rate * (1 - positive_rate) * unlabelled_fraction / label_count
            )
        )
        * size
    )


def _count_rows_above_cutoff(
    scored_df: DataFrame, labels: DataFrame, scratch: ScratchWorkspace
) -> int:
    """Count the rows above the lowest cutoff that minimizes error cost on the held-out labels.

    Target documents are excluded because the model was fitted on them and inflates their scores.
    """
    vote_expr = f"IF(good, -{round(_FALSE_REJECT_COST / _HOLDOUT_FRACTION)}, 1)"
    votes_by_doc = aggregate(
        labels.filter("NOT in_target"), ["doc_id"], f"sum({vote_expr}) AS votes"
    )
    votes_by_key = aggregate(
        scored_df.join(votes_by_doc, "doc_id"), ["gumbel_key"], "sum(votes) AS votes"
    )
    cutoffs = running(
        scratch.store(votes_by_key), [], ["gumbel_key"], gain=Sum("votes")
    ).filter("gain > 0")
    best_cutoff = cutoffs.orderBy(F.desc("gain"), "gumbel_key").first()
    return _count_rows(
        scored_df.filter(F.col("gumbel_key") > best_cutoff.gumbel_key)
        if best_cutoff
        else scored_df
    )


def _hash_ngrams(text: bytes, buckets: int) -> np.ndarray:
    """Hash unigrams and bigrams into buckets. Tokens are lowercased words or punctuation runs."""
    tokens = _TOKEN.findall(text.decode(errors="replace").lower())
    unigrams = hash_words(" ".join(tokens).encode().split())
    # Replace consecutive repeats of a token with a sentinel, so all repetition shares one feature.
    unigrams[1:][unigrams[1:] == unigrams[:-1]] = _DITTO
    bigrams = unigrams[:-1] * _BIGRAM_FACTOR + unigrams[1:]
    return (np.concatenate([unigrams, bigrams]) % np.uint64(buckets)).astype(np.int32)
