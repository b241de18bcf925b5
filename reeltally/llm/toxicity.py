"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No text is assumed to be non-toxic. The unlabelled corpus is a mixture with a known toxic fraction,
the class prior, so the negative-class risk is the risk on the corpus minus the prior times the risk
on toxic texts. A flexible model can drive this estimate below zero by overfitting, so it is clamped
at zero. This is the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

The model is linear in a text's selected features and its log length. The selected features (cues)
are hashed words and prefixes that are significantly more frequent in toxic texts than in the corpus.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltally.llm.batches import count_features, hash_words, map_rows
from reeltally.llm.corpus import (
    IDENTITY_COLUMNS,
    TEXT,
    TEXT_BYTES,
    ScratchWorkspace,
    sample_labelled_documents,
    deterministic_uniform,
)

MAX_EXAMPLES = 50_000

_WORD = re.compile(r"[^\W\d_]+")
# Prefixes of these lengths let one feature match inflected and compound forms.
_SHORTEST_STEM, _LONGEST_STEM = 4, 7
_LETTER_FACTORS = hash_words([b"%d" % position for position in range(_LONGEST_STEM)])
_BUCKET_BITS = 22
_TEXT_SLOTS = 1 << 22

# Feature selection thresholds: document frequency in toxic texts, log-likelihood ratio against the
# corpus, and estimated precision (the toxic fraction of the texts that contain the feature).
_MIN_TEXTS = 3
_MIN_EVIDENCE = 3.0
_MIN_PRECISION = 0.25
_SURE_EVIDENCE = 10.0

_TYPICAL_FEATURES = 400
_STEPS = 300
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.005
# Examples are processed in blocks of roughly this many sparse matrix entries.
_BLOCK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model, small enough to serialise with each task."""

    # The sorted hash buckets of the selected features, and the confidence in each, from 0 to 1.
    cues: np.ndarray
    trust: np.ndarray
    # One weight per selected feature, followed by the length weight and the bias.
    weights: np.ndarray


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in COO format, with one row per text and one column per weight."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    # Sample weights: the number of texts each row represents.
    texts: np.ndarray | int = 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's score, from 0 to 1."""
        return _sigmoid(
            np.bincount(self.rows, weights[self.columns] * self.values, self.size)
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the text count, the sum of the scores and that sum's gradient as one array."""
        scores = self.scores(weights)
        counts = np.broadcast_to(self.texts, self.size)
        gradient_terms = (counts * scores * (1 - scores))[self.rows] * self.values
        gradient = np.bincount(self.columns, gradient_terms, len(weights))
        return np.append([counts.sum(), (counts * scores).sum()], gradient)


@dataclass(frozen=True)
class DistributedExamples:
    """Blocks of ``Examples`` kept on the executors. Each task returns only its partial sums."""

    blocks: RDD

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Aggregate ``Examples.sums`` over all blocks."""
        return self.blocks.map(lambda block: Examples(*block).sums(weights)).reduce(
            np.add
        )


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on ``toxic`` documents and an unlabelled corpus whose toxic fraction is ``prior``.

    Duplicates add no evidence, so texts are deduplicated and ``prior`` refers to distinct texts.
    Feature selection uses both inputs in full. The weights are then fitted on all unlabelled texts
    and at most ``max_examples`` toxic ones. If either input is empty or no features are selected,
    the model predicts the prior for every text.
    """
    log_odds = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    with ScratchWorkspace(unlabelled.sparkSession) as scratch:
        toxic = scratch.store(toxic.selectExpr(f"{TEXT} AS text").distinct())
        unlabelled = _deduplicate_texts(unlabelled, scratch)
        counts = toxic.count(), unlabelled.count()
        if all(counts):
            features, confidence = _select_features(
                toxic, unlabelled, prior, counts[0] / counts[1]
            )
            if len(features) and max_examples:
                sample_key = F.expr(deterministic_uniform("toxicity", 0, TEXT))
                sample = _featurize_texts(
                    toxic.withColumn("draw", sample_key), features, keep=["draw"]
                )
                with (
                    _load_examples(
                        sample.orderBy("draw").limit(max_examples), confidence
                    ) as positive,
                    _load_examples(
                        _featurize_texts(unlabelled, features), confidence
                    ) as corpus,
                ):
                    initial_weights = np.append(np.zeros(len(features) + 1), log_odds)
                    return ToxicityModel(
                        features,
                        confidence,
                        minimise_risk(positive, corpus, prior, initial_weights),
                    )
    return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.array([0, log_odds]))


def train_toxicity_on_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on up to ``max_examples`` texts labelled ``toxic = 1`` and on the whole corpus.

    The other labels are used only to estimate the prior, to which each distinct text contributes
    the mean of its labels once. Null labels and labels with no matching document are ignored.
    """
    valid_labels = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic")
    by_text = valid_labels.join(
        documents.selectExpr(*IDENTITY_COLUMNS), "doc_id"
    ).groupBy("text_hash")
    toxic_fraction = "avg(INT(toxic = 1)) AS share"
    toxic_id = "min(IF(toxic = 1, doc_id, NULL)) AS doc_id"
    with ScratchWorkspace(documents.sparkSession) as scratch:
        text_labels = scratch.store(
            by_text.agg(F.expr(toxic_fraction), F.expr(toxic_id))
        )
        prior = text_labels.selectExpr("coalesce(avg(share), 0D)").first()[0]
        toxic = sample_labelled_documents(
            documents, text_labels.filter("share > 0"), max_examples
        )
    return train_toxicity(toxic, documents, prior, max_examples)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

    Null text is scored as an empty string. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    features = model.cues
    confidence = model.trust
    weights = model.weights

    def score_text(text: bytes) -> tuple[float]:
        indices, log_length = _featurize_text(text, features)
        feature_score = weights[indices] @ _scale_feature_values(
            confidence[indices], log_length
        )
        return (_sigmoid(feature_score + weights[-2] * log_length + weights[-1]),)

    return map_rows(documents, ["doc_id"], [TEXT_BYTES], score_text, "score DOUBLE")


def minimise_risk(
    positive: Examples | DistributedExamples,
    unlabelled: Examples | DistributedExamples,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam, using the sigmoid loss.

    Feature weights are constrained to be non-negative. The length weight is constrained to be
    non-positive, because long texts match more features by chance.
    """
    is_feature = np.arange(len(weights)) < len(weights) - 2
    decay = is_feature * _WEIGHT_DECAY * prior / math.sqrt(positive.sums(weights)[0])
    momentum, variance = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        positive_score, positive_gradient = _mean_score_and_gradient(positive, weights)
        unlabelled_score, unlabelled_gradient = _mean_score_and_gradient(
            unlabelled, weights
        )
        gradient = decay * weights - prior * positive_gradient
        if unlabelled_score - prior * positive_score >= 0:
            gradient += unlabelled_gradient - prior * positive_gradient
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - _LEARNING_RATE * (1 - (step - 1) / _STEPS) * direction
        weights[is_feature] = weights[is_feature].clip(min=0)
        weights[-2] = min(weights[-2], 0)
    return weights


def _mean_score_and_gradient(
    examples: Examples | DistributedExamples, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the loss if all examples are negative) and its gradient."""
    sums = examples.sums(weights)
    return sums[1] / sums[0], sums[2:] / sums[0]


def _deduplicate_texts(documents: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    """Deduplicate ``text``, shuffling only the texts that share a hash slot with a duplicate.

    The number of slots is fixed, so they can be broadcast. Texts within a slot are compared in full.
    """
    slot_expr = f"pmod(text_hash, {_TEXT_SLOTS}) AS slot"
    texts = documents.selectExpr(f"{TEXT} AS text", f"xxhash64({TEXT}) AS text_hash")
    duplicate_hashes = texts.groupBy("text_hash").count().filter("count > 1")
    slots = F.broadcast(
        scratch.store(duplicate_hashes.selectExpr(slot_expr).distinct())
    )
    texts = texts.selectExpr("text", slot_expr)
    deduplicated = scratch.store(
        texts.join(slots, "slot", "left_semi").select("text").distinct()
    )
    return texts.join(slots, "slot", "left_anti").select("text").union(deduplicated)


def _select_features(
    toxic: DataFrame, corpus: DataFrame, prior: float, size_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    toxic_counts = count_features(toxic, _hash_features, 1 << _BUCKET_BITS)
    is_candidate = toxic_counts >= _MIN_TEXTS

    def extract_candidates(text: bytes) -> np.ndarray:
        buckets = _hash_features(text)
        return buckets[is_candidate[buckets]]

    corpus_counts = count_features(corpus, extract_candidates, 1 << _BUCKET_BITS)
    observed = toxic_counts[is_candidate]
    expected = corpus_counts[is_candidate].clip(min=1) * size_ratio
    llr = np.where(
        observed > expected,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )
    llr[prior * observed / expected < _MIN_PRECISION] = 0
    selected = llr >= _MIN_EVIDENCE
    return np.flatnonzero(is_candidate)[selected], np.minimum(
        llr[selected] / _SURE_EVIDENCE, 1
    )


def _featurize_texts(
    texts: DataFrame, features: np.ndarray, keep: Sequence[str] = ()
) -> DataFrame:
    schema = "found ARRAY<INT>, length DOUBLE"
    return map_rows(
        texts, keep, [TEXT_BYTES], lambda text: _featurize_text(text, features), schema
    )


@contextmanager
def _load_examples(
    featurized: DataFrame, confidence: np.ndarray
) -> Iterator[Examples | DistributedExamples]:
    """Yield training examples, merging texts with equal features and length into one weighted row.

    Data that fits in one block is collected, which gives the same sums without a Spark job per step.
    """
    spark = featurized.sparkSession
    with ScratchWorkspace(spark) as scratch:
        grouped = scratch.store(featurized.groupBy("found", "length").count())
        num_entries = grouped.selectExpr("sum(size(found) + 2)").first()[0]
        if num_entries <= _BLOCK_ENTRIES:
            yield Examples(*_block(sorted(grouped.collect()), confidence))
            return
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_entries / _BLOCK_ENTRIES),
        )
        partitioned = grouped.repartition(
            num_partitions, "found", "length"
        ).sortWithinPartitions("found", "length")
        blocks = partitioned.rdd.mapPartitions(
            lambda rows: _iter_example_blocks(rows, confidence)
        )
        try:
            yield DistributedExamples(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            blocks.unpersist()


def _iter_example_blocks(
    grouped_rows: Iterable[Row], confidence: np.ndarray
) -> Iterator[tuple]:
    buffer, num_entries = [], 0
    for row in grouped_rows:
        buffer.append(row)
        num_entries += len(row.found) + 2
        if num_entries >= _BLOCK_ENTRIES:
            yield _block(buffer, confidence)
            buffer, num_entries = [], 0
    if buffer:
        yield _block(buffer, confidence)


def _block(grouped_rows: Sequence[Row], confidence: np.ndarray) -> tuple:
    """Build the fields of ``Examples`` from rows of feature indices, log length and text count."""
    feature_indices, log_lengths, counts = zip(*grouped_rows)
    row_ids = np.arange(len(grouped_rows))
    log_lengths = np.array(log_lengths)
    rows = np.repeat(row_ids, list(map(len, feature_indices)))
    columns = np.fromiter(
        itertools.chain.from_iterable(feature_indices), np.int64, len(rows)
    )
    values = _scale_feature_values(confidence[columns], log_lengths[rows])
    return (
        len(grouped_rows),
        np.concatenate([rows, row_ids, row_ids]),
        np.concatenate(
            [columns, np.repeat([len(confidence), len(confidence) + 1], len(row_ids))]
        ),
        np.concatenate([values, log_lengths, np.ones(len(row_ids))]),
        np.array(counts),
    )


def _hash_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hash buckets of a text's lower-cased words and prefixes."""
    words = list(set(_WORD.findall(text.decode(errors="replace").lower())))
    code_points = (
        np.array(words, f"<U{_LONGEST_STEM}").view("<u4").reshape(-1, _LONGEST_STEM)
    )
    prefix_hashes = np.cumsum(code_points * _LETTER_FACTORS, axis=1)[
        :, _SHORTEST_STEM - 1 :
    ]
    hashes = np.concatenate(
        [hash_words(" ".join(words).encode().split()), prefix_hashes.ravel()]
    )
    buckets = np.sort((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    return buckets[np.diff(buckets, prepend=-1) > 0]


def _featurize_text(text: bytes, features: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the indices of the ``features`` present in a text, and its non-negative log length."""
    buckets = _hash_features(text)
    positions = np.searchsorted(features, buckets)
    indices = positions[positions != np.searchsorted(features, buckets, side="right")]
    return indices.astype(np.int32), math.log1p(len(buckets) / _TYPICAL_FEATURES)


def _scale_feature_values(confidence: np.ndarray, log_length: np.ndarray) -> np.ndarray:
    """Down-weight features with confidence below 1 in long texts, which match many by chance."""
    return np.where(confidence < 1, confidence * np.exp(-log_length / 2), 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
