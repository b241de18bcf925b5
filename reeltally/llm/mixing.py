"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are aggregated per source, and a word budget is allocated across sources by weight. A
source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part. The random draw is a hash of
the document, so reruns are deterministic. Documents are only shuffled if there are very many
sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate, string_literal
from reeltally.llm.corpus import (
    TEXT,
    ScratchWorkspace,
    materialize_result,
    deterministic_uniform,
)
from reeltally.operators.joins import size_aware_join
from reeltally.operators.pieces import Sum, running

TARGET_SIZE_RATIO = 1.5
MAX_SAMPLING_RATE = 2.0

# Takes a DataFrame with one row per ``source`` and adds a non-negative ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD = string_literal(r"[^\x20\x09-\x0D]+")
_WORD_COUNT = f"CAST(regexp_count({TEXT}, {_WORD}) AS BIGINT)"
# Non-null key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name. ``None`` matches the null source; unlisted ones get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("sort_key", F.expr(_SOURCE_KEY))
        ranked = running(keyed, [], ["sort_key"], place=Sum("1"))
        index = F.expr(f"CAST((place - 1) % {len(weights)} AS INT)")
        weight = F.get(F.lit([float(w) for w in weights]), index)
        return ranked.withColumn("weight", weight).drop("sort_key", "place")

    return add_weights


def compute_source_targets(
    documents: DataFrame,
    weight_func: WeightFunction,
    size_ratio: float = TARGET_SIZE_RATIO,
    max_rate: float = MAX_SAMPLING_RATE,
) -> DataFrame:
    """Compute ``source_size`` (in words), ``weight``, ``target`` and ``rate`` per ``source``.

    The targets sum to ``size_ratio`` times the total word count. Each is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources by weight, up to
    their own caps. Null is treated as a regular source. A source with no words or zero weight has
    target 0.
    """
    with ScratchWorkspace(documents.sparkSession) as scratch:
        word_counts = documents.selectExpr("source", f"{_WORD_COUNT} AS size")
        source_sizes = scratch.store(
            aggregate(word_counts, ["source"], "sum(size) AS source_size")
        )
        ceiling = F.col("source_size") * float(max_rate)
        sources = scratch.store(
            weight_func(source_sizes).withColumn("ceiling", ceiling)
        )
        target = F.least(
            "ceiling", F.col("weight") * _solve_words_per_weight(sources, size_ratio)
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        columns = target.alias("target"), F.least(rate, F.lit(float(max_rate))).alias(
            "rate"
        )
        return materialize_result(
            sources.select("source", "source_size", "weight", *columns)
        )


def compute_copy_counts(
    documents: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute each row's number of ``copies`` using the rates from ``compute_source_targets``.

    The input row is nested in the ``document`` struct to avoid column name collisions. The output
    also includes its ``size`` in words (0 for null text), ``source_size`` and ``target``. Duplicate
    rows each get the same number of copies. Rows whose source has no target get zero copies.
    """
    df = documents.selectExpr(
        "struct(*) AS document",
        f"{_SOURCE_KEY} AS source_key",
        f"{deterministic_uniform('mixing', seed, 'doc_id', TEXT)} AS coin",
        f"{_WORD_COUNT} AS size",
    )
    rates = targets.selectExpr(
        f"{_SOURCE_KEY} AS source_key", "source_size", "target", "rate"
    )
    copies = "coalesce(floor(rate) + IF(coin < rate - floor(rate), 1, 0), 0L) AS copies"
    joined = size_aware_join(df, rates, ["source_key"], ["coin"], "left")
    return joined.selectExpr("document", "size", "source_size", "target", copies)


def mix_sources(
    documents: DataFrame,
    weight_func: WeightFunction,
    size_ratio: float = TARGET_SIZE_RATIO,
    max_rate: float = MAX_SAMPLING_RATE,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows unchanged according to ``compute_copy_counts``. Empty input yields no rows."""
    copy_counts = compute_copy_counts(
        documents,
        compute_source_targets(documents, weight_func, size_ratio, max_rate),
        seed,
    )
    replicated = copy_counts.selectExpr(
        "document", "explode(array_repeat(0, CAST(copies AS INT)))"
    )
    return replicated.select("document.*")


def _solve_words_per_weight(sources: DataFrame, size_ratio: float) -> float:
    """Find the words per unit of weight by water-filling until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * words_per_weight
        capped_words = F.when(is_capped, F.col("ceiling")).otherwise(0)
        remaining_words, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size") * float(size_ratio) - F.sum(capped_words),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.min(F.coalesce("weight", F.lit(-1.0))),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("every source needs a weight that isn't negative")
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
