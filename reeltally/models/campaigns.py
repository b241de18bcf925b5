"""Detect coordinated campaigns to manipulate a movie's average rating.

A 15-minute volume spike is not suspicious by itself, since every showing causes one, and neither
are a few extreme scores. A campaign combines both: volume far above the movie's baseline rate, and
scores far from its baseline average. The baseline is estimated twice, the second time excluding the
periods flagged in the first pass, so that a large campaign can't mask itself by shifting it.

After the first aggregation there is one row per movie and period, so the time range bounds the size.
"""

from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.functions.times import SECONDS_PER_DAY, window_index
from reeltally.operators.selection import filter_in_range_ratings
from reeltally.sources.folders import store

# Median of chi-squared with one degree of freedom, used to convert a median square to a variance.
_CHI_SQUARED_MEDIAN = 0.4549
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class DetectionThresholds:
    """Thresholds that must all be met for a period to be flagged.

    ``false_alarm_risk`` is the family-wise error rate: the accepted probability of flagging any
    normal period in the table. A Bonferroni correction raises the required z-score with the number
    of periods that reach ``min_count``.
    """

    period_seconds: int = 900
    min_count: int = 10
    min_pace_factor: float = 2.0
    min_score_gap: float = 1.0
    false_alarm_risk: float = 0.05


class _VarianceComponents(NamedTuple):
    """The global mean, and the between-movie, between-period and within-period variances."""

    mean: float
    movies: float
    periods: float
    ratings: float


def find_campaigns(
    ratings: DataFrame, thresholds: DetectionThresholds = DetectionThresholds()
) -> DataFrame:
    """Return one row per run of a movie's consecutive flagged periods with the same ``direction``.

    ``expected_count`` and ``normal_average`` are the movie's baseline. ``surprise`` is the z-score:
    the deviation of the scores from the baseline, in standard errors. ``average_shift`` is how far
    the run has moved the movie's all-time average.
    """
    periods = aggregate(
        filter_in_range_ratings(ratings),
        [
            "movie_id",
            f"{window_index('received_at', thresholds.period_seconds)} AS period",
        ],
        "count(*) AS n",
        "avg(rating) AS score",
        "var_pop(rating) * count(*) AS squares",
        "min(received_at) AS first_at",
        "max(received_at) AS last_at",
    )
    periods = store(periods)
    components = _estimate_variance_components(periods)
    candidates = periods.filter(f"n >= {thresholds.min_count}")
    min_z_score = -NormalDist().inv_cdf(
        thresholds.false_alarm_risk / 2 / max(candidates.count(), 1)
    )
    labelled = periods.join(candidates, "movie_id", "left_semi").selectExpr(
        "*", "false AS flagged"
    )
    for _ in range(2):
        scored = _compare_to_baseline(
            labelled.select(*periods.columns, "flagged"), components, thresholds
        )
        labelled = scored.selectExpr(
            "*", f"stands_out AND surprise >= {min_z_score}D AS flagged"
        )
    return _merge_consecutive_periods(labelled.filter("flagged"))


def _estimate_variance_components(periods: DataFrame) -> _VarianceComponents:
    """Estimate the three variance components of period scores by the method of moments."""
    mean, total_var, within_var, mean_inverse_count = periods.selectExpr(
        "coalesce(avg(score), 0)",
        "coalesce(var_pop(score), 0)",
        "coalesce(try_divide(sum(squares), sum(n - 1)), 0)",
        "coalesce(avg(1 / n), 0)",
    ).first()
    within_var = max(within_var, _MIN_VARIANCE)
    window = "OVER (PARTITION BY movie_id ORDER BY period)"
    diffs = periods.filter("n >= 5").selectExpr(
        f"pow(score - lag(score) {window}, 2) AS square",
        f"{within_var}D * (1 / n + 1 / lag(n) {window}) AS by_chance",
    )
    # Use the median for robustness, because these differences include the campaigns themselves.
    diff_var = f"percentile_approx(square, 0.5) / {_CHI_SQUARED_MEDIAN}"
    period_var = diffs.selectExpr(
        f"coalesce(({diff_var} - avg(by_chance)) / 2, 0)"
    ).first()[0]
    period_var = max(period_var, _MIN_VARIANCE)
    movie_var = max(
        total_var - period_var - within_var * mean_inverse_count, _MIN_VARIANCE
    )
    return _VarianceComponents(mean, movie_var, period_var, within_var)


def _compare_to_baseline(
    periods: DataFrame, components: _VarianceComponents, thresholds: DetectionThresholds
) -> DataFrame:
    """Compare each period with the movie's other periods that are not ``flagged``."""
    window = "OVER (PARTITION BY movie_id)"

    def sum_other_periods(expr: str) -> str:
        unflagged_value = f"IF(flagged, 0, {expr})"
        return f"(sum({unflagged_value}) {window} - {unflagged_value})"

    weight = f"(1 / ({components.periods}D + {components.ratings}D / n))"
    prior_weight = f"{1 / components.movies}D"
    period_span = f"max(period) {window} - min(period) {window} + 1"
    periods_per_day = SECONDS_PER_DAY // thresholds.period_seconds
    with_baseline = periods.selectExpr(
        "* EXCEPT (flagged)",
        f"{sum_other_periods('n')} / greatest({period_span}, {periods_per_day}) AS expected",
        f"{sum_other_periods(weight)} + {prior_weight} AS evidence",
        f"{sum_other_periods(f'{weight} * score')} + {prior_weight} * {components.mean}D AS weighted",
        f"sum(n) {window} AS movie_count",
        f"sum(n * score) {window} AS movie_sum",
    )
    return with_baseline.selectExpr(
        "*",
        "weighted / evidence AS normal",
        f"abs(score - normal) / sqrt(1 / {weight} + 1 / evidence) AS surprise",
        f"""n >= {thresholds.min_count} AND n >= {thresholds.min_pace_factor}D * expected
            AND abs(score - normal) >= {thresholds.min_score_gap}D AS stands_out""",
    )


def _merge_consecutive_periods(flagged: DataFrame) -> DataFrame:
    with_direction = flagged.selectExpr(
        "*", "IF(score > normal, 'up', 'down') AS direction"
    )
    run_id = (
        "period - row_number() OVER (PARTITION BY movie_id, direction ORDER BY period)"
    )
    avg_without_run = (
        "try_divide(max(movie_sum) - sum(n * score), max(movie_count) - sum(n))"
    )
    return aggregate(
        with_direction.selectExpr("*", f"{run_id} AS run"),
        ["movie_id", "direction", "run"],
        "min(first_at) AS started_at",
        "max(last_at) AS ended_at",
        "sum(n) AS rating_count",
        "sum(expected) AS expected_count",
        "sum(n * score) / sum(n) AS rating_average",
        "avg(normal) AS normal_average",
        "max(surprise) AS surprise",
        f"max(movie_sum) / max(movie_count) - coalesce({avg_without_run}, avg(normal)) AS average_shift",
    ).drop("run")
