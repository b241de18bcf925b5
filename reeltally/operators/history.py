"""Time series of rating totals.

Each report pre-aggregates ratings by movie and period. A movie's row count is then bounded by the
number of periods regardless of its rating volume, so the window functions are safe from skew.
"""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.functions.times import (
    SECONDS_PER_HOUR,
    day_start,
    utc_day,
    window_index,
    window_start,
)
from reeltally.operators.selection import (
    counted,
    filter_dated_ratings,
    filter_finite_ratings,
)

_COUNT_AND_SUM = ("count(*) AS rating_count", "sum(rating) AS rating_sum")
_ROLLUP_MEASURES = (
    "sum(rating_count) AS rating_count",
    "sum(rating_sum) AS rating_sum",
)


def calendar_rollup(ratings: DataFrame) -> DataFrame:
    """Roll up totals per movie by UTC hour, day, week and month, reusing the finer grains."""
    hour_expr = f"{window_start('rated_at', SECONDS_PER_HOUR)} AS period_start"
    hourly_df = aggregate(
        filter_dated_ratings(ratings),
        ["movie_id", "'hour' AS grain", hour_expr],
        *_COUNT_AND_SUM,
    )
    daily_df = aggregate(
        hourly_df, ["movie_id", f"{utc_day('period_start')} AS day"], *_ROLLUP_MEASURES
    )
    periods_df = daily_df.selectExpr(
        "*",
        """stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))
            AS (grain, first_day)""",
    )
    rollup_df = aggregate(
        periods_df,
        ["movie_id", "grain", f"{day_start('first_day')} AS period_start"],
        *_ROLLUP_MEASURES,
    )
    return hourly_df.unionByName(rollup_df).selectExpr(
        "*", "rating_sum / rating_count AS rating_average"
    )


def daily_history(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cumulative totals, with one row per movie and active day."""
    daily_df = aggregate(
        counted(ratings),
        ["movie_id", f"{utc_day('received_at')} AS valid_from"],
        "count(*) AS day_count",
        "sum(rating) AS day_sum",
    )
    window_spec = "PARTITION BY movie_id ORDER BY valid_from"
    history_df = daily_df.selectExpr(
        "movie_id",
        "valid_from",
        f"lead(valid_from) OVER ({window_spec}) AS valid_to",
        "day_count",
        f"sum(day_count) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS rating_count",
        f"sum(day_sum) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS rating_sum",
    )
    return history_df.selectExpr("*", "rating_sum / rating_count AS rating_average")


def trailing_averages(ratings: DataFrame, days: int = 7) -> DataFrame:
    """Compute a movie's trailing and cumulative averages for each day on which it was rated."""
    daily_df = aggregate(
        filter_dated_ratings(ratings),
        ["movie_id", f"{utc_day('rated_at')} AS rating_day"],
        *_COUNT_AND_SUM,
    )
    window_spec = "PARTITION BY movie_id ORDER BY rating_day"
    trailing_window = f"OVER ({window_spec} RANGE {days - 1} PRECEDING)"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return daily_df.selectExpr(
        "movie_id",
        "rating_day",
        f"sum(rating_count) {trailing_window} AS recent_count",
        f"sum(rating_sum) {trailing_window} / sum(rating_count) {trailing_window} AS recent_average",
        f"sum(rating_sum) {cumulative_window} / sum(rating_count) {cumulative_window} AS overall_average",
    )


def detect_bursts(
    ratings: DataFrame,
    window_seconds: int = 300,
    prior_windows: int = 288,
    min_count: int = 15,
    min_factor: int = 10,
) -> DataFrame:
    """Find time windows in which a movie's rating volume spikes.

    A burst has at least ``min_count`` ratings and at least ``min_factor`` times the prior rate.
    """
    window_index_expr = f"{window_index('received_at', window_seconds)} AS slot"
    window_totals = aggregate(
        filter_finite_ratings(ratings), ["movie_id", window_index_expr], *_COUNT_AND_SUM
    )
    baseline_window = f"""OVER (PARTITION BY movie_id ORDER BY slot
        RANGE BETWEEN {prior_windows} PRECEDING AND 1 PRECEDING)"""
    with_baseline_df = window_totals.selectExpr(
        "movie_id",
        f"timestamp_seconds(slot * {window_seconds}) AS window_start",
        "rating_count",
        "rating_sum / rating_count AS rating_average",
        f"coalesce(sum(rating_count) {baseline_window}, 0) AS prior_count",
        f"sum(rating_sum) {baseline_window} / sum(rating_count) {baseline_window} AS prior_average",
    )
    meets_rate_threshold = (
        f"{prior_windows} * rating_count >= {min_factor} * prior_count"
    )
    return with_baseline_df.filter(
        f"rating_count >= {min_count} AND {meets_rate_threshold}"
    )
