"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.functions.times import is_valid_event_time, millis_between, utc_day
from reeltally.operators.selection import counted, filter_finite_ratings

DAILY_SKETCHES_SCHEMA = "arrival_day DATE, rating_count BIGINT, movies BINARY"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# Bounds the top-k count error to 0.03% of all records.
_MAX_TRACKED_MOVIES = 10_000


def estimate_rating_quantiles(ratings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each movie's p10, p50 and p90 rating, with rank error of about ``1 / accuracy``."""
    quantiles = f"percentile_approx(rating, array(0.1, 0.5, 0.9), {accuracy})"
    return aggregate(
        filter_finite_ratings(ratings),
        ["movie_id"],
        "count(*) AS rating_count",
        *(
            f"{quantiles}[{i}] AS p{percentile}"
            for i, percentile in enumerate((10, 50, 90))
        ),
    )


def estimate_delay_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p95 and p99 delay from event time to arrival, per arrival day."""
    delay = millis_between("rated_at", "received_at")
    quantiles = f"percentile_approx({delay}, array(0.5, 0.95, 0.99), {accuracy})"
    return aggregate(
        ratings.filter(is_valid_event_time("rated_at")),
        [f"{utc_day('received_at')} AS arrival_day"],
        "count(*) AS row_count",
        *(
            f"{quantiles}[{i}] AS p{percentile}_millis"
            for i, percentile in enumerate((50, 95, 99))
        ),
    )


def build_daily_sketches(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and a HyperLogLog sketch of movie ids for each arrival day."""
    return aggregate(
        counted(ratings),
        [f"{utc_day('received_at')} AS arrival_day"],
        "count(*) AS rating_count",
        f"hll_sketch_agg(movie_id, {_REGISTER_BITS}) AS movies",
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per arrival day."""
    return aggregate(
        sketches,
        ["arrival_day"],
        "sum(rating_count) AS rating_count",
        "hll_union_agg(movies) AS movies",
    )


def estimate_active_movies(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct movies. Expects one row per day."""

    def distinct_count_sql(frame: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(movies) OVER (ORDER BY arrival_day {frame}))"

    return sketches.selectExpr(
        "arrival_day",
        "rating_count",
        "hll_sketch_estimate(movies) AS movies_day",
        f"{distinct_count_sql('RANGE 6 PRECEDING')} AS movies_week",
        f"{distinct_count_sql('ROWS UNBOUNDED PRECEDING')} AS movies_so_far",
    )


def find_frequent_movies(decoded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find movies with at least ``min_share`` of the records in a batch or streaming DataFrame.

    The threshold is 75% of ``min_share`` so that underestimates cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    if not 10 / _MAX_TRACKED_MOVIES <= threshold < 1:
        raise ValueError(
            f"a share of {min_share} is beyond the precision of the sketch"
        )
    summary = decoded.filter("movie_id IS NOT NULL").selectExpr(
        f"approx_top_k(movie_id, {int(2 / threshold)}, {_MAX_TRACKED_MOVIES}) AS top",
        "count(*) AS total_count",
    )
    estimates = summary.selectExpr(
        "inline(top) AS (movie_id, estimated_count)", "total_count"
    )
    return estimates.filter(f"estimated_count >= {threshold}D * total_count")
