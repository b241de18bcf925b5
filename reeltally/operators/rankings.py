"""Rankings of top-rated, most-rated and trending movies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import average
from reeltally.functions.sql import aggregate
from reeltally.functions.times import SECONDS_PER_DAY, utc_day
from reeltally.operators.pieces import Sum, running
from reeltally.operators.selection import (
    filter_dated_ratings,
    filter_finite_ratings,
    get_latest_epoch_day,
    weeks_before_sql,
)
from reeltally.operators.totals import aggregate_totals_by_key
from reeltally.sources.folders import store

# Round scores to this precision so that floating-point summation order cannot affect ranks.
_RANKING_DECIMALS = 9


def get_top_rated_movies(
    ratings: DataFrame, size: int = 100, min_count: int = 20
) -> DataFrame:
    """Return the top ``size`` movies by average rating, requiring ``min_count`` ratings each."""
    totals = aggregate_totals_by_key(filter_finite_ratings(ratings)).filter(
        f"rating_count >= {min_count}"
    )
    average_desc = F.round("rating_average", _RANKING_DECIMALS).desc()
    return _rank_top_n(
        totals, [average_desc, F.desc("rating_count"), F.asc("movie_id")], size
    )


def get_most_rated_movies(totals: DataFrame, size: int = 20) -> DataFrame:
    """Return the top ``size`` movies by rating count."""
    return _rank_top_n(totals, [F.desc("rating_count"), F.asc("movie_id")], size)


def get_daily_most_rated_movies(ratings: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top ``size`` movies by rating count.

    Spark limits each task to ``size`` rows per day before ranking.
    """
    daily_totals = aggregate(
        filter_dated_ratings(ratings),
        [f"{utc_day('rated_at')} AS rating_day", "movie_id"],
        "count(*) AS rating_count",
        "avg(rating) AS rating_average",
    )
    rank = "row_number() OVER (PARTITION BY rating_day ORDER BY rating_count DESC, movie_id)"
    ranked = daily_totals.selectExpr("*", f"{rank} AS place").filter(f"place <= {size}")
    return ranked.withColumn("place", F.expr("CAST(place AS BIGINT)"))


def rank_by_weighted_rating(
    ratings: DataFrame, catalogue: DataFrame, prior_weight: int = 20
) -> DataFrame:
    """Rank all catalogue movies by Bayesian average.

    The prior is equivalent to ``prior_weight`` additional ratings at the global mean.
    """
    joined = catalogue.join(
        aggregate_totals_by_key(filter_finite_ratings(ratings)), "movie_id", "left"
    )
    totals = store(
        joined.drop("rating_average").fillna(0, ["rating_count", "rating_sum"])
    )
    mean = totals.selectExpr(average("sum(rating_sum)", "sum(rating_count)")).first()[0]
    score = f"(rating_sum + {prior_weight} * double('{mean}')) / (rating_count + {prior_weight})"
    scored = totals.selectExpr(
        "movie_id",
        "movie_name",
        "rating_count",
        f"{average('rating_sum', 'rating_count')} AS rating_average",
        f"{score} AS weighted_score",
        f"-round({score}, {_RANKING_DECIMALS}) AS _score_down",
        "-rating_count AS _count_down",
    )
    ranked = running(
        scored, [], ["_score_down", "_count_down", "movie_id"], place=Sum("1L")
    )
    return ranked.drop("_score_down", "_count_down")


def get_trending_movies(ratings: DataFrame) -> DataFrame:
    """Return movies with more ratings in the data's last seven days than in the previous seven."""
    last_day = get_latest_epoch_day(ratings)
    start_seconds = (last_day - 13) * SECONDS_PER_DAY
    last_two_weeks = filter_finite_ratings(ratings).filter(
        f"received_at >= timestamp_seconds({start_seconds}L)"
    )
    weekly_stats = aggregate(
        last_two_weeks.selectExpr(
            "movie_id", "rating", f"{weeks_before_sql(last_day)} = 0 AS recent"
        ),
        ["movie_id"],
        "count_if(recent) AS recent_count",
        "count_if(NOT recent) AS prior_count",
        "try_divide(count_if(recent), count_if(NOT recent)) AS growth",
        "avg(rating) FILTER (WHERE recent) AS recent_average",
        "avg(rating) FILTER (WHERE NOT recent) AS prior_average",
    )
    return weekly_stats.filter("recent_count > prior_count")


def _rank_top_n(df: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Rank the top ``size`` rows. The limit runs first to keep the unpartitioned window small."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(size).withColumn("place", rank)
