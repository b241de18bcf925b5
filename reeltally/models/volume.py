"""Forecast each movie's weekly rating count from the previous two weeks.

The two counts are decomposed into a steady component (their minimum) and a rise or a fall. The
model fits one coefficient per component. The naive forecast, repeating the last week, is (1, 1, 0).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.selection import (
    counted,
    get_latest_epoch_day,
    weeks_before_sql,
)
from reeltally.sources.folders import store

# Number of training movies at which the fitted and naive coefficients get equal weight.
_SHRINKAGE_PSEUDO_COUNT = 30


class ForecastCoefficients(NamedTuple):
    """Weights of the steady, rise and fall components in the next week's forecast."""

    steady: float
    rise: float
    fall: float


_NAIVE_COEFFICIENTS = ForecastCoefficients(1.0, 1.0, 0.0)


def forecast_last_week(ratings: DataFrame) -> DataFrame:
    """Return predicted and actual counts for the last seven days, fitting on earlier rows only."""
    week_expr = weeks_before_sql(get_latest_epoch_day(ratings))
    weekly_counts = aggregate(
        counted(ratings).selectExpr("movie_id", f"{week_expr} AS week"),
        ["movie_id"],
        "max(week) AS oldest_week",
        *(f"count_if(week = {i}) AS week{i}" for i in range(4)),
    )
    weekly_counts = store(weekly_counts.filter("oldest_week > 0"))
    training_df = weekly_counts.filter("oldest_week > 1").selectExpr(
        "week3 AS older", "week2 AS newer", "week1 AS outcome"
    )
    steady, rise, fall = (f"{coef}D" for coef in fit_forecast_coefficients(training_df))
    return weekly_counts.selectExpr(
        "movie_id",
        "week1 AS prior_count",
        "week0 AS actual_count",
        f"{_forecast_expr('week2', 'week1', steady, rise, fall)} AS predicted_count",
    )


def fit_forecast_coefficients(training_df: DataFrame) -> ForecastCoefficients:
    """Fit coefficients that predict ``outcome`` from the ``older`` and ``newer`` counts.

    A single-pass grid search minimizes absolute error, scoring movies with identical counts
    together. The best fit is then shrunk toward the naive coefficients.
    """
    grid_df = (
        aggregate(training_df, ["older", "newer", "outcome"], "count(*) AS movies")
        .selectExpr("*", "explode(array(0.9D, 0.95D, 1D, 1.05D, 1.1D)) AS steady")
        .selectExpr("*", "explode(transform(sequence(0, 10), i -> i / 10)) AS rise")
        .selectExpr("*", "explode(transform(sequence(0, 5), i -> i / 10)) AS fall")
    )
    abs_error = (
        f"abs({_forecast_expr('older', 'newer', 'steady', 'rise', 'fall')} - outcome)"
    )
    scored_df = aggregate(
        grid_df,
        ForecastCoefficients._fields,
        f"round(sum(movies * {abs_error}), 3) AS error",
        "sum(IF(older > 0, movies, 0)) AS evidence",
    )
    best = scored_df.orderBy("error", *ForecastCoefficients._fields).first()
    if best is None:
        return _NAIVE_COEFFICIENTS
    weight = best.evidence / (best.evidence + _SHRINKAGE_PSEUDO_COUNT)
    return ForecastCoefficients(
        *(
            naive + weight * (fitted - naive)
            for naive, fitted in zip(_NAIVE_COEFFICIENTS, best)
        )
    )


def _forecast_expr(older: str, newer: str, steady: str, rise: str, fall: str) -> str:
    return f"""({steady} * least({older}, {newer}) + {rise} * greatest({newer} - {older}, 0)
        + {fall} * greatest({older} - {newer}, 0))"""
