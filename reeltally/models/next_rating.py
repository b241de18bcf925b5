"""Predict a movie's next rating from its previous ratings.

The baseline is the movie's running average, and a ridge regression learns two adjustments to it.
One shrinks it toward the global mean while the movie has few ratings. The other moves it toward
earlier ratings in the same 15-minute window (a ``wave``), as ratings arrive in correlated bursts.
"""

import numpy as np
from pyspark.sql import DataFrame

from reeltally.functions.times import window_index
from reeltally.operators.pieces import Pieces, Sum
from reeltally.operators.selection import (
    get_latest_epoch_day,
    filter_in_range_ratings,
    weeks_before_sql,
)
from reeltally.sources.folders import store

_WAVE_SECONDS = 900
_RIDGE_PENALTY = 25.0
_FEATURE_COLUMNS = ("overall_pull", "wave_pull", "long_wave_pull")


def predict_last_week(ratings: DataFrame) -> DataFrame:
    """Train on all but the last seven days and return those with ``baseline`` and ``predicted``.

    The baseline is the movie's running average. The result is empty if there are no training rows.
    """
    dataset = filter_in_range_ratings(ratings).selectExpr(
        "seq",
        "movie_id",
        "rating",
        f"{window_index('received_at', _WAVE_SECONDS)} AS wave",
        f"{weeks_before_sql(get_latest_epoch_day(ratings))} = 0 AS held_out",
    )
    global_mean = dataset.filter("NOT held_out").selectExpr("avg(rating)").first()[0]
    features = store(
        _with_features(dataset.filter(str(global_mean is not None)), global_mean or 0.0)
    )
    weights = _fit_weights(features.filter("NOT held_out"))
    adjustment = " + ".join(
        f"{weight}D * {feature}" for weight, feature in zip(weights, _FEATURE_COLUMNS)
    )
    return features.filter("held_out").selectExpr(
        "seq",
        "movie_id",
        "rating",
        "baseline",
        f"greatest(0D, least(10D, baseline + {adjustment})) AS predicted",
    )


def compute_prediction_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out_count",
        "sqrt(avg(pow(predicted - rating, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - rating, 2))) AS baseline_rmse",
    )


def _with_features(df: DataFrame, global_mean: float) -> DataFrame:
    with_totals = _with_preceding_totals(df, df, ["movie_id"], "movie")
    with_totals = _with_preceding_totals(with_totals, df, ["wave", "movie_id"], "wave")
    wave_residual = "(wave_sum - wave_count * baseline)"
    return with_totals.selectExpr(
        *df.columns,
        f"coalesce(try_divide(movie_sum, movie_count), {global_mean}D) AS baseline",
        f"({global_mean}D - baseline) / (movie_count + 1) AS overall_pull",
        f"{wave_residual} / (wave_count + 2) AS wave_pull",
        f"{wave_residual} / (wave_count + 20) AS long_wave_pull",
    )


def _with_preceding_totals(
    df: DataFrame, source_df: DataFrame, group_keys: list[str], prefix: str
) -> DataFrame:
    """Add the count and sum of the group's preceding ratings.

    Totals for training rows exclude held-out ratings to prevent leakage.
    """
    partition_plan = Pieces.plan(source_df, group_keys, ["seq"])
    running_totals = partition_plan.running(
        partition_plan.label(df),
        source_df,
        all_count=Sum("1L", exclusive=True),
        all_sum=Sum("rating", exclusive=True),
        training_count=Sum("IF(held_out, 0L, 1L)", exclusive=True),
        training_sum=Sum("IF(held_out, 0D, rating)", exclusive=True),
    )
    return running_totals.selectExpr(
        *df.columns,
        f"coalesce(IF(held_out, all_count, training_count), 0) AS {prefix}_count",
        f"coalesce(IF(held_out, all_sum, training_sum), 0) AS {prefix}_sum",
    )


def _fit_weights(train_df: DataFrame) -> list[float]:
    """Solve the ridge normal equations, aggregating their terms in a single pass."""
    factors = (*_FEATURE_COLUMNS, "(rating - baseline)")
    products = [
        f"coalesce(sum({feature} * {factor}), 0)"
        for feature in _FEATURE_COLUMNS
        for factor in factors
    ]
    sums = np.reshape(
        train_df.selectExpr(*products).first(), (len(_FEATURE_COLUMNS), len(factors))
    )
    gram = sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURE_COLUMNS))
    return np.linalg.solve(gram, sums[:, -1]).tolist()
