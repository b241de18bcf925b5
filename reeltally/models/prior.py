"""Empirical Bayes shrinkage of average ratings, using a prior fitted across all movies."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.selection import filter_in_range_ratings
from reeltally.sources.folders import store

_GRID_POINTS = 200
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class Prior:
    """The mean and variance of movie quality, and the within-movie rating variance (``noise``)."""

    mean: float
    variance: float
    noise: float


def compute_bayesian_averages(ratings: DataFrame) -> DataFrame:
    """Shrink each movie's average toward the prior mean, more strongly if it has few ratings.

    The result is empty if no movie's ratings vary, since the noise variance can't be estimated.
    """
    movie_stats = aggregate(
        filter_in_range_ratings(ratings),
        ["movie_id"],
        "count(*) AS rating_count",
        "avg(rating) AS rating_average",
        "IF(min(rating) < max(rating), var_pop(rating) * count(*), 0) AS squares",
    )
    movie_stats = store(movie_stats)
    fitted_prior = fit_prior(movie_stats)
    prior = fitted_prior or Prior(0.0, 0.0, 1.0)
    data_weight = f"prior_variance / (prior_variance + {prior.noise}D / rating_count)"
    return movie_stats.filter(str(fitted_prior is not None)).selectExpr(
        "* EXCEPT (squares)",
        f"{prior.mean}D AS prior_mean",
        f"{prior.variance}D AS prior_variance",
        f"prior_mean + (rating_average - prior_mean) * {data_weight} AS shrunk_average",
    )


def fit_prior(movie_stats: DataFrame) -> Prior | None:
    """Fit the prior by maximum likelihood from each movie's count, average and ``squares``.

    Movies with equal rating counts have equal weight in the likelihood, so Spark aggregates them to
    one row per count. N ratings produce fewer than sqrt(2N) distinct counts.
    """
    groups = aggregate(
        movie_stats,
        ["rating_count"],
        "count(*) AS movies",
        "avg(rating_average) AS centre",
        "var_pop(rating_average) AS spread",
        "sum(squares) AS squares",
    ).toArrow()
    num_ratings, num_movies, group_mean, group_var, sum_squares = (
        column.to_numpy() for column in groups.columns
    )
    if sum_squares.sum() == 0:
        return None
    noise_var = sum_squares.sum() / (num_movies * (num_ratings - 1)).sum()

    def profile_likelihood(variance: float) -> tuple[float, float, float]:
        """Return the optimal mean for a variance, twice the log-likelihood, and its derivative."""
        weight = 1 / (variance + noise_var / num_ratings)
        mean = np.average(group_mean, weights=num_movies * weight)
        scaled_mse = weight * (group_var + (group_mean - mean) ** 2)
        return (
            mean,
            num_movies @ (np.log(weight) - scaled_mse),
            num_movies @ (weight * (scaled_mse - 1)),
        )

    def find_local_maximum(low: float, high: float) -> float:
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            low, high = (mid, high) if profile_likelihood(mid)[2] > 0 else (low, mid)
        return low

    # The likelihood can be multimodal, but always decreases beyond the spread of the averages.
    upper_bound = np.ptp(group_mean) ** 2 + group_var.max() + noise_var
    grid = [0.0, *np.geomspace(upper_bound * 1e-12, upper_bound, _GRID_POINTS)]
    is_increasing = [profile_likelihood(variance)[2] > 0 for variance in grid]
    brackets = [
        i for i in range(len(grid) - 1) if is_increasing[i] and not is_increasing[i + 1]
    ]
    candidates = [0.0, *(find_local_maximum(grid[i], grid[i + 1]) for i in brackets)]
    best_var = max(candidates, key=lambda variance: profile_likelihood(variance)[1])
    return Prior(
        float(profile_likelihood(best_var)[0]), float(best_var), float(noise_var)
    )
