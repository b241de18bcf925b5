"""Outlier-robust averages: the Huber M-estimator, fitted by iteratively reweighted least squares."""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.distributions import score_counts
from reeltally.operators.pieces import Pieces
from reeltally.operators.selection import filter_finite_ratings
from reeltally.operators.totals import aggregate_totals_by_key
from reeltally.sources.folders import Workspace, store


def compute_robust_averages(
    ratings: DataFrame, delta: float = 1.5, iterations: int = 10
) -> DataFrame:
    """Return each movie's mean rating and its Huber estimate, initialised from that mean.

    In each iteration, a rating further than ``delta`` from the estimate has weight delta / distance.
    An iteration is one pass over each movie's distinct scores, which stay distributed across tasks.
    """
    weight = f"times * {delta}D / greatest(abs(rating - robust_average), {delta}D)"
    with Workspace(ratings.sparkSession) as workspace:
        movie_stats = workspace.store(
            aggregate_totals_by_key(filter_finite_ratings(ratings)).drop("rating_sum")
        )
        counts = workspace.store(score_counts(ratings))
        partition_plan = Pieces.plan(counts, ["movie_id"], ["rating"])
        labelled = partition_plan.label(counts)
        estimates = movie_stats.selectExpr(
            "movie_id", "rating_average AS robust_average"
        )
        for _ in range(iterations):
            updated = aggregate(
                partition_plan.join(labelled, estimates, "inner"),
                ["movie_id"],
                f"sum({weight} * rating) / sum({weight}) AS robust_average",
            )
            estimates = workspace.store(updated)
        return store(movie_stats.join(estimates, "movie_id"))
