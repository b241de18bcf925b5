"""Exact per-movie score distributions and summary statistics."""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.pieces import Pieces, Sum
from reeltally.operators.selection import filter_finite_ratings
from reeltally.sources.folders import store


def score_histogram(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count and share per integer score bucket.

    Ratings below 0 go into bucket -1 and ratings above 10 go into bucket 11.
    """
    bucket_expr = "CASE WHEN rating < 0 THEN -1 WHEN rating > 10 THEN 11 ELSE CAST(rating AS INT) END"
    bucket_counts = aggregate(
        filter_finite_ratings(ratings),
        ["movie_id", f"{bucket_expr} AS score_band"],
        "count(*) AS rating_count",
    )
    return bucket_counts.selectExpr(
        "*",
        "rating_count / sum(rating_count) OVER (PARTITION BY movie_id) AS movie_share",
    )


def score_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct finite rating per movie, as ``times``."""
    return aggregate(
        filter_finite_ratings(ratings), ["movie_id", "rating"], "count(*) AS times"
    )


def score_summary_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's count, average, range, exact median and sample standard deviation.

    Spark's built-in ``median`` holds a movie's distinct ratings in one task. This finds the median
    from cumulative counts instead, so a hot key is spread across many tasks.
    """
    frequencies = store(score_counts(ratings))
    totals = aggregate(
        frequencies,
        ["movie_id"],
        "sum(times) AS n",
        "sum(times * rating) / sum(times) AS mean",
    )
    chunk_plan = Pieces.plan(frequencies, ["movie_id"], ["rating"])
    ranked_df = chunk_plan.join(
        chunk_plan.running(chunk_plan.label(frequencies), rank=Sum("times")),
        totals,
        "inner",
    )

    def rating_at_rank(rank_expr: str) -> str:
        return f"min(rating) FILTER (WHERE rank >= {rank_expr})"

    stddev_expr = "sqrt(sum(times * (rating - mean) * (rating - mean)) / (max(n) - 1))"
    return aggregate(
        ranked_df,
        ["movie_id"],
        "max(n) AS rating_count",
        "max(mean) AS rating_average",
        "min(rating) AS rating_min",
        "max(rating) AS rating_max",
        f"{rating_at_rank('(n + 1) DIV 2')} / 2 + {rating_at_rank('n DIV 2 + 1')} / 2 AS rating_median",
        f"""CASE WHEN min(rating) < max(rating) THEN {stddev_expr} WHEN max(n) > 1 THEN 0D
            END AS rating_stddev""",
    )
