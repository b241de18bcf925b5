"""Movie averages adjusted for per-day rating bias."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.functions.times import SECONDS_PER_DAY, window_index
from reeltally.operators.selection import filter_in_range_ratings
from reeltally.sources.folders import Workspace, store


def adjust_for_day_effects(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit rating = movie score + day effect by alternating least squares.

    The ratings are scanned once and aggregated per movie and day. These totals stay partitioned by
    movie, so each iteration shuffles only one partial aggregate per day and task.
    """
    day_expr = f"{window_index('received_at', SECONDS_PER_DAY)} AS day"
    daily_totals = aggregate(
        filter_in_range_ratings(ratings),
        ["movie_id", day_expr],
        "count(*) AS n",
        "sum(rating) AS total",
    )
    with Workspace(ratings.sparkSession) as workspace:
        daily_totals = workspace.cache(
            daily_totals.repartition("movie_id").sortWithinPartitions("movie_id")
        )
        effects: dict[int, float] = {}
        for _ in range(iterations - 1):
            effects = _estimate_day_effects(
                _subtract_day_effects(daily_totals, effects)
            )
        scores = aggregate(
            _subtract_day_effects(daily_totals, effects),
            ["movie_id"],
            "sum(n) AS rating_count",
            "sum(total) / sum(n) AS rating_average",
            "sum(own_total) / sum(n) AS adjusted_average",
        )
        return store(scores)


def _subtract_day_effects(
    daily_totals: DataFrame, effects: dict[int, float]
) -> DataFrame:
    effects_map = F.map_from_arrays(
        F.from_json(F.lit(json.dumps(list(effects))), "ARRAY<BIGINT>"),
        F.from_json(F.lit(json.dumps(list(effects.values()))), "ARRAY<DOUBLE>"),
    )
    return daily_totals.withColumn("effects", effects_map).selectExpr(
        *daily_totals.columns, "total - n * coalesce(effects[day], 0) AS own_total"
    )


def _estimate_day_effects(daily_totals: DataFrame) -> dict[int, float]:
    """Return each day's mean residual (rating minus movie score), collecting one row per day."""
    scores = aggregate(daily_totals, ["movie_id"], "sum(own_total) / sum(n) AS score")
    # Both sides are already partitioned by movie, so this join needs no shuffle.
    scored = daily_totals.join(scores.hint("merge"), "movie_id")
    return dict(aggregate(scored, ["day"], "sum(total - n * score) / sum(n)").collect())
