"""Order-dependent movie rating scores, implemented as folds."""

from reeltally.operators.fold import Fold


def count_and_sum_fold() -> Fold:
    """Build a count and sum fold, the reference example of a fold with additive partial states."""

    def combine(left, right):
        return left[0] + right[0], left[1] + right[1]

    def step(state, rating):
        return combine(state, (1, rating))

    return Fold(
        "rating_count BIGINT, rating_sum DOUBLE", (0, 0.0), step, combine=combine
    )


def damped_score(gain: float = 0.1, max_change: float = 0.25) -> Fold:
    """Build a fold for a smoothed score whose change per rating is capped at ``max_change``."""

    def step(state, rating):
        (score,) = state
        if score is None:
            return (rating,)
        return (score + max(-max_change, min(max_change, gain * (rating - score))),)

    return Fold("damped_score DOUBLE", (None,), step)


def ema_with_streaks_fold(gain: float = 0.1, streak_threshold: float = 8.0) -> Fold:
    """Build a fold for the exponential moving average and the current and longest streaks.

    A streak is a run of consecutive ratings at or above ``streak_threshold``.
    """

    def step(state, rating):
        count, ema, streak, longest_streak = state
        ema = rating if ema is None else (1 - gain) * ema + gain * rating
        streak = streak + 1 if rating >= streak_threshold else 0
        return count + 1, ema, streak, max(longest_streak, streak)

    def splice(actual, speculative, speculative_end):
        # Once the EMA and current streak converge, only the count and longest streak can differ.
        if actual[1:3] != speculative[1:3] or actual[3] < speculative[3]:
            return None
        count, ema, streak, longest_streak = speculative_end
        return (
            count - speculative[0] + actual[0],
            ema,
            streak,
            max(actual[3], longest_streak),
        )

    schema = "rating_count BIGINT, smoothed_rating DOUBLE, current_streak BIGINT, longest_streak BIGINT"
    return Fold(schema, (0, None, 0, 0), step, splice)


def latest_ratings_fold(max_ratings: int = 5) -> Fold:
    """Build a fold for the latest ratings, the maximum event time and the out-of-order count.

    Each input value is a struct of a ``rating`` and its ``event_time``.
    """

    def step(state, value):
        count, recent, max_time, late_count = state
        max_time = max(max_time or value["event_time"], value["event_time"])
        recent = [*recent, value["rating"]][-max_ratings:]
        return (
            count + 1,
            recent,
            max_time,
            late_count + (value["event_time"] < max_time),
        )

    def splice(actual, speculative, speculative_end):
        if actual[1:3] != speculative[1:3]:
            return None
        count, recent, max_time, late_count = speculative_end
        return (
            count - speculative[0] + actual[0],
            recent,
            max_time,
            late_count - speculative[3] + actual[3],
        )

    schema = (
        "rating_count BIGINT, recent_ratings ARRAY<DOUBLE>,"
        " update_time TIMESTAMP, behind_count BIGINT"
    )
    return Fold(schema, (0, [], None, 0), step, splice)
