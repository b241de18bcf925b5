"""Tumbling windows over updates, with exact rules for lateness and closing.

Every accepted rating updates its movie's totals. The update time is the movie's maximum event
time so far, so an out-of-order rating counts in its movie's latest window. *Stream time* is the
maximum update time so far across all movies. A window closes when stream time reaches the
window's end plus a grace period, and updates for a closed window are late.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_valid_event_time,
    add_seconds,
    timestamp_literal,
    window_start,
)
from reeltally.operators.joins import size_aware_join
from reeltally.operators.pieces import CHUNK_COLUMN, Max, Min, Pieces, running
from reeltally.operators.selection import counted
from reeltally.sources.folders import Materializer, store


@dataclass(frozen=True)
class Tumbling:
    """Epoch-aligned, half-open windows. By default each closes 24 hours after it starts."""

    size_seconds: int = 20
    grace_seconds: int | None = None

    def __post_init__(self):
        if self.size_seconds <= 0 or (self.grace_seconds or 0) < 0:
            raise ValueError(
                "a window needs a positive size and a grace of zero or more"
            )

    def start(self, time_expr: str) -> str:
        """Return the SQL expression for the start of the window containing ``time_expr``."""
        return window_start(time_expr, self.size_seconds)

    @property
    def end(self) -> str:
        """The SQL expression for the end of the window that begins at ``window_start``."""
        return add_seconds("window_start", self.size_seconds)

    @property
    def open_seconds(self) -> int:
        """The number of seconds from a window's start until it closes."""
        if self.grace_seconds is None:
            return max(SECONDS_PER_DAY, self.size_seconds)
        return self.size_seconds + self.grace_seconds

    def closed_by(self, stream_time: str) -> str:
        """Return a SQL predicate for whether ``stream_time`` closes the window at ``window_start``."""
        return f"(window_start <= {add_seconds(stream_time, -self.open_seconds)})"


class UpdateHistory(NamedTuple):
    """Accepted ratings with event, update and stream times, plus the final stream time as a SQL literal."""

    updates: DataFrame
    final_time: str


def build_update_history(ratings: DataFrame) -> UpdateHistory:
    """Compute the event, stream and update times of stored ratings.

    Uses one shuffle for event and stream time and one for update time. Times are first computed
    within each chunk independently. Preceding chunks can only increase those times, so their
    effect is applied from a summary with one row per chunk.
    """
    is_counted = "movie_id IS NOT NULL AND rating IS NOT NULL AS counted"
    flagged = ratings.selectExpr("seq", "movie_id", "rated_at", is_counted)
    row_count = flagged.count()
    chunks = Pieces.plan(flagged, [], ["seq"], size=row_count)
    running_window = (
        f"OVER (PARTITION BY {CHUNK_COLUMN} ORDER BY seq ROWS UNBOUNDED PRECEDING)"
    )
    chunked = chunks.gather(chunks.label(flagged)).selectExpr(
        "*", f"max(rated_at) {running_window} AS highest"
    )
    chunked = store(
        chunked.selectExpr(
            "*",
            f"max(IF(counted, coalesce(rated_at, highest), NULL)) {running_window} AS reached",
            f"max(counted AND rated_at IS NULL) {running_window} AS has_borrowed",
        )
    )
    preceding_window = f"OVER (ORDER BY {CHUNK_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_stream_time = "greatest(reached, IF(has_borrowed, highest_before, NULL))"
    max_exprs = (
        f"max({name}) AS {name}" for name in ("highest", "reached", "has_borrowed")
    )
    summary = aggregate(chunked, [CHUNK_COLUMN], *max_exprs)
    summary = summary.selectExpr(
        "*", f"max(highest) {preceding_window} AS highest_before"
    )
    summary = store(
        summary.selectExpr(
            "*", f"max({chunk_stream_time}) {preceding_window} AS reached_before"
        )
    )
    preceding_maxima = F.broadcast(
        summary.select(CHUNK_COLUMN, "highest_before", "reached_before")
    )
    joined = chunked.filter("counted").join(preceding_maxima, CHUNK_COLUMN)
    accepted = joined.selectExpr(
        "seq",
        "movie_id",
        "coalesce(rated_at, greatest(highest_before, highest)) AS event_time",
        f"greatest(reached_before, {chunk_stream_time}) AS stream_time",
    ).filter(is_valid_event_time("event_time"))
    updates = _with_update_time(accepted, ["seq"], row_count)
    return UpdateHistory(updates, get_max_time_literal(summary, chunk_stream_time))


def find_closing_updates(
    accepted: DataFrame,
    order_by: Sequence[str],
    prior_windows: DataFrame,
    prior_stream_time: str,
    windows: Tumbling,
    materialize: Materializer,
) -> DataFrame:
    """Return each ``window_start`` closed by a stream's next batch of ratings, with its ``closer``.

    ``closer`` is a struct of the ``order_by`` columns of the first rating whose event time closes
    the window. Candidate windows come from the ratings and ``prior_windows``, excluding those
    already closed by ``prior_stream_time``. Ratings are pre-aggregated by the latest window they
    would close, so only those aggregates need to be sorted with the windows.
    """
    # Timestamps in the same bucket fall in the same window and close the same windows.
    bucket = window_start(
        "event_time", math.gcd(windows.size_seconds, windows.open_seconds)
    )
    first_per_bucket = aggregate(
        accepted, [f"{bucket} AS step"], f"min({_place(order_by)}) AS place"
    )
    event_window = windows.start("step")
    latest_closed = windows.start(add_seconds("step", -windows.open_seconds))
    batch_windows = first_per_bucket.selectExpr(
        f"stack(2, {latest_closed}, place, {event_window}, NULL) AS (window_start, place)"
    )
    candidates = batch_windows.unionByName(
        prior_windows.select("window_start"), allowMissingColumns=True
    )
    open_windows = candidates.filter(
        f"{windows.closed_by(prior_stream_time)} IS NOT TRUE"
    )
    window_starts = aggregate(open_windows, ["window_start"], "min(place) AS place")
    window_starts = materialize(
        window_starts.selectExpr("*", "-unix_micros(window_start) AS age")
    )
    closing_updates = running(window_starts, [], ["age"], closer=Min("place"))
    return materialize(
        closing_updates.filter("closer IS NOT NULL").select("window_start", "closer")
    )


def assign_stream_windows(
    updates: DataFrame,
    order_by: Sequence[str],
    closing_updates: DataFrame,
    prior_stream_time: str,
    windows: Tumbling,
) -> DataFrame:
    """Add ``window_start`` and a ``late`` flag to a stream's next batch of updates.

    An update is late if its window was already closed by ``prior_stream_time``, or by one of the
    ``closing_updates`` that precedes it. This avoids sorting updates across movies.
    """
    windowed = updates.selectExpr(
        "*", f"{windows.start('update_time')} AS window_start"
    )
    is_late = f"({windows.closed_by(prior_stream_time)} OR closer <= {_place(order_by)}) IS TRUE AS late"
    joined = size_aware_join(
        windowed, closing_updates, ["window_start"], order_by, "left"
    )
    return joined.selectExpr("* EXCEPT (closer)", is_late)


def with_closing_update(
    closed_windows: DataFrame, closing_updates: DataFrame
) -> DataFrame:
    """Join each closed window to its ``closer`` from ``find_closing_updates`` and flatten the struct."""
    joined = size_aware_join(
        closed_windows, closing_updates, ["window_start"], ["movie_id"], "left"
    )
    return joined.selectExpr("* EXCEPT (closer)", "closer.*")


def with_windows(updates: DataFrame, windows: Tumbling) -> DataFrame:
    """Add each update's ``window_start`` and a ``late`` flag, set if that window had already closed."""
    windowed = updates.selectExpr(
        "*", f"{windows.start('update_time')} AS window_start"
    )
    return windowed.selectExpr("*", f"{windows.closed_by('stream_time')} AS late")


def get_max_time_literal(df: DataFrame, column: str) -> str:
    """Eagerly compute a column's maximum timestamp as a SQL literal, which is null for empty input."""
    return timestamp_literal(df.selectExpr(f"unix_micros(max({column}))").first()[0])


def count_updates(history: UpdateHistory, windows: Tumbling) -> DataFrame:
    """Count on-time and late updates per movie and window, and flag ``closed`` windows."""
    counts = aggregate(
        with_windows(history.updates, windows),
        ["movie_id", "window_start"],
        "count_if(NOT late) AS update_count",
        "count_if(late) AS late_count",
    )
    return counts.selectExpr(
        "movie_id",
        "window_start",
        f"{windows.end} AS window_end",
        "update_count",
        "late_count",
        f"{windows.closed_by(history.final_time)} AS closed",
    )


def compute_window_load(history: UpdateHistory, windows: Tumbling) -> DataFrame:
    """Count the windows opened and closed in each hour of stream time, and those open at its end."""
    on_time_updates = with_windows(history.updates, windows).filter("NOT late")
    opened_windows = aggregate(
        on_time_updates, ["movie_id", "window_start"], "min(stream_time) AS opened_at"
    )
    has_closed = windows.closed_by(history.final_time)
    closed_at = (
        f"IF({has_closed}, {add_seconds('window_start', windows.open_seconds)}, NULL)"
    )
    window_events = opened_windows.selectExpr(
        f"stack(2, opened_at, true, {closed_at}, false) AS (at, opens)"
    )
    hourly_counts = aggregate(
        window_events.filter("at IS NOT NULL"),
        [f"{window_start('at', SECONDS_PER_HOUR)} AS stream_hour"],
        "count_if(opens) AS opened_count",
        "count_if(NOT opens) AS closed_count",
    )
    # This unpartitioned window processes only one row per hour, regardless of rating volume.
    open_count_expr = (
        "sum(opened_count - closed_count) OVER (ORDER BY stream_hour) AS open_count"
    )
    return hourly_counts.selectExpr("*", open_count_expr)


def sweep_grace_periods(
    updates: DataFrame, grace_periods: Sequence[int], size_seconds: int = 20
) -> DataFrame:
    """For each grace period, count the updates it would drop as late and the windows affected."""
    late_conditions = [
        Tumbling(size_seconds, grace).closed_by("stream_time")
        for grace in grace_periods
    ]
    windowed = updates.selectExpr(
        "*", f"{window_start('update_time', size_seconds)} AS window_start"
    )
    # Updates that are on time for every grace period collapse into one group, so only late ones
    # add to the shuffle.
    per_window = aggregate(
        windowed,
        [
            f"IF({' OR '.join(late_conditions)}, struct(movie_id, window_start), NULL) AS missed_window"
        ],
        "count(*) AS updates",
        *(
            f"count_if({condition}) AS late{i}"
            for i, condition in enumerate(late_conditions)
        ),
    )
    grace_structs = ", ".join(
        f"""struct({grace}L AS grace_seconds, coalesce(sum(updates), 0) AS update_count,
            coalesce(sum(late{i}), 0) AS late_count, count_if(late{i} > 0) AS affected_windows)"""
        for i, grace in enumerate(grace_periods)
    )
    return per_window.selectExpr(f"array({grace_structs}) AS graces").selectExpr(
        "inline(graces)"
    )


def find_shifted_windows(updates: DataFrame, windows: Tumbling) -> DataFrame:
    """Return the windows whose count by update time differs from their count by event time."""
    stacked = updates.selectExpr(
        "movie_id",
        f"""stack(2, {windows.start("event_time")}, true, {windows.start("update_time")}, false)
            AS (window_start, by_event)""",
    )
    counts = aggregate(
        stacked,
        ["movie_id", "window_start"],
        "count_if(by_event) AS event_count",
        "count_if(NOT by_event) AS update_count",
    )
    return counts.filter("event_count != update_count")


def count_by_time_rule(
    ratings: DataFrame,
    time_expr: Column | str,
    fallback: str = "received_at",
    windows: Tumbling = Tumbling(),
) -> DataFrame:
    """Count ratings per movie and window, using a caller-supplied timestamp.

    ``time_expr`` is a column or SQL expression. ``fallback`` is used where it evaluates to null.
    """
    timestamped = counted(ratings).withColumn(
        "_time", F.expr(time_expr) if isinstance(time_expr, str) else time_expr
    )
    return aggregate(
        timestamped,
        [
            "movie_id",
            f"{windows.start(f'coalesce(_time, {fallback})')} AS window_start",
        ],
        "count(*) AS rating_count",
        "count_if(_time IS NULL) AS replaced_count",
    )


def _with_update_time(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    chunks = Pieces.plan(df, ["movie_id"], order_by, size=size)
    return chunks.running(chunks.label(df), update_time=Max("event_time")).drop(
        CHUNK_COLUMN
    )


def _place(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)})"
