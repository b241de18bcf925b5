"""Boundary tests for reports and windows, using synthetic rows and hand-computed results."""

import math
from datetime import UTC, datetime

import pytest

from reeltally.plans import audits, reports, times
from tests import samples
from tests.samples import SECONDS_PER_DAY, at
from tests.support import collect_tuples

MICROSECOND = 1e-6

# (movie_id, rating, seconds since midnight on Tuesday, 20 February 2024)
UPDATES = [
    (1, 1.0, None),  # dropped: no earlier timestamp to fall back on
    (1, 1.0, 20 - MICROSECOND),
    (1, 1.0, 20),
    (1, 1.0, 5),  # out of order: counted in the movie's latest window
    (2, 1.0, SECONDS_PER_DAY - MICROSECOND),
    (3, 1.0, 0),  # just within the grace period
    (
        None,
        1.0,
        SECONDS_PER_DAY,
    ),  # no update, so closes no window, but sets the fallback time
    (3, 1.0, 1),  # still within the grace period
    (4, 1.0, None),  # uses the fallback time, which closes the first window
    (3, 1.0, 2),  # late
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on (movie, rating, seconds) rows; seconds sets rated_at and received_at."""

    def run_query(query, rows, **tables):
        ratings = [
            (n, m, r, None, at(t), at(t or 0)) for n, (m, r, t) in enumerate(rows)
        ]
        movies = [(1, "One"), (2, "Two"), (3, "Three")]
        data_dir = samples.write_tables(
            tmp_path, ratings=ratings, movies=movies, **tables
        )
        return collect_tuples(query(spark, data_dir))

    return run_query


def day(offset: int):
    return at(offset * SECONDS_PER_DAY).date()


def test_window_closes_exactly_one_day_after_start(run, tiny_pieces):
    assert run(times.tumbling_count, UPDATES) == [
        (1, at(0), at(20), 1, 0, True),
        (1, at(20), at(40), 2, 0, False),
        (2, at(SECONDS_PER_DAY - 20), at(SECONDS_PER_DAY), 1, 0, False),
        (3, at(0), at(20), 2, 1, True),
        (4, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 20), 1, 0, False),
    ]
    assert run(times.late_updates, UPDATES) == [
        (9, 3, at(2), at(2), at(0), at(SECONDS_PER_DAY))
    ]


def test_shorter_grace_period_drops_more_updates(run):
    short_grace_rows = [(grace, 8, 3, 1) for grace in (0, 60, 3_600, 43_200)]
    assert run(times.grace_sweep, UPDATES) == [*short_grace_rows, (86_380, 8, 1, 1)]


def test_out_of_order_rating_shifts_to_latest_window_for_movie(run):
    assert run(times.window_shift, UPDATES) == [(1, at(0), 2, 1), (1, at(20), 1, 2)]


def test_counts_opened_and_closed_windows_per_stream_time_hour(run):
    expected = [
        (at(0), 2, 0, 2),
        (at(SECONDS_PER_DAY - 3_600), 2, 0, 4),
        (at(SECONDS_PER_DAY), 1, 2, 3),
    ]
    assert run(times.open_window_load, UPDATES) == expected


def test_lookup_hits_at_or_after_first_rating_time(run):
    lookups = [(1, 10 - MICROSECOND), (1, 10), (2, 10), (9, 10), (None, 10)]
    requests = [(n, movie_id, at(time)) for n, (movie_id, time) in enumerate(lookups)]
    actual = run(
        audits.lookup_misses, [(1, 5.0, 10), (2, None, 0)], lookup_requests=2 * requests
    )
    outcomes = ["hit", "never_rated", "no_movie_id", "not_rated_yet", "unknown_movie"]
    assert actual == [(day(0), outcome, 1) for outcome in outcomes]


def test_weeks_start_on_monday(run):
    assert run(
        reports.time_rollup,
        [
            (1, 2.0, -SECONDS_PER_DAY - MICROSECOND),
            (1, 4.0, -SECONDS_PER_DAY),
            (1, 9.0, None),
        ],
    ) == [
        (1, "day", at(-2 * SECONDS_PER_DAY), 1, 2.0, 2.0),
        (1, "day", at(-SECONDS_PER_DAY), 1, 4.0, 4.0),
        (1, "hour", at(-SECONDS_PER_DAY - 3_600), 1, 2.0, 2.0),
        (1, "hour", at(-SECONDS_PER_DAY), 1, 4.0, 4.0),
        (1, "month", datetime(2024, 2, 1, tzinfo=UTC), 2, 6.0, 3.0),
        (1, "week", at(-8 * SECONDS_PER_DAY), 1, 2.0, 2.0),
        (1, "week", at(-SECONDS_PER_DAY), 1, 4.0, 4.0),
    ]


def test_totals_version_is_valid_until_next_rated_day(run):
    rows = [
        (1, 2.0, 0),
        (1, 4.0, SECONDS_PER_DAY - MICROSECOND),
        (1, None, SECONDS_PER_DAY),
        (1, math.inf, 3 * SECONDS_PER_DAY),
    ]
    assert run(reports.daily_totals_history, rows) == [
        (1, day(0), day(3), 2, 2, 6.0, 3.0),
        (1, day(3), None, 1, 3, math.inf, math.inf),
    ]


def test_trailing_average_covers_seven_calendar_days(run):
    actual = run(
        reports.trailing_average,
        [(1, 1.0, 0), (1, 3.0, 6 * SECONDS_PER_DAY), (1, 8.0, 7 * SECONDS_PER_DAY)],
    )
    assert actual == [
        (1, day(0), 1, 1.0, 1.0),
        (1, day(6), 2, 2.0, 2.0),
        (1, day(7), 2, 5.5, 4.0),
    ]


def test_burst_requires_fifteen_ratings_and_ten_times_baseline_rate(run):
    def make_baseline(movie_id, count):
        return [(movie_id, 2.0, -SECONDS_PER_DAY + 150 * n) for n in range(count)]

    burst_rows = [(movie_id, 9.0, 299) for movie_id in (1, 2, 3) for _ in range(15)]
    rows = [
        (1, 5.0, -SECONDS_PER_DAY - MICROSECOND),
        *make_baseline(1, 432),
        *make_baseline(2, 433),
        *burst_rows[:-1],
        (3, 9.0, 300),
    ]
    assert run(reports.rating_bursts, rows) == [(1, at(0), 15, 9.0, 432, 2.0)]


def test_top_rated_requires_twenty_ratings_and_breaks_ties_by_count_and_id(run):
    rows = [(1, 5.0, 0), (2, 5.0 + 2**-40, 0), (9, 5.0, 0)] * 20
    rows += [(9, 5.0, 0)] + [(3, 9.0, 0)] * 19
    assert [row[:3] for row in run(reports.top_rated_movies, rows)] == [
        (1, 2, 20),
        (2, 3, 20),
        (9, 1, 21),
    ]


def test_weighted_ranking_uses_catalogue_mean_for_unrated_movie(run):
    rows = [(1, 10.0, 0)] * 5 + [(2, 5.0, 0)] * 20 + [(9, 1.0, 0)]
    assert run(reports.weighted_ranking, rows) == [
        (1, "One", 5, 10.0, 170 / 25, 1),
        (2, "Two", 20, 5.0, 220 / 40, 3),
        (3, "Three", 0, 0.0, 6.0, 2),
    ]


def test_daily_top_movies_is_limited_to_ten_per_day(run):
    rows = [(movie_id, 1.0, 0) for movie_id in range(12)] + [
        (11, 3.0, SECONDS_PER_DAY - MICROSECOND),
        (10, 1.0, SECONDS_PER_DAY),
    ]
    first_day_rows = [
        (day(0), rank, movie_id) for rank, movie_id in enumerate([11, *range(9)], 1)
    ]
    assert [row[:3] for row in run(reports.daily_top_movies, rows)] == [
        *first_day_rows,
        (day(1), 1, 10),
    ]


def test_trending_week_ends_on_latest_date_including_invalid_rows(run):
    boundary_rows = [
        (1, 9.0, -MICROSECOND),
        (1, 2.0, 7 * SECONDS_PER_DAY - MICROSECOND),
        (1, 4.0, 7 * SECONDS_PER_DAY),
        (1, 6.0, 8 * SECONDS_PER_DAY),
    ]
    other_rows = [
        (2, 1.0, 0),
        (2, 1.0, 8 * SECONDS_PER_DAY),
        (9, 3.0, 8 * SECONDS_PER_DAY),
        (None, None, 13 * SECONDS_PER_DAY),
    ]
    assert run(reports.trending_movies, boundary_rows + other_rows) == [
        (1, 2, 1, 2.0, 5.0, 2.0, "One"),
        (9, 1, 0, None, 3.0, None, None),
    ]


def test_histogram_has_separate_bucket_for_rating_of_ten(run):
    scores = [-0.1, 0.0, 0.9, 9.99, 10.0, 10.01, 65.0, 1e30, math.nan]
    bucket_counts = [(-1, 1), (0, 2), (9, 1), (10, 1), (11, 3)]
    actual = run(reports.rating_histogram, [(1, score, 0) for score in scores])
    assert actual == [(1, bucket, count, count / 8) for bucket, count in bucket_counts]


def test_rating_spread_handles_single_row_constant_and_even_sized_groups(run):
    rows = [
        (1, 3.0, 0),
        (2, 4.0, 0),
        (2, 4.0, 0),
        *((3, r, 0) for r in (1.0, 1.0, 3.0, 7.0)),
    ]
    assert run(reports.rating_spread, rows) == [
        (1, 1, 3.0, 3.0, 3.0, 3.0, None),
        (2, 2, 4.0, 4.0, 4.0, 4.0, 0.0),
        (3, 4, 3.0, 1.0, 7.0, 2.0, pytest.approx(math.sqrt(8))),
    ]
