"""Tests for the streaming jobs on typed ratings, restarting the job for each input file."""

import math
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reeltally.operators.records import parse_totals
from reeltally.plans.streams import processing_time, tap_updates
from reeltally.sources import outputs, schemas
from reeltally.sources.topics import read_topic
from reeltally.streaming import update_jobs, view_jobs, window_jobs
from reeltally.streaming.drill import run_recovery_drill
from reeltally.streaming.lookup_job import LookupJob, union_ratings_and_requests
from tests import samples
from tests.samples import SECONDS_PER_DAY, at, deliver
from tests.support import assert_same_rows, collect_rows, collect_tuples


@pytest.fixture
def catalogue(spark):
    return samples.make_df(spark, schemas.CATALOGUE, [(1, "One"), (2, "Two")])


@pytest.fixture
def feed(spark, tmp_path):
    """Write (movie, rating, seconds) rows as a new input file and run a job on available input."""
    input_dir = tmp_path / "ratings"
    seq_counter = iter(range(1000))

    def run_job(job, *rows):
        ratings = [
            (next(seq_counter), movie_id, rating, None, at(t), at(t))
            for movie_id, rating, t in rows
        ]
        deliver(input_dir, ratings, schemas.RATINGS)
        job.catch_up(spark.readStream.schema(schemas.RATINGS).parquet(str(input_dir)))
        return job

    return run_job


def test_restore_is_idempotent_across_restarts(spark, catalogue, feed, locations):
    snapshot_rows = [(1, 2, 9.0, 4.4, "Old"), (5, 1, 3.0, 0.0, "Five")]
    snapshot_df = samples.make_df(spark, schemas.TOTALS, snapshot_rows)
    changelog_df = samples.make_df(
        spark, schemas.RECORDS, [(0, 0, at(0), b"short", b"{}")]
    )
    for rating in (6.0, 5.0):
        job = view_jobs.ViewJob(catalogue, *locations)
        job.restore(snapshot_df, changelog_df)
        feed(job, (1, rating, 0))
    assert collect_tuples(job.view.read()) == [
        (1, 4, 20.0, 5.0, "One"),
        (5, 1, 3.0, 3.0, "Five"),
    ]
    rejects_df = spark.read.parquet(f"{locations[0]}/rejects")
    assert collect_tuples(rejects_df, "record_key", "problem") == [
        (b"short", "unreadable_key")
    ]


def test_spark_state_is_preserved_when_retry_skips_write(catalogue, feed, locations):
    class CrashingViewJob(view_jobs.ViewJob):
        def process(self, batch, batch_id, workspace):
            super().process(batch, batch_id, workspace)
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(CrashingViewJob(catalogue, *locations), (1, 2.0, 0))
    job = feed(view_jobs.ViewJob(catalogue, *locations), (1, 4.0, 0))
    assert collect_tuples(job.view.read()) == [(1, 2, 6.0, 3.0, "One")]


def test_new_leaderboard_entry_includes_earlier_ratings(catalogue, feed, locations):
    job = view_jobs.LeaderboardJob(catalogue, *locations, size=2)
    feed(job, *[(1, 1.0, 0)] * 3, *[(2, 1.0, 0)] * 2, *[(9, 1.0, 0)] * 2)
    assert collect_tuples(job.board.read(), "place", "movie_id") == [(1, 1), (2, 2)]
    feed(job, *[(9, 1.0, 0)] * 2)
    leaderboard = collect_tuples(job.board.read(), "place", "movie_id", "rating_count")
    assert leaderboard == [(1, 9, 4), (2, 1, 3)]


def test_published_versions_are_in_update_order(
    spark, catalogue, feed, locations, tmp_path
):
    topic = str(tmp_path / "averages")
    for rows in ([(1, 2.0, 0), (2, 1.0, 0), (1, 4.0, 0)], [(1, math.inf, 0)]):
        feed(update_jobs.PublishedChangelogJob(catalogue, *locations, topic), *rows)
    versions_df = parse_totals(read_topic(spark, topic)).filter("movie_id = 1")
    assert versions_df.select("partition_id", "record_key").distinct().count() == 1
    expected = [(0, 1, 2.0), (2, 2, 3.0), (3, 3, math.inf)]
    assert (
        collect_tuples(versions_df, "record_offset", "rating_count", "rating_average")
        == expected
    )


def test_session_includes_rating_exactly_at_gap_boundary(spark, feed, locations):
    job = window_jobs.SessionsJob(spark, *locations)
    assert feed(job, (1, 2.0, 0), (2, 5.0, 600)).read().isEmpty()
    feed(
        job,
        (1, 4.0, 600),
        (2, 5.0, 600.000001),
        (3, 1.0, 1200.000001),
        (3, math.nan, 9999),
    )
    assert collect_tuples(job.read()) == [(1, at(0), at(600), 2, 3.0)]


def test_hopping_window_is_emitted_when_stream_time_reaches_window_end(
    spark, feed, locations
):
    job = window_jobs.HoppingAveragesJob(spark, *locations)
    assert (
        feed(job, (1, 2.0, 0), (1, 4.0, 899.999999), (None, 1.0, 9999)).read().isEmpty()
    )
    assert collect_tuples(feed(job, (1, 9.0, 900)).read()) == [
        (1, at(-2700), at(900), 2, 3.0)
    ]


def test_windows_and_sessions_support_pre_epoch_and_far_future_times(
    spark, feed, tmp_path
):
    starts = [datetime(year, 12, 31, tzinfo=UTC) for year in (1969, 2300, 2301)]
    hopping_job = window_jobs.HoppingAveragesJob(
        spark, tmp_path / "hops", tmp_path / "hop_state"
    )
    feed(hopping_job, *[(1, 2.0, (start - at(0)).total_seconds()) for start in starts])
    expected_starts = [
        (start - timedelta(minutes=15 * n),) for start in starts[:2] for n in range(4)
    ]
    assert collect_tuples(hopping_job.read(), "window_start") == sorted(expected_starts)
    sessions_job = feed(
        window_jobs.SessionsJob(spark, tmp_path / "waves", tmp_path / "wave_state")
    )
    assert collect_tuples(sessions_job.read()) == [
        (1, start, start, 1, 2.0) for start in starts[:2]
    ]


def test_batch_does_not_read_or_rewrite_other_day_partitions(
    spark, feed, locations, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_CHANGE_SETS_PER_SNAPSHOT", 1)
    job = feed(
        window_jobs.WindowAveragesJob(spark, *locations),
        (1, 2.0, 0),
        (1, 4.0, SECONDS_PER_DAY),
    )
    other_day_dir, _ = sorted(tmp_path.glob("output/window_averages/*/section=*"))
    (parquet_file,) = other_day_dir.glob("*.parquet")
    original_bytes = parquet_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    parquet_file.write_bytes(bytes(len(original_bytes)))
    for rating in (5.0, 9.0):
        feed(job, (1, rating, SECONDS_PER_DAY + 19))
    parquet_file.write_bytes(original_bytes)
    assert list(tmp_path.rglob(other_day_dir.name)) == [other_day_dir]
    averages = collect_tuples(job.averages.read(), "window_start", "rating_average")
    assert averages == [(at(0), 2.0), (at(SECONDS_PER_DAY), 6.0)]


def test_processing_time_uses_wall_clock_and_is_stable_across_restarts(
    spark, feed, locations
):
    started_at = datetime.now(UTC) - timedelta(milliseconds=1)
    first_rows = collect_tuples(
        feed(window_jobs.StampJob(spark, *locations), (None, None, 0)).read()
    )
    all_rows = collect_tuples(
        feed(window_jobs.StampJob(spark, *locations), (1, 2.0, 0)).read()
    )
    assert all_rows[:1] == first_rows and [row[:3] for row in all_rows] == [
        (0, None, None),
        (1, 1, 2.0),
    ]
    assert started_at <= all_rows[0][3] < all_rows[1][3] <= datetime.now(UTC)


def test_every_stored_rating_gets_processing_time(spark, awkward, awkward_dir):
    timestamped_df = processing_time(spark, awkward_dir).filter(
        "processed_at IS NOT NULL"
    )
    columns = ("seq", "movie_id", "rating")
    expected = [{name: row[name] for name in columns} for row in awkward["ratings"]]
    assert_same_rows(collect_rows(timestamped_df.select(*columns)), expected)


def test_recovery_drill_crashes_once_before_last_batch(
    spark, catalogue, locations, monkeypatch
):
    batch_ids = []
    original_deliver = update_jobs.ChangelogJob.deliver

    def deliver_spy(job, updates, batch_id):
        batch_ids.append(batch_id)
        original_deliver(job, updates, batch_id)

    monkeypatch.setattr(update_jobs.ChangelogJob, "deliver", deliver_spy)
    ratings_df = samples.make_df(
        spark, schemas.RATINGS, [(seq, 1, 2.0) for seq in range(9)]
    )
    job = run_recovery_drill(ratings_df, catalogue, *locations)
    assert batch_ids == [0, 1, 1, 2]
    assert collect_tuples(job.updates.read(), "seq", "rating_count") == [
        (i, i + 1) for i in range(9)
    ]


@pytest.fixture
def feed_both(spark, catalogue, locations, tmp_path):
    """Write (seq, rating, seconds) ratings and (id, seconds) requests and run a new lookup job."""

    def run_job(ratings, requests):
        rating_rows = [
            dict(seq=seq, movie_id=1, rating=r, received_at=at(t))
            for seq, r, t in ratings
        ]
        deliver(tmp_path / "ratings", rating_rows, schemas.RATINGS)
        deliver(
            tmp_path / "requests",
            [(n, 1, at(t)) for n, t in requests],
            schemas.REQUESTS,
        )
        job = LookupJob(catalogue, *locations)
        stream_df = union_ratings_and_requests(
            spark.readStream.schema(schemas.RATINGS).parquet(str(tmp_path / "ratings")),
            spark.readStream.schema(schemas.REQUESTS).parquet(
                str(tmp_path / "requests")
            ),
        )
        job.catch_up(stream_df)
        return job

    return run_job


def answers(job):
    return collect_tuples(job.answers.read(), "request_id", "rating_sum", "movie_name")


def test_idle_request_stream_does_not_block_view_or_responses(
    spark, feed_both, locations
):
    for start_seq in (0, 100, 200):
        job = feed_both(
            [(seq, 1.0, seq) for seq in range(start_seq, start_seq + 100)], [(1, 4)]
        )
        assert collect_tuples(job.view.read(), "rating_count") == [(start_seq + 100,)]
        assert answers(job) == [(1, 5.0, "One")]
    batch_counts_df = (
        spark.read.parquet(f"{locations[1]}/ratings").groupBy("batch").count()
    )
    assert collect_tuples(batch_counts_df) == [(0, 100), (1, 100), (2, 100)]


def test_lookups_are_correct_when_either_stream_lags(feed_both):
    assert answers(feed_both([(0, 1.0, 10)], [(1, 5), (2, 10), (3, 30)])) == []
    job = feed_both([(1, 2.0, 10), (2, 4.0, 30), (3, 8.0, 50), (4, 16.0, 70)], [])
    assert answers(job) == [(2, 3.0, "One"), (3, 7.0, "One")]
    job = feed_both([], [(3, 30), (4, 60)])
    job.finish()
    job.finish()
    assert answers(job) == [(2, 3.0, "One"), (3, 7.0, "One"), (4, 15.0, "One")]
    with pytest.raises(ValueError, match="finished"):
        feed_both([], [(5, 80)])


def test_audit_log_has_formatted_message_for_every_update(spark, awkward, awkward_dir):
    movie_names = {row["movie_id"]: row["movie_name"] for row in awkward["movies"]}
    expected, ratings_by_movie = [], {}
    for row in sorted(awkward["ratings"], key=lambda row: row["seq"]):
        if row["movie_id"] is not None and row["rating"] is not None:
            ratings = ratings_by_movie.setdefault(row["movie_id"], [])
            ratings.append(row["rating"])
            update = dict(seq=row["seq"], movie_id=row["movie_id"])
            average = sum(ratings) / len(ratings)
            name = movie_names.get(row["movie_id"])
            expected.append(update | dict(rating_average=average, movie_name=name))
    log_rows = collect_rows(tap_updates(spark, awkward_dir))
    for row in log_rows:
        pattern = (
            "Average Movie Rating Id (.*?), Average Rating: (.*?), Movie Name (.*)"
        )
        movie_id, average, name = re.fullmatch(
            pattern, row.pop("message"), re.DOTALL
        ).groups()
        assert int(movie_id) == row["movie_id"]
        assert repr(float(average)) == repr(row["rating_average"])
        assert name == ("null" if row["movie_name"] is None else row["movie_name"])
    assert_same_rows(log_rows, expected)
