"""Check the raw topic jobs against a record-at-a-time Python reference implementation."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from reeltally.plans import streams
from reeltally.sources.schemas import ARRIVAL_ORDER, POSITION, TOTALS_COLUMNS
from tests import wire_model
from tests.samples import EPOCH
from tests.support import arrow_to_rows, assert_same_rows, collect_rows

WINDOW = timedelta(seconds=20)


@pytest.fixture(params=["awkward", "odd"])
def data_dir(request, awkward_dir, test_data):
    if request.param == "odd" and not (test_data / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return awkward_dir if request.param == "awkward" else str(test_data / "odd")


def _read_table(data_dir: str, name: str) -> list[dict]:
    return arrow_to_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def _read_well_formed_records(data_dir: str) -> list[dict]:
    """Return well-formed records in arrival order, with decoded fields and event times."""
    records, max_time_by_partition = [], {}
    for row in sorted(
        _read_table(data_dir, "rating_records"), key=itemgetter(*POSITION)
    ):
        payload, _ = wire_model.decode(row["record_value"], wire_model.RATING_SCHEMA)
        if payload is not None:
            time = payload["time"]
            partition = row["partition_id"]
            records.append(
                row
                | payload
                | {"event_time": time or max_time_by_partition.get(partition)}
            )
            if time:
                max_time_by_partition[partition] = max(
                    time, max_time_by_partition.get(partition, time)
                )
    return sorted(records, key=itemgetter(*ARRIVAL_ORDER))


def _compute_updates(data_dir: str) -> list[dict]:
    movie_names = {
        row["movie_id"]: row["movie_name"] for row in _read_table(data_dir, "movies")
    }
    state_by_movie, updates = {}, []
    for row in _read_well_formed_records(data_dir):
        movie_id = row["movieId"]
        rating = row["rating"]
        time = row["event_time"]
        if None not in (movie_id, rating, time) and time >= EPOCH:
            count, total, max_time = state_by_movie.get(movie_id, (0, 0.0, time))
            count, total, max_time = state_by_movie[movie_id] = (
                count + 1,
                total + rating,
                max(max_time, time),
            )
            totals = zip(
                TOTALS_COLUMNS,
                (movie_id, count, total, total / count, movie_names.get(movie_id)),
            )
            updates.append(
                _select_columns(row, POSITION) | dict(totals, update_time=max_time)
            )
    return updates


def _select_columns(row: dict, columns) -> dict:
    return {name: row[name] for name in columns}


def test_rating_totals_match_reference(spark, data_dir):
    latest_totals = {
        row["movie_id"]: _select_columns(row, TOTALS_COLUMNS)
        for row in _compute_updates(data_dir)
    }
    assert_same_rows(
        collect_rows(streams.rating_totals_job(spark, data_dir)), latest_totals.values()
    )


def test_rating_updates_match_reference(spark, data_dir):
    assert_same_rows(
        collect_rows(streams.rating_updates_job(spark, data_dir)),
        _compute_updates(data_dir),
    )


def test_logged_updates_and_closed_windows_match_reference(spark, data_dir):
    expected, open_windows, watermark = [], defaultdict(Counter), EPOCH - WINDOW
    for row in _compute_updates(data_dir):
        time = row["update_time"]
        lines = [("update", row["movie_id"], time, row["rating_average"])]
        watermark = max(watermark, time - timedelta(days=1))
        if (start := time - (time - EPOCH) % WINDOW) > watermark:
            open_windows[start][row["movie_id"]] += 1.0
        for start in [
            window_start for window_start in open_windows if window_start <= watermark
        ]:
            lines += [
                ("window", movie_id, start, n)
                for movie_id, n in open_windows.pop(start).items()
            ]
        columns = ("kind", "movie_id", "line_time", "line_value")
        expected += [
            _select_columns(row, POSITION) | dict(zip(columns, line)) for line in lines
        ]
    log_rows = collect_rows(streams.topic_log_job(spark, data_dir))
    for line in log_rows:
        message = line.pop("message")
        if line["kind"] == "window":
            assert message.startswith(
                "After Tumbling Window Suppressed Movie Rating Id "
            )
            assert message.endswith(f", Average Rating:{line['line_value']:.0f}")
    assert_same_rows(log_rows, expected)


def test_latest_ratings_per_title_match_reference(spark, data_dir, tiny_pieces):
    ratings_by_title, expected = defaultdict(list), []
    for row in _read_well_formed_records(data_dir):
        if row["movie"] and row["rating"] is not None and math.isfinite(row["rating"]):
            rated_at = row["time"]
            appended_at = row["appended_at"]
            is_plausible = (
                rated_at and appended_at - timedelta(hours=6) <= rated_at <= appended_at
            )
            ratings_by_title[row["movie"]].append(
                (row["rating"], rated_at if is_plausible else appended_at)
            )
    for title, values in ratings_by_title.items():
        ratings, times = zip(*values)
        out_of_order_count = sum(
            time < max_time
            for time, max_time in zip(times, itertools.accumulate(times, max))
        )
        latest = dict(recent_ratings=list(ratings[-5:]), update_time=max(times))
        counts = dict(rating_count=len(times), behind_count=out_of_order_count)
        expected.append(dict(sent_title=title) | latest | counts)
    assert_same_rows(collect_rows(streams.custom_topic_job(spark, data_dir)), expected)
