"""Plans for event-time extraction and windowing over stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import event_time as timing
from reeltally.operators import windows
from reeltally.operators.records import decode_ratings
from reeltally.operators.windows import Tumbling
from reeltally.sources.folders import store
from reeltally.sources.schemas import POSITION
from reeltally.sources.tables import read_table

CANDIDATE_GRACE_SECONDS = (0, 60, 3_600, 43_200, 86_380)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's valid event time and its source (payload or partition time)."""
    decoded = decode_ratings(read_table(spark, data_dir, "rating_records"))
    payload_times = store(decoded.filter("well_formed").select(*POSITION, "rated_at"))
    event_times = timing.with_event_time(
        payload_times, ["partition_id"], ["record_offset"], dense=True
    )
    return event_times.selectExpr(
        *POSITION,
        "unix_millis(event_time) AS event_millis",
        "IF(rated_at IS NULL, 'partition', 'payload') AS time_source",
    )


def custom_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per 20-second window, using arrival time if the producer timestamp is implausible."""
    ratings = read_table(spark, data_dir, "ratings")
    return windows.count_by_time_rule(ratings, timing.plausible_sender_time())


def repair_wire_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's timestamp, restoring PM times lost by the 12-hour wire format."""
    return timing.repair_12_hour_times(
        decode_ratings(read_table(spark, data_dir, "rating_records"))
    )


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how far out of order ratings arrive, per arrival day."""
    return timing.profile_event_lateness(read_table(spark, data_dir, "ratings"))


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late updates per movie and 20-second window, and flag closed windows."""
    return windows.count_updates(_load_update_history(spark, data_dir), Tumbling())


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late ratings, which count towards the totals but arrive after their window has closed."""
    updates = _load_update_history(spark, data_dir).updates
    late_rows = windows.with_windows(updates, Tumbling()).filter("late")
    time_columns = ("event_time", "update_time", "window_start", "stream_time")
    return late_rows.select("seq", "movie_id", *time_columns)


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates each candidate grace period would drop, to pick one shorter than the default."""
    updates = _load_update_history(spark, data_dir).updates
    return windows.sweep_grace_periods(updates, CANDIDATE_GRACE_SECONDS)


def open_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windowed job's open windows per hour, to estimate its state size."""
    return windows.compute_window_load(
        _load_update_history(spark, data_dir), Tumbling()
    )


def window_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose count by update time differs from their count by event time."""
    updates = _load_update_history(spark, data_dir).updates
    return windows.find_shifted_windows(updates, Tumbling())


def _load_update_history(spark: SparkSession, data_dir: str) -> windows.UpdateHistory:
    return windows.build_update_history(read_table(spark, data_dir, "ratings"))
