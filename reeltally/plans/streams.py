"""Plans that run each streaming job over stored tables until all input is processed.

Order-sensitive jobs consume an ordered replay. The others stream the table's files directly.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.numbers import is_finite
from reeltally.functions.sql import aggregate
from reeltally.functions.times import SECONDS_PER_HOUR
from reeltally.jobs.maintain import open_totals_view
from reeltally.models.scores import latest_ratings_fold, ema_with_streaks_fold
from reeltally.operators.event_time import plausible_sender_time
from reeltally.operators.records import parse_totals
from reeltally.sources.folders import new_scratch_path
from reeltally.sources.schemas import ARRIVAL_ORDER, TOTALS_COLUMNS
from reeltally.sources.tables import read_table, stream_table
from reeltally.sources.topics import read_topic
from reeltally.streaming import topic_jobs, update_jobs, view_jobs, window_jobs
from reeltally.streaming.backfill import BackfilledTotalsJob
from reeltally.streaming.drill import run_recovery_drill
from reeltally.streaming.lookup_job import LookupJob, replay_lookups
from reeltally.streaming.replay import run_replay


def rating_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the raw topic and return the final count, sum, average and name per movie."""
    job = topic_jobs.TotalsJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.view.read()


def rating_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie's updated totals after each rating on the raw topic."""
    job = topic_jobs.UpdatesJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.updates.read()


def closed_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update counts that the windowed job emits as each 20-second window closes."""
    job = topic_jobs.WindowsJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.closed.read()


def topic_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed job's log, with one human-readable line per update and per closed window."""
    movies = read_table(spark, data_dir, "movies")
    job = topic_jobs.WindowsJob(movies, *_new_job_dirs(spark), logged=True)
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.lines.read()


def custom_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw topic's latest ratings per payload title, using a custom time rule, filter and fold."""
    sender_time = plausible_sender_time(6 * SECONDS_PER_HOUR, "appended_at")
    job = topic_jobs.TopicFoldJob(
        spark,
        *_new_job_dirs(spark),
        latest_ratings_fold(),
        time_rule=f"coalesce({sender_time}, appended_at)",
        where=f"movie != '' AND {is_finite('rating')}",
        key="movie",
        value="struct(rating, event_time)",
        key_column="sent_title STRING",
        view_name="title_ratings",
    )
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.view.read()


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic's history in batch, stream its last day and return the main job's view."""
    records = read_table(spark, data_dir, "rating_records")
    job = BackfilledTotalsJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    job.backfill(records)
    run_replay(job, job.remainder(records), ARRIVAL_ORDER)
    return job.view_with_streamed_counts()


def publish_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish ratings to a topic, consume it with the main job and return the view."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    topic_dir = new_scratch_path(spark)
    return topic_jobs.total_through_topic(
        ratings, movies, topic_dir, *_new_job_dirs(spark), batch_id=0
    )


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals from the raw topic, deduplicating producer retries."""
    job = topic_jobs.DedupTotalsJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    run_replay(job, read_table(spark, data_dir, "rating_records"), ARRIVAL_ORDER)
    return job.view.read()


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (movies with at least 1% of the raw topic's records) with a fixed-size sketch."""
    job = topic_jobs.HotMoviesJob(spark, *_new_job_dirs(spark))
    job.catch_up(stream_table(spark, data_dir, "rating_records"))
    return job.hot_list.read()


def view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the named view from a ratings stream, then scan it with a separate reader."""
    output_dir, state_dir = _new_job_dirs(spark)
    job = view_jobs.ViewJob(
        read_table(spark, data_dir, "movies"), output_dir, state_dir
    )
    job.catch_up(stream_table(spark, data_dir, "ratings"))
    return open_totals_view(spark, output_dir).read()


def restore_and_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a lost store from its snapshot and changelog topic, then process new ratings."""
    job = view_jobs.ViewJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    snapshot = read_table(spark, data_dir, "saved_totals")
    job.restore(snapshot, read_table(spark, data_dir, "store_records"))
    job.catch_up(stream_table(spark, data_dir, "ratings"))
    return job.view.read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final leaderboard of the top 20 movies by rating count."""
    job = view_jobs.LeaderboardJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    job.catch_up(stream_table(spark, data_dir, "ratings"))
    return job.board.read()


def stream_fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each movie's exponential moving average and high-rating streaks as streaming state."""
    job = view_jobs.FoldJob(spark, *_new_job_dirs(spark), ema_with_streaks_fold())
    run_replay(job, _ratings(spark, data_dir), ["seq"])
    return job.states.read()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after a crash and restart, with each movie's changelog row count."""
    movies = read_table(spark, data_dir, "movies")
    job = run_recovery_drill(_ratings(spark, data_dir), movies, *_new_job_dirs(spark))
    update_counts = aggregate(
        job.updates.read(), ["movie_id"], "count(*) AS logged_updates"
    )
    return job.view.read().join(update_counts, "movie_id", "left")


def tap_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log, with one human-readable line per update to the totals."""
    job = update_jobs.AuditedChangelogJob(
        read_table(spark, data_dir, "movies"), *_new_job_dirs(spark)
    )
    run_replay(job, _ratings(spark, data_dir), ["seq"])
    return job.audit_log.read()


def stream_publish_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of the totals and return each key's record count and latest record."""
    topic_dir = new_scratch_path(spark)
    movies = read_table(spark, data_dir, "movies")
    job = update_jobs.PublishedChangelogJob(movies, *_new_job_dirs(spark), topic_dir)
    run_replay(job, _ratings(spark, data_dir), ["seq"])
    published = read_topic(spark, topic_dir)
    key_stats = aggregate(
        published,
        ["record_key"],
        "count(*) AS record_count",
        "max(record_offset) AS record_offset",
    )
    latest_totals = parse_totals(
        published.join(key_stats, ["record_key", "record_offset"])
    )
    return latest_totals.selectExpr(
        *TOTALS_COLUMNS, "hex(record_key) AS key_hex", "record_count"
    )


def stream_average_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a movie's running average crosses 7 in either direction."""
    job = update_jobs.AlertsJob(spark, *_new_job_dirs(spark))
    run_replay(job, _ratings(spark, data_dir), ["seq"])
    return job.alerts.read()


def stream_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of lookup requests from totals that update as ratings arrive."""
    ratings = _ratings(spark, data_dir, "received_at")
    job = LookupJob(read_table(spark, data_dir, "movies"), *_new_job_dirs(spark))
    replay_lookups(job, ratings, read_table(spark, data_dir, "lookup_requests"))
    return job.answers.read()


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's average per 20-second event-time window, updated for late ratings."""
    job = window_jobs.WindowAveragesJob(spark, *_new_job_dirs(spark))
    run_replay(job, _ratings(spark, data_dir, "rated_at"), ["seq"])
    return job.averages.read()


def stream_hopping_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's average over one-hour hopping windows that advance every 15 minutes."""
    job = window_jobs.HoppingAveragesJob(spark, *_new_job_dirs(spark))
    run_replay(job, _ratings(spark, data_dir, "received_at"), ["received_at", "seq"])
    return job.read()


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's closed session windows, split by inactivity gaps of over ten minutes."""
    job = window_jobs.SessionsJob(spark, *_new_job_dirs(spark))
    run_replay(job, _ratings(spark, data_dir, "received_at"), ["received_at", "seq"])
    return job.read()


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its processing-time (wall-clock) timestamp."""
    job = window_jobs.StampJob(spark, *_new_job_dirs(spark))
    job.catch_up(stream_table(spark, data_dir, "ratings"))
    return job.read()


def _new_job_dirs(spark: SparkSession) -> tuple[str, str]:
    """Return new output and state directory paths for a job."""
    root = new_scratch_path(spark)
    return f"{root}/output", f"{root}/state"


def _ratings(spark: SparkSession, data_dir: str, *time_columns: str) -> DataFrame:
    """Read only the rating columns a job needs, so the replay doesn't copy unused ones."""
    return read_table(spark, data_dir, "ratings").select(
        "seq", "movie_id", "rating", *time_columns
    )
