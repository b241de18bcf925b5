"""Jobs that assign typed ratings to tumbling, hopping or session windows, or add processing time."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.sql import aggregate
from reeltally.functions.times import SECONDS_PER_DAY, add_seconds, window_index
from reeltally.operators.event_time import with_processing_time
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.selection import counted, filter_finite_ratings
from reeltally.operators.totals import add_ratings
from reeltally.operators.windows import Tumbling, get_max_time_literal
from reeltally.sources.outputs import AppendTable, KeyedTable
from reeltally.streaming.job import ForeachBatchJob, FileSinkJob
from reeltally.streaming.state import PartitionProgress

_WINDOW = (
    "movie_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, rating_count BIGINT"
)
# About 30,000 years.
_SHIFT_SECONDS = 10**12


class WindowAveragesJob(ForeachBatchJob):
    """Maintain each movie's ``averages`` per event-time window, from ratings in ``seq`` order.

    Allowed lateness is unbounded, so windows are never evicted. The output table serves as the
    state and is partitioned by day, so a batch's cost depends on the data in the days it touches
    rather than on the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str,
        size_seconds: int = 20,
    ):
        super().__init__(spark, output_dir, state_dir)
        self.windows = Tumbling(size_seconds)
        self.clocks = PartitionProgress(spark, state_dir)
        self.averages = KeyedTable(
            spark,
            f"{output_dir}/window_averages",
            f"{_WINDOW}, rating_sum DOUBLE, rating_average DOUBLE",
            ["window_start", "movie_id"],
            section=window_index("window_start", SECONDS_PER_DAY),
        )

    def prepare(self, stream):
        metadata_columns = (
            "0L AS partition_id",
            "seq AS record_offset",
            "true AS well_formed",
        )
        return stream.selectExpr(*metadata_columns, "movie_id", "rating", "rated_at")

    def process(self, batch, batch_id, workspace):
        timestamped, _ = self.clocks.advance(batch, batch_id, workspace)
        window_start = f"{self.windows.start('event_time')} AS window_start"
        windowed = counted(timestamped).selectExpr("*", window_start)
        keys = self.averages.keys
        days = self.averages.sections_of(windowed)
        previous = self.averages.read(
            batch_id, BatchKeyFilter(windowed, workspace, keys), days
        )
        updated = add_ratings(previous, windowed, keys)
        updated = updated.selectExpr("*", f"{self.windows.end} AS window_end")
        self.averages.upsert(batch_id, updated, sections=days)


class HoppingAveragesJob(FileSinkJob):
    """Append each movie's average per hopping window once ``received_at`` reaches the window end."""

    table_name = "hopping_averages"
    schema = f"{_WINDOW}, rating_average DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str,
        size_seconds: int = 3600,
        hop_seconds: int = 900,
    ):
        super().__init__(spark, output_dir, state_dir)
        self.window = (
            f"window(shifted, '{size_seconds} seconds', '{hop_seconds} seconds')"
        )
        # The watermark starts at the Unix epoch, so shift timestamps forward to keep pre-1970 events.
        self.shift_seconds = _SHIFT_SECONDS // hop_seconds * hop_seconds

    def prepare(self, stream):
        shifted_time = f"{add_seconds('received_at', self.shift_seconds)} AS shifted"
        ratings = filter_finite_ratings(stream).selectExpr(
            "movie_id", "rating", shifted_time
        )
        return aggregate(
            ratings.withWatermark("shifted", "0 seconds"),
            ["movie_id", self.window],
            "count(*) AS rating_count",
            "avg(rating) AS rating_average",
        ).selectExpr(
            "movie_id",
            f"{add_seconds('window.start', -self.shift_seconds)} AS window_start",
            f"{add_seconds('window.end', -self.shift_seconds)} AS window_end",
            "rating_count",
            "rating_average",
        )


class SessionsJob(ForeachBatchJob):
    """Append each session of a movie's ratings after more than ``gap_seconds`` of inactivity.

    A rating exactly one gap later still extends the session. Watermarks have only millisecond
    precision and cannot enforce that boundary, so the job tracks open sessions itself, one per
    recently rated movie.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str,
        gap_seconds: int = 600,
    ):
        super().__init__(spark, output_dir, state_dir)
        self.gap_seconds = gap_seconds
        base_schema = "movie_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, rating_count BIGINT"
        self.open = KeyedTable(
            spark, f"{state_dir}/open", f"{base_schema}, rating_sum DOUBLE"
        )
        output_schema = f"{base_schema}, rating_average DOUBLE"
        self.sessions = AppendTable(spark, f"{output_dir}/sessions", output_schema)

    def prepare(self, stream):
        bounds = ("received_at AS first_at", "received_at AS last_at")
        measures = ("1L AS rating_count", "rating AS rating_sum")
        return filter_finite_ratings(stream).selectExpr("movie_id", *bounds, *measures)

    def process(self, batch, batch_id, workspace):
        intervals = batch.unionByName(self.open.read(before=batch_id))
        sessions = workspace.store(self._join_up(intervals))
        is_closed = f"last_at < {add_seconds(get_max_time_literal(sessions, 'last_at'), -self.gap_seconds)}"
        average = "rating_sum / rating_count AS rating_average"
        self.sessions.append(
            batch_id, sessions.filter(is_closed).selectExpr("*", average)
        )
        self.open.replace(batch_id, sessions.filter(f"NOT {is_closed}"))

    def read(self) -> DataFrame:
        """Return the closed sessions written so far."""
        return self.sessions.read()

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge each movie's time intervals that are at most ``gap_seconds`` apart.

        Intervals that start in the same gap-sized bucket belong to one session. They are
        pre-aggregated before the shuffle, which reduces even a hot key to one row per bucket.
        """
        aggregates = (
            "min(first_at) AS first_at",
            "max(last_at) AS last_at",
            "sum(rating_count) AS rating_count",
            "sum(rating_sum) AS rating_sum",
        )
        bucket = f"{window_index('first_at', self.gap_seconds)} AS stretch"
        window_spec = "OVER (PARTITION BY movie_id ORDER BY stretch)"
        deadline = add_seconds(f"lag(last_at) {window_spec}", self.gap_seconds)
        sessionized = (
            aggregate(intervals, ["movie_id", bucket], *aggregates)
            .selectExpr("*", f"first_at > {deadline} AS follows_pause")
            .selectExpr("*", f"count_if(follows_pause) {window_spec} AS session")
        )
        return aggregate(sessionized, ["movie_id", "session"], *aggregates)


class StampJob(FileSinkJob):
    """Append every rating with its processing time."""

    table_name = "stamped_ratings"
    schema = "seq BIGINT, movie_id BIGINT, rating DOUBLE, processed_at TIMESTAMP"

    def prepare(self, stream):
        return with_processing_time(stream.select("seq", "movie_id", "rating"))
