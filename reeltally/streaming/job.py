"""Base classes for streaming jobs, covering output paths, triggers, checkpoints and restarts."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.session import fallback_settings
from reeltally.sources.folders import Folder, Workspace

_STATE_SETTINGS = {
    # RocksDB keeps state on disk, so it can exceed the executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Also merge sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Local mode uses one partition per core instead of 200."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _STATE_SETTINGS
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
    }


class StreamJob(ABC):
    """A job that writes tables under ``output_dir`` and checkpoints under ``state_dir``.

    When restarted with the same two directories, it resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str, state_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)
        self.state_dir = str(state_dir)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def for_any_offset_order(self, df: DataFrame, workspace: Workspace) -> DataFrame:
        """Add what the job needs to process stored records out of offset order. Default: no-op."""
        return df

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "10 seconds"), or availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        with fallback_settings(self.spark, _get_state_settings(self.spark)):
            return writer.option(
                "checkpointLocation", f"{self.state_dir}/progress"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available input, blocking until done."""
        self.start(stream_df).awaitTermination()

    def follow(self, stream_df: DataFrame, input_steps: Iterable) -> None:
        """Run one query, processing all available data each time ``input_steps`` adds input."""
        query = None
        try:
            for _ in input_steps:
                query = query or self.start(stream_df, every="0 seconds")
                query.processAllAvailable()
        finally:
            if query is not None:
                query.stop()


class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch to output tables under its batch ID.

    After a crash, Spark retries the uncommitted batch with the same rows. Retries are idempotent:
    ``process`` reads state as of the start of that batch, and the tables skip committed batches.
    """

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Write the outputs for one cached micro-batch of the prepared stream."""

    def writer(self, stream_df):
        self._check_locations_match()
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            batch_df = workspace.cache(batch_df)
            if self.output_mode != "append":
                # Spark commits aggregation state only if the output is consumed, even on a retry.
                batch_df.count()
            self.process(batch_df, batch_id, workspace)

    def _check_locations_match(self) -> None:
        """Reject existing output with a new checkpoint, or vice versa, to avoid losing batches."""
        marker = Folder(self.spark, f"{self.output_dir}/_started")
        checkpoint_dir = Folder(self.spark, f"{self.state_dir}/progress")
        if marker.exists() and not checkpoint_dir.exists():
            raise ValueError(
                f"{self.output_dir} belongs to a job with another state location"
            )
        if checkpoint_dir.names() and not marker.exists():
            raise ValueError(
                f"{self.state_dir} belongs to a job with another output location"
            )
        checkpoint_dir.create()
        marker.create()


class FileSinkJob(StreamJob):
    """A fully streaming job that appends each result row exactly once via Spark's file sink."""

    table_name: str
    schema: str

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def writer(self, stream_df):
        return (
            self.prepare(stream_df)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        """Read the rows appended so far."""
        return self.spark.read.schema(self.schema).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/{self.table_name}"
