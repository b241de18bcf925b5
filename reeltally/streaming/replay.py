"""Replay an unordered stored table as an ordered stream."""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.pieces import CHUNK_COLUMN, Pieces
from reeltally.sources.folders import (
    TEMP_WRITE_OPTIONS,
    Folder,
    Workspace,
    write_parquet,
)
from reeltally.streaming.job import StreamJob

# Spark config key that overrides the number of deliveries derived from the table size.
DELIVERIES_SETTING = "spark.reeltally.replayDeliveries"
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 25_000, 4_000_000


class Replay:
    """A table split into consecutive ranges of ``order_by``, delivered one chunk at a time.

    The table is staged once in the workspace, without a shuffle. Each chunk is sized to form one
    micro-batch spread across all cores.

    If a partition's timestamps go backwards, a record may arrive in an earlier chunk than one with
    a lower offset, which never happens on a live topic. In that case, ``if_overtaken`` is applied
    to the table first.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        workspace: Workspace,
        min_deliveries: int = 2,
        if_overtaken: Callable[[DataFrame, Workspace], DataFrame] | None = None,
    ):
        spark = df.sparkSession
        row_count = df.count()
        rows_per_core = row_count / spark.sparkContext.defaultParallelism
        default_deliveries = max(
            min_deliveries, math.ceil(rows_per_core / _MAX_TASK_ROWS)
        )
        num_chunks = int(spark.conf.get(DELIVERIES_SETTING, str(default_deliveries)))
        chunks = Pieces.plan(df, [], order_by, num_chunks, row_count)
        if (
            if_overtaken
            and "record_offset" in order_by
            and _has_out_of_order_offsets(chunks.label(df))
        ):
            df = if_overtaken(df, workspace)
        chunked = chunks.label(df).withColumnRenamed(CHUNK_COLUMN, "stretch")
        self._waiting = Folder(spark, workspace.new_path("waiting"))
        self._inbox = Folder(spark, workspace.new_path("inbox"))
        self.count = len(chunks.cuts) + 1
        options = {
            "maxRecordsPerFile": max(
                _MIN_TASK_ROWS, math.ceil(rows_per_core / num_chunks)
            )
        }
        write_parquet(
            chunked, self._waiting.path, ["stretch"], **options, **TEMP_WRITE_OPTIONS
        )
        self._inbox.create()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        self.stream = reader.parquet(self._inbox.path)

    def deliveries(self) -> Iterator[int]:
        """Publish one chunk to ``stream`` per iteration. Let the job catch up in between."""
        for chunk_id in range(self.count):
            partition_dir = f"stretch={chunk_id}"
            if self._waiting.has(partition_dir):
                self._inbox.publish(self._waiting.child(partition_dir), partition_dir)
            yield chunk_id


def run_replay(job: StreamJob, df: DataFrame, order_by: Sequence[str]) -> None:
    """Run a streaming job to completion over a stored table, replayed in order."""
    with Workspace(df.sparkSession) as workspace:
        replay = Replay(df, order_by, workspace, if_overtaken=job.for_any_offset_order)
        job.follow(replay.stream, replay.deliveries())


def _has_out_of_order_offsets(records: DataFrame) -> bool:
    """Return whether any partition's offsets are out of order across chunks."""
    bounds = ("min(record_offset) AS lowest", "max(record_offset) AS highest")
    offset_ranges = sorted(
        aggregate(records, ["partition_id", CHUNK_COLUMN], *bounds).collect()
    )
    return any(
        previous.partition_id == current.partition_id
        and previous.highest > current.lowest
        for previous, current in itertools.pairwise(offset_ranges)
    )
