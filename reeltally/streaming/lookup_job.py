"""Point-in-time lookups for a request stream against totals updated by a ratings stream."""

import bisect
import itertools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import timestamp_literal
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.lookups import totals_as_of
from reeltally.operators.pieces import Pieces
from reeltally.operators.selection import counted
from reeltally.operators.totals import add_ratings
from reeltally.sources.folders import Folder, Workspace
from reeltally.sources.outputs import AppendTable, KeyedTable
from reeltally.sources.schemas import TOTALS
from reeltally.streaming.job import ForeachBatchJob
from reeltally.streaming.replay import Replay
from reeltally.streaming.state import TotalsView

# Sentinel timestamps, in epoch microseconds, that sort before and after every event.
_NOT_STARTED, _ENDED = -(2**62), 2**62


def union_ratings_and_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the rating and request streams into the input schema of ``LookupJob``."""
    rating_events = ratings.selectExpr("received_at AS at", "movie_id", "seq", "rating")
    request_events = requests.selectExpr("requested_at AS at", "movie_id", "request_id")
    return rating_events.unionByName(request_events, allowMissingColumns=True)


class _EventBuffer:
    """A time-ordered buffer of a stream's recent events, written once and read by time range."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.table = AppendTable(
            spark, path, f"at TIMESTAMP, movie_id BIGINT, {columns}"
        )

    def add(self, batch_id: int, events: DataFrame, max_time: int | None) -> None:
        """Append a batch, clamping late events' timestamps to the stream's high watermark."""
        if max_time is not None and not self.table.has(batch_id):
            watermark = self.reached(before=batch_id)
            clamped = events.withColumn(
                "at", F.expr(f"greatest(at, {timestamp_literal(watermark)})")
            )
            self.table.append(batch_id, clamped, {"until": max(watermark, max_time)})
            self._ends[batch_id] = max(watermark, max_time)

    def reached(self, before: int) -> int:
        """Return the high watermark: the latest event time in batches with IDs below ``before``."""
        return max(
            (end for n, end in self._ends.items() if n < before), default=_NOT_STARTED
        )

    def between(self, start: int, end: int, before: int) -> DataFrame:
        """Return events from ``start`` to ``end`` inclusive, pruning batches that cannot match."""
        batch_ids = [
            n
            for n, batch_end in self._ends.items()
            if n < before and batch_end >= start
        ]
        last_index = bisect.bisect_right(batch_ids, end, key=self._ends.get)
        events = self.table.read_batch(*batch_ids[: last_index + 1])
        return events.filter(
            f"at BETWEEN {timestamp_literal(start)} AND {timestamp_literal(end)}"
        )

    def discard(self, until: int) -> None:
        """Evict the batches that end before the time ``until``."""
        self.table.discard(n for n, end in self._ends.items() if end < until)
        self._ends = {n: end for n, end in self._ends.items() if end >= until}

    @cached_property
    def _ends(self) -> dict[int, int]:
        return {
            batch_id: self.table.note(batch_id)["until"]
            for batch_id in self.table.batch_ids()
        }


class LookupJob(ForeachBatchJob):
    """Append the totals as of each request's timestamp to ``answers``.

    Each stream must be in time order, but either may run ahead of the other. Ratings update the
    ``view`` immediately, and a request is answered once the ratings watermark passes its timestamp.
    The answer covers exactly the ratings at or before that timestamp. To support this, the job also
    keeps a snapshot of the totals at the slower stream's watermark and buffers the events since.
    """

    def __init__(self, catalogue: DataFrame, output_dir: str, state_dir: str):
        super().__init__(catalogue.sparkSession, output_dir, state_dir)
        self.totals = TotalsView(catalogue, output_dir)
        self.view = self.totals.view
        answer_schema = f"request_id BIGINT, {TOTALS}"
        self.answers = AppendTable(self.spark, f"{output_dir}/answers", answer_schema)
        state_schema = "movie_id BIGINT, rating_count BIGINT, rating_sum DOUBLE"
        self._settled = KeyedTable(
            self.spark, f"{state_dir}/settled", state_schema, ["movie_id"]
        )
        self._ratings = _EventBuffer(
            self.spark, f"{state_dir}/ratings", "seq BIGINT, rating DOUBLE"
        )
        self._requests = _EventBuffer(
            self.spark, f"{state_dir}/requests", "request_id BIGINT"
        )
        self._finished = Folder(self.spark, f"{state_dir}/finished")

    def prepare(self, stream):
        if self._finished.exists():
            raise ValueError("this job has been finished, so it takes no more input")
        return stream

    def process(self, batch, batch_id, workspace):
        is_rating = "request_id IS NULL"
        max_rating_time, max_request_time = batch.selectExpr(
            f"unix_micros(max(at) FILTER (WHERE {is_rating}))",
            f"unix_micros(max(at) FILTER (WHERE NOT {is_rating}))",
        ).first()
        self.totals.add(batch.filter(is_rating), batch_id, workspace)
        self._ratings.add(batch_id, batch.filter(is_rating), max_rating_time)
        self._requests.add(batch_id, batch.filter(f"NOT {is_rating}"), max_request_time)
        self._answer(self._ratings.reached(before=batch_id + 1), batch_id, workspace)

    def finish(self) -> None:
        """End both streams and answer all pending requests. Call once the job has caught up."""
        self._finished.create()
        with Workspace(self.spark) as workspace:
            self._answer(_ENDED, self.view.next_batch(), workspace)

    def _answer(self, watermark: int, batch_id: int, workspace: Workspace) -> None:
        """Answer pending requests before the ratings ``watermark`` and advance the snapshot."""
        prev_watermark = self._ratings.reached(before=batch_id)
        start = min(prev_watermark, self._requests.reached(before=batch_id))
        end = min(watermark, self._requests.reached(before=batch_id + 1))
        answered = self._requests.between(
            start, min(end, prev_watermark - 1), before=batch_id
        )
        ready = self._requests.between(
            start, min(end, watermark - 1), before=batch_id + 1
        )
        ready = ready.join(answered, "request_id", "left_anti").withColumnRenamed(
            "at", "requested_at"
        )
        ready = workspace.store(ready)
        ratings = counted(self._ratings.between(start, end, before=batch_id + 1))

        key_filter = BatchKeyFilter(ready, workspace)
        snapshot = self._settled.read(before=batch_id, narrow=key_filter)
        totals = totals_as_of(
            ready, ratings.withColumnRenamed("at", "received_at"), start=snapshot
        )
        chunks = Pieces.plan(ready, ["movie_id"], ["request_id"])
        hits = chunks.label(totals.filter("rating_count > 0"))
        self.answers.append(
            batch_id, chunks.join(hits, key_filter(self.totals.catalogue))
        )

        if start < end:
            finalized = ratings.filter(f"at < {timestamp_literal(end)}")
            snapshot = self._settled.read(
                before=batch_id, narrow=BatchKeyFilter(finalized, workspace)
            )
            self._settled.upsert(
                batch_id, add_ratings(snapshot, finalized, ["movie_id"])
            )
        self._ratings.discard(until=start)
        self._requests.discard(until=start)


def replay_lookups(job: LookupJob, ratings: DataFrame, requests: DataFrame) -> None:
    """Run the job to completion over two stored tables, replayed as streams in lockstep."""
    with Workspace(job.spark) as workspace:
        rating_replay = Replay(ratings, ["received_at", "seq"], workspace)
        request_replay = Replay(
            requests, ["requested_at", "request_id"], workspace, rating_replay.count
        )
        # A running query could trigger between the two deliveries, doubling the number of batches.
        for _ in itertools.zip_longest(
            rating_replay.deliveries(), request_replay.deliveries()
        ):
            job.catch_up(
                union_ratings_and_requests(rating_replay.stream, request_replay.stream)
            )
    job.finish()
