"""Jobs that process every update to the totals, from typed ratings in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.text import update_message
from reeltally.jobs.publish import send_updates
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.pieces import Sum
from reeltally.operators.selection import counted, filter_finite_ratings
from reeltally.operators.totals import add_ratings, compute_running_totals
from reeltally.sources.outputs import AppendTable, KeyedTable
from reeltally.sources.schemas import TOTALS
from reeltally.sources.topics import ensure_topic
from reeltally.streaming.job import ForeachBatchJob
from reeltally.streaming.state import TotalsView


class ChangelogJob(ForeachBatchJob):
    """Maintain a ``view`` of totals and append every change to ``updates``."""

    def __init__(
        self,
        catalogue: DataFrame,
        output_dir: str,
        state_dir: str,
        strict: bool = False,
    ):
        super().__init__(catalogue.sparkSession, output_dir, state_dir)
        self.totals = TotalsView(catalogue, output_dir, strict=strict)
        self.view = self.totals.view
        self.updates = AppendTable(
            self.spark, f"{output_dir}/updates", f"seq BIGINT, {TOTALS}"
        )

    def prepare(self, stream):
        return counted(stream).select("seq", "movie_id", "rating")

    def process(self, batch, batch_id, workspace):
        self.deliver(
            self.totals.add_one_by_one(batch, ["seq"], batch_id, workspace), batch_id
        )

    def deliver(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch of updates."""
        self.updates.append(batch_id, updates)


class AuditedChangelogJob(ChangelogJob):
    """A changelog job that also writes a readable message to ``audit_log`` per delivered update."""

    def __init__(
        self,
        catalogue: DataFrame,
        output_dir: str,
        state_dir: str,
        strict: bool = False,
    ):
        super().__init__(catalogue, output_dir, state_dir, strict)
        schema = "seq BIGINT, movie_id BIGINT, rating_average DOUBLE, movie_name STRING"
        self.audit_log = AppendTable(
            self.spark, f"{output_dir}/audit", f"{schema}, message STRING"
        )

    def deliver(self, updates, batch_id):
        super().deliver(updates, batch_id)
        message = update_message("movie_id", "rating_average", "movie_name")
        delivered = self.updates.read_batch(batch_id)
        self.audit_log.append(
            batch_id, delivered.selectExpr("*", f"{message} AS message")
        )


class PublishedChangelogJob(ChangelogJob):
    """Publish updates to a ``topic`` as keyed JSON records instead of writing them to the table."""

    def __init__(
        self, catalogue: DataFrame, output_dir: str, state_dir: str, topic: str
    ):
        super().__init__(catalogue, output_dir, state_dir)
        self.topic = topic
        ensure_topic(self.spark, topic)

    def deliver(self, updates, batch_id):
        send_updates(updates, self.topic, batch_id)


class AlertsJob(ForeachBatchJob):
    """Append to ``alerts`` whenever a movie's running average crosses ``threshold``.

    Alerts are suppressed for a movie's first ``warm_up`` ratings, since an average over so few
    values is volatile.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str,
        threshold: float = 7.0,
        warm_up: int = 10,
    ):
        super().__init__(spark, output_dir, state_dir)
        self.threshold = threshold
        self.warm_up = warm_up
        state_schema = "movie_id BIGINT, rating_count BIGINT, rating_sum DOUBLE"
        self.sums = KeyedTable(spark, f"{state_dir}/sums", state_schema, ["movie_id"])
        schema = "seq BIGINT, movie_id BIGINT, direction STRING"
        self.alerts = AppendTable(
            spark,
            f"{output_dir}/alerts",
            f"{schema}, rating_count BIGINT, rating_average DOUBLE",
        )

    def prepare(self, stream):
        return filter_finite_ratings(stream).select("seq", "movie_id", "rating")

    def process(self, batch, batch_id, workspace):
        previous = self.sums.read(
            before=batch_id, narrow=BatchKeyFilter(batch, workspace)
        )
        self.sums.upsert(batch_id, add_ratings(previous, batch, ["movie_id"]))
        initial_totals = previous.selectExpr("*", "rating_sum AS sum_before")
        updates = compute_running_totals(
            batch, ["seq"], initial_totals, sum_before=Sum("rating", exclusive=True)
        )
        is_high = self._is_high("rating_average")
        was_high = self._is_high("try_divide(sum_before, rating_count - 1)")
        crossings = updates.filter(
            f"rating_count > {self.warm_up} AND {is_high} != {was_high}"
        )
        direction = f"IF({is_high}, 'up', 'down') AS direction"
        self.alerts.append(batch_id, crossings.selectExpr("*", direction))

    def _is_high(self, average_expr: str) -> str:
        """Return a SQL predicate for an average at or above the threshold.

        Rounding to nine decimals keeps summation order from affecting the result at the boundary.
        """
        return f"(round({average_expr}, 9) >= {self.threshold}D)"
