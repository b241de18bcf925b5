"""Jobs that maintain a materialized view from a stream of typed ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.maintain import DEFAULT_VIEW, restore_view, open_totals_view
from reeltally.operators.fold import Fold
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.rankings import get_most_rated_movies
from reeltally.operators.selection import filter_finite_ratings
from reeltally.operators.totals import (
    attach_names,
    merge_totals,
    aggregate_totals_by_key,
)
from reeltally.sources.outputs import SEED_BATCH, KeyedTable
from reeltally.sources.schemas import TOTALS
from reeltally.streaming.job import ForeachBatchJob
from reeltally.streaming.state import FoldedView


class ViewJob(ForeachBatchJob):
    """Maintain a named ``view`` of totals from ratings that arrive in any order.

    Spark's state store holds the stream's totals. Totals loaded by ``restore`` are added at write
    time, so a restart cannot double-count them.
    """

    output_mode = "update"

    def __init__(
        self,
        catalogue: DataFrame,
        output_dir: str,
        state_dir: str,
        strict: bool = False,
        view_name: str = DEFAULT_VIEW,
    ):
        super().__init__(catalogue.sparkSession, output_dir, state_dir)
        self.catalogue = catalogue
        self.strict = strict
        self.view = open_totals_view(self.spark, output_dir, view_name)

    def restore(self, snapshot: DataFrame, change_records: DataFrame) -> None:
        """Recover a lost view before the first run. This is a no-op on later runs."""
        restore_view(self.view, snapshot, change_records, f"{self.output_dir}/rejects")

    def prepare(self, stream):
        return aggregate_totals_by_key(stream)

    def process(self, batch, batch_id, workspace):
        key_filter = BatchKeyFilter(batch, workspace)
        enriched = attach_names(batch, key_filter(self.catalogue), strict=self.strict)
        restored = key_filter(self.view.read_batch(SEED_BATCH))
        self.view.upsert(batch_id, merge_totals(restored, enriched, changed_only=True))


class LeaderboardJob(ForeachBatchJob):
    """Maintain a leaderboard of the most rated movies of all time in ``board``.

    Counts never decrease, so only the previous leaderboard and the batch's movies need ranking.
    """

    output_mode = "update"

    def __init__(
        self, catalogue: DataFrame, output_dir: str, state_dir: str, size: int = 20
    ):
        super().__init__(catalogue.sparkSession, output_dir, state_dir)
        self.catalogue = catalogue
        self.size = size
        self.board = KeyedTable(
            self.spark, f"{output_dir}/leaderboard", f"{TOTALS}, place BIGINT"
        )

    def prepare(self, stream):
        return aggregate_totals_by_key(stream)

    def process(self, batch, batch_id, workspace):
        unchanged = self.board.read(before=batch_id).join(
            batch, "movie_id", "left_anti"
        )
        top_movies = get_most_rated_movies(
            batch.unionByName(unchanged.select(batch.columns)), self.size
        )
        key_filter = BatchKeyFilter(top_movies, workspace)
        self.board.replace(
            batch_id, attach_names(top_movies, key_filter(self.catalogue))
        )


class FoldJob(ForeachBatchJob):
    """Maintain the ``states`` of a custom fold over each movie's finite ratings in ``seq`` order."""

    def __init__(
        self, spark: SparkSession, output_dir: str, state_dir: str, fold: Fold
    ):
        super().__init__(spark, output_dir, state_dir)
        self.folded = FoldedView(
            spark, f"{output_dir}/fold_states", "movie_id BIGINT", fold
        )
        self.states = self.folded.view

    def prepare(self, stream):
        return filter_finite_ratings(stream).select("seq", "movie_id", "rating")

    def process(self, batch, batch_id, workspace):
        self.folded.add(batch, ["seq"], "rating", batch_id, workspace)
