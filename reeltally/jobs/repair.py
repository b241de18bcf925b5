"""Correct stored totals by retracting bad ratings or reconciling a view with its source topic.

Each correction is a single revision of the view containing only the affected movies, so readers see
either the old totals or the new ones. A job consuming the raw topic must be stopped during the
correction, and resumes from the corrected view.
"""

from pyspark.sql import DataFrame

from reeltally.jobs.maintain import save_report
from reeltally.operators.joins import BatchKeyFilter, size_aware_join
from reeltally.operators.reconcile import compare_totals, compute_totals_at_offsets
from reeltally.operators.selection import counted
from reeltally.operators.totals import attach_names, aggregate_totals_by_key
from reeltally.sources.folders import Workspace
from reeltally.sources.outputs import AppendTable, KeyedTable

_MEASURES = ("rating_count", "rating_sum", "rating_average")


def open_retractions_table(view: KeyedTable) -> AppendTable:
    """Open the table of a view's retracted ratings, which is stored alongside the view."""
    return AppendTable(
        view.spark, f"{view.folder.path}_withdrawn", "seq BIGINT, movie_id BIGINT"
    )


def withdraw_ratings(
    view: KeyedTable, ratings: DataFrame, to_retract: DataFrame
) -> None:
    """Update a view of ``ratings`` to exclude the ratings whose ``seq`` is in ``to_retract``.

    Subtraction can't undo a NaN or a huge value, so totals for the affected movies are recomputed,
    excluding every rating retracted so far. Movies with no remaining ratings are deleted. The
    operation is idempotent, so an interrupted run is safe to retry.
    """
    retractions = open_retractions_table(view)
    ratings = counted(ratings).select("seq", "movie_id", "rating")
    with Workspace(view.spark) as workspace:
        matched = workspace.store(
            ratings.join(to_retract.select("seq"), "seq", "left_semi")
        )
        retractions.append(
            retractions.next_batch(),
            matched.join(retractions.read(), "seq", "left_anti"),
        )
        movie_ids = workspace.store(matched.select("movie_id").distinct())
        movie_ratings = size_aware_join(
            ratings, movie_ids, ["movie_id"], ["seq"], "left_semi"
        )
        new_totals = aggregate_totals_by_key(
            movie_ratings.join(retractions.read(), "seq", "left_anti")
        )
        affected = _with_stored_columns(movie_ids, view, workspace)
        view.revise(
            affected.join(new_totals, "movie_id", "left"),
            deleted="rating_count IS NULL",
        )


def reconcile_view(
    view: KeyedTable,
    offsets: DataFrame,
    decoded: DataFrame,
    report_path: str,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Compare a view with its decoded topic, repair it, and return the pre-repair report.

    The view must have been maintained with the default time rule. ``offsets`` holds the
    ``saved_offset`` up to which the view covers each ``partition_id``. If ``catalogue`` is given,
    the names of repaired movies are looked up in it. Other columns of the view are preserved.
    """
    with Workspace(view.spark) as workspace:
        expected = workspace.store(
            compute_totals_at_offsets(decoded, workspace.store(offsets), workspace)
        )
        report = save_report(compare_totals(view.read(), expected), report_path)
        corrections = report.filter("status != 'ok'").selectExpr(
            "movie_id",
            "true_count AS rating_count",
            "true_sum AS rating_sum",
            "try_divide(true_sum, true_count) AS rating_average",
        )
        repaired = _with_stored_columns(corrections, view, workspace)
        if catalogue is not None:
            repaired = attach_names(repaired.drop("movie_name"), catalogue)
        view.revise(repaired, deleted="rating_count = 0")
        if not compare_totals(view.read(), expected).filter("status != 'ok'").isEmpty():
            raise RuntimeError(f"{view.folder.path} still differs; is its job running?")
    return report


def _with_stored_columns(
    movies: DataFrame, view: KeyedTable, workspace: Workspace
) -> DataFrame:
    stored = view.read(narrow=BatchKeyFilter(movies, workspace)).drop(*_MEASURES)
    return movies.join(stored, "movie_id", "left")
