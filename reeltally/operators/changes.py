"""Compaction, upserts and consistency checks for stored totals and their change records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import average, is_finite
from reeltally.functions.sql import aggregate
from reeltally.operators.pieces import Last, Pieces
from reeltally.sources.schemas import ARRIVAL_ORDER, TOTALS_COLUMNS

_VALUE_COLUMNS = TOTALS_COLUMNS[1:]
_AVERAGE_TOLERANCE = 1e-9


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return each movie's latest valid change by arrival order, including ``deleted`` records."""
    version_expr = (
        f"struct({', '.join(_VALUE_COLUMNS)}, appended_at AS updated_at, deleted)"
    )
    latest_df = aggregate(
        changes.filter("problem IS NULL"),
        ["movie_id"],
        f"max_by({version_expr}, struct({', '.join(ARRIVAL_ORDER)})) AS latest",
    )
    return latest_df.select("movie_id", "latest.*")


def apply_changes(totals: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the totals and add an ``outcome`` to each remaining row."""
    existing_df = totals.selectExpr(*TOTALS_COLUMNS, "true AS was_stored")
    merged_df = existing_df.alias("old").join(
        latest_changes.alias("new"), "movie_id", "full"
    )
    return merged_df.filter("deleted IS NOT TRUE").selectExpr(
        "movie_id",
        *(
            f"IF(deleted IS NULL, old.{column}, new.{column}) AS {column}"
            for column in _VALUE_COLUMNS
        ),
        """CASE WHEN deleted IS NULL THEN 'kept' WHEN was_stored THEN 'updated'
            ELSE 'inserted' END AS outcome""",
    )


def with_exact_average(totals: DataFrame) -> DataFrame:
    """Recompute each average from its sum and count, since a stored one may have been rounded."""
    return totals.withColumn(
        "rating_average", F.expr(average("rating_sum", "rating_count"))
    )


def with_current_names(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Update movie names from the catalogue and record the result in ``name_status``."""
    return _join_catalogue(totals, catalogue).selectExpr(
        *TOTALS_COLUMNS[:-1],
        "IF(listed, listed_name, movie_name) AS movie_name",
        """CASE WHEN listed IS NULL THEN 'unlisted' WHEN listed_name <=> movie_name THEN 'same'
            ELSE 'renamed' END AS name_status""",
    )


def find_snapshot_inconsistencies(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Validate the totals internally and against the catalogue, returning one row per violation."""
    sum_is_finite = is_finite("rating_sum")
    abs_error = "abs(rating_average - try_divide(rating_sum, rating_count))"
    checks = {
        "count_not_positive": "rating_count <= 0",
        "sum_not_finite": f"NOT {sum_is_finite}",
        "average_mismatch": f"""rating_count > 0 AND {sum_is_finite}
            AND (NOT {is_finite("rating_average")} OR {abs_error} > {_AVERAGE_TOLERANCE})""",
        "unlisted_movie": "listed IS NULL",
        "stale_name": "listed AND NOT listed_name <=> movie_name",
    }
    check_exprs = ", ".join(
        f"IF({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    joined_df = _join_catalogue(totals, catalogue)
    problems = joined_df.selectExpr(
        "movie_id", f"explode(array({check_exprs})) AS problem"
    )
    return problems.filter("problem IS NOT NULL")


def extract_version_counts(changes: DataFrame) -> DataFrame:
    """Return the rating count of each valid change record, with duplicate rows removed."""
    valid_df = changes.filter("problem IS NULL")
    return valid_df.select(
        *ARRIVAL_ORDER, "movie_id", "deleted", "rating_count"
    ).distinct()


def check_count_continuity(versions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count how often each movie's rating count rose by one, skipped ahead or did not increase.

    A movie's first change is compared with the ``snapshot``, and a delete resets its count to 0.
    """
    snapshot_counts = snapshot.selectExpr("movie_id", "rating_count AS saved_count")
    chunk_plan = Pieces.plan(versions, ["movie_id"], ARRIVAL_ORDER)
    lagged_df = chunk_plan.running(
        chunk_plan.label(versions), previous=Last("rating_count", exclusive=True)
    )
    deltas = chunk_plan.join(
        lagged_df.filter("NOT deleted"), snapshot_counts
    ).selectExpr(
        "movie_id", "rating_count - coalesce(previous, saved_count, 0) AS rise"
    )
    return aggregate(
        deltas,
        ["movie_id"],
        "count(*) AS version_count",
        "count_if(rise = 1) AS steady_count",
        "count_if(rise > 1) AS jump_count",
        "count_if(rise < 1) AS replay_count",
        "sum(greatest(rise - 1, 0)) AS missing_updates",
    )


def _join_catalogue(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    names = catalogue.selectExpr(
        "movie_id", "movie_name AS listed_name", "true AS listed"
    )
    return totals.join(names, "movie_id", "left")
