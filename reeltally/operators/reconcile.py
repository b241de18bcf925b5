"""Reconciliation of stored totals against the source topic at their saved offsets."""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.operators.joins import with_partition_metadata
from reeltally.operators.topic_audits import classify_decoded_records
from reeltally.sources.folders import Workspace


def compute_totals_at_offsets(
    decoded: DataFrame, offsets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute movie totals up to each partition's ``saved_offset`` and count pending ratings."""
    accepted = classify_decoded_records(decoded, workspace.store).filter(
        "outcome = 'accepted'"
    )
    is_processed = "coalesce(record_offset <= saved_offset, false)"
    return aggregate(
        with_partition_metadata(accepted, offsets),
        ["movie_id"],
        f"count_if({is_processed}) AS true_count",
        f"sum(rating) FILTER (WHERE {is_processed}) AS true_sum",
        f"count_if(NOT {is_processed}) AS pending_count",
    )


def compare_totals(
    stored: DataFrame, expected: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare stored and expected totals, marking each movie as ok, wrong, missing or extra.

    Consumer lag alone is not a mismatch: the movie is ok, with a nonzero ``pending_count``.
    """
    joined = stored.join(expected, "movie_id", "full").selectExpr(
        "movie_id",
        "coalesce(rating_count, 0) AS stored_count",
        "coalesce(rating_sum, 0) AS stored_sum",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("true_count", "true_sum", "pending_count")
        ),
    )
    sums_match = f"stored_sum = true_sum OR abs(stored_sum - true_sum) <= {tolerance}D"
    status = f"""CASE
        WHEN true_count > 0 AND stored_count = 0 THEN 'missing'
        WHEN stored_count > 0 AND true_count = 0 THEN 'extra'
        WHEN stored_count = true_count AND ({sums_match}) THEN 'ok'
        ELSE 'wrong' END AS status"""
    return joined.selectExpr("*", status)
