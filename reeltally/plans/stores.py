"""Plans that serve, merge, upsert and validate stored totals."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import maintain, repair
from reeltally.operators import changes
from reeltally.operators.lookups import lookup_requested_totals
from reeltally.operators.records import decode_totals
from reeltally.operators.totals import movie_totals
from reeltally.sources.folders import new_scratch_path, store
from reeltally.sources.outputs import SEED_BATCH
from reeltally.sources.schemas import TOTALS_COLUMNS
from reeltally.sources.tables import read_table


def view_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the totals view and serve every logged lookup request from it."""
    view = maintain.open_totals_view(spark, new_scratch_path(spark))
    ratings = read_table(spark, data_dir, "ratings")
    view.replace(0, movie_totals(ratings, read_table(spark, data_dir, "movies")))
    return lookup_requested_totals(
        read_table(spark, data_dir, "lookup_requests"), view.read()
    )


def merge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all ratings into a view seeded from the saved totals and return the result."""
    view = maintain.open_totals_view(
        spark, new_scratch_path(spark), extra_columns="added_count BIGINT"
    )
    snapshot = changes.with_exact_average(read_table(spark, data_dir, "saved_totals"))
    view.replace(SEED_BATCH, snapshot.selectExpr("*", "0L AS added_count"))
    ratings = read_table(spark, data_dir, "ratings")
    maintain.merge_ratings(view, 0, ratings, read_table(spark, data_dir, "movies"))
    return view.read()


def upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the store's changelog to a view seeded from the saved totals and return the result."""
    output_dir = new_scratch_path(spark)
    view = maintain.open_totals_view(spark, output_dir, extra_columns="outcome STRING")
    snapshot = read_table(spark, data_dir, "saved_totals")
    view.replace(SEED_BATCH, snapshot.selectExpr("*", "'kept' AS outcome"))
    records = read_table(spark, data_dir, "store_records")
    maintain.apply_change_records(view, 0, records, f"{output_dir}/rejects")
    return view.read()


def load_totals_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store's changelog topic to the latest version per movie, excluding deleted movies."""
    output_dir = new_scratch_path(spark)
    view = maintain.open_totals_view(
        spark, output_dir, extra_columns="updated_at TIMESTAMP"
    )
    records = read_table(spark, data_dir, "store_records")
    maintain.compact_change_records(view, records, f"{output_dir}/rejects")
    return view.read()


def retract_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the totals view, retract out-of-range ratings and report the effect per movie."""
    view = maintain.open_totals_view(spark, new_scratch_path(spark))
    ratings = read_table(spark, data_dir, "ratings")
    view.replace(0, movie_totals(ratings, read_table(spark, data_dir, "movies")))
    counts_before = view.read().selectExpr("movie_id", "rating_count AS count_before")
    repair.withdraw_ratings(
        view, ratings, ratings.filter("rating NOT BETWEEN 0 AND 10")
    )
    outcome_expr = """CASE WHEN rating_count IS NULL THEN 'deleted'
        WHEN rating_count = count_before THEN 'kept' ELSE 'corrected' END AS outcome"""
    removed_count_expr = "count_before - coalesce(rating_count, 0) AS removed_count"
    joined = counts_before.join(view.read(), "movie_id", "left")
    return joined.selectExpr(
        "movie_id", removed_count_expr, outcome_expr, *TOTALS_COLUMNS[1:]
    )


def refresh_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh names in the saved totals from the catalogue without waiting for each movie's next rating."""
    snapshot = read_table(spark, data_dir, "saved_totals")
    refreshed = changes.with_current_names(
        snapshot, read_table(spark, data_dir, "movies")
    )
    return maintain.save_report(refreshed, new_scratch_path(spark))


def validate_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saved totals that are internally inconsistent or don't match the catalogue."""
    snapshot = read_table(spark, data_dir, "saved_totals")
    return changes.find_snapshot_inconsistencies(
        snapshot, read_table(spark, data_dir, "movies")
    )


def changelog_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and replayed changelog updates from counts that don't increase by one."""
    versions = changes.extract_version_counts(
        decode_totals(read_table(spark, data_dir, "store_records"))
    )
    return changes.check_count_continuity(
        store(versions), read_table(spark, data_dir, "saved_totals")
    )
