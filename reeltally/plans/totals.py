"""Batch plans that compute totals from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models.scores import damped_score
from reeltally.operators import fold, totals
from reeltally.operators.event_time import filter_accepted_ratings
from reeltally.operators.lookups import totals_as_of
from reeltally.operators.pieces import Max
from reeltally.operators.selection import filter_finite_ratings
from reeltally.operators.topic_audits import classify_records
from reeltally.sources.schemas import TOTALS_COLUMNS
from reeltally.sources.tables import read_table


def count_sum_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's all-time count, sum, average and name."""
    ratings = read_table(spark, data_dir, "ratings")
    return totals.movie_totals(ratings, read_table(spark, data_dir, "movies"))


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the main job's totals from the raw topic in one batch, to verify or rebuild them."""
    records = read_table(spark, data_dir, "rating_records")
    accepted = classify_records(records).filter("outcome = 'accepted'")
    return totals.movie_totals(accepted, read_table(spark, data_dir, "movies"))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and average of event values per user, joined with customer names."""
    user_totals = totals.aggregate_totals_by_key(
        read_table(spark, data_dir, "events"), "user_id", "value"
    )
    customers = read_table(spark, data_dir, "customer")
    return totals.attach_names(
        user_totals, customers, "user_id", "user_name", ("c_custkey", "c_name")
    )


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movie ids missing from the catalogue, which would fail a run in strict mode."""
    ratings = read_table(spark, data_dir, "ratings")
    return totals.unlisted_movies(ratings, read_table(spark, data_dir, "movies"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's running totals, with one row per accepted rating."""
    accepted = filter_accepted_ratings(read_table(spark, data_dir, "ratings"))
    movies = read_table(spark, data_dir, "movies")
    versions = totals.compute_running_totals(
        accepted, ["seq"], movies, update_time=Max("event_time")
    )
    return versions.select("seq", *TOTALS_COLUMNS, "event_time", "update_time")


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each movie's ratings in order into a damped score that limits the effect of outliers."""
    ratings = filter_finite_ratings(read_table(spark, data_dir, "ratings"))
    scores = fold.fold_by_key(ratings, "movie_id", ["seq"], "rating", damped_score())
    movie_stats = totals.aggregate_totals_by_key(
        ratings, extra=["max(seq) AS last_seq"]
    )
    joined = scores.join(movie_stats, "movie_id")
    return joined.select("movie_id", "rating_count", "damped_score", "last_seq")


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time totals for each lookup request, as of its request time."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return totals_as_of(requests, read_table(spark, data_dir, "ratings")).drop(
        "rating_sum"
    )
