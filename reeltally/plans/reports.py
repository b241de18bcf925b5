"""Reports on stored ratings: history, rankings and distributions."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.maintain import save_report
from reeltally.operators import distributions, history, rankings
from reeltally.operators.totals import attach_names
from reeltally.sources.folders import new_scratch_path
from reeltally.sources.tables import read_table


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each movie's count, sum and average by hour, day, week and month."""
    return history.calendar_rollup(read_table(spark, data_dir, "ratings"))


def daily_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each movie's cumulative totals, with one version for each day they changed."""
    versions = history.daily_history(read_table(spark, data_dir, "ratings"))
    return save_report(versions, new_scratch_path(spark))


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's seven-day trailing average and all-time average, to show rating trends."""
    return history.trailing_averages(read_table(spark, data_dir, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's rating volume, reported with the preceding 24-hour baseline."""
    return history.detect_bursts(read_table(spark, data_dir, "ratings"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by average rating, among those with at least 20 ratings."""
    top_movies = rankings.get_top_rated_movies(read_table(spark, data_dir, "ratings"))
    ranking = top_movies.select("movie_id", "place", "rating_count", "rating_average")
    return attach_names(ranking, read_table(spark, data_dir, "movies"))


def weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by weighted rating, so that small samples don't dominate."""
    ratings = read_table(spark, data_dir, "ratings")
    return rankings.rank_by_weighted_rating(
        ratings, read_table(spark, data_dir, "movies")
    )


def daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by rating count."""
    ranking = rankings.get_daily_most_rated_movies(
        read_table(spark, data_dir, "ratings")
    )
    return attach_names(ranking, read_table(spark, data_dir, "movies")).select(
        "rating_day",
        "place",
        "movie_id",
        "rating_count",
        "rating_average",
        "movie_name",
    )


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with more ratings in the latest week than in the previous week."""
    trending = rankings.get_trending_movies(read_table(spark, data_dir, "ratings"))
    return attach_names(trending, read_table(spark, data_dir, "movies"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scores for each movie."""
    return distributions.score_histogram(read_table(spark, data_dir, "ratings"))


def rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating range, median and standard deviation, to identify divisive movies."""
    return distributions.score_summary_stats(read_table(spark, data_dir, "ratings"))
