"""Sketch-based estimates and statistical models of stored ratings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.maintain import add_daily_sketches, save_report
from reeltally.models import (
    campaigns,
    day_effects,
    next_rating,
    prior,
    profiles,
    robust,
    volume,
)
from reeltally.operators import sketches
from reeltally.sources.folders import new_scratch_path
from reeltally.sources.tables import read_table

_log = logging.getLogger(__name__)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's lower, median and upper rating quantiles in bounded memory."""
    return sketches.estimate_rating_quantiles(read_table(spark, data_dir, "ratings"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case delivery delays per day, to tune and monitor the grace period."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "ratings"))


def approx_active_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct rated movies from compact stored daily sketches."""
    ratings = read_table(spark, data_dir, "ratings")
    daily_sketches = add_daily_sketches(ratings, new_scratch_path(spark), batch_id=0)
    return sketches.estimate_active_movies(daily_sketches)


def robust_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-movie average that downweights outliers."""
    return robust.compute_robust_averages(read_table(spark, data_dir, "ratings"))


def day_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-movie average adjusted for each day's rating bias."""
    return day_effects.adjust_for_day_effects(read_table(spark, data_dir, "ratings"))


def fit_rating_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-movie Bayesian average, shrunk toward a prior fitted on all movies."""
    return prior.compute_bayesian_averages(read_table(spark, data_dir, "ratings"))


def rating_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into four clusters by rating distribution."""
    rating_profiles = profiles.build_rating_profiles(
        read_table(spark, data_dir, "ratings")
    )
    return profiles.cluster_profiles(rating_profiles)


def predict_next_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rating in the last week, and save and log the RMSE metrics."""
    predictions = next_rating.predict_last_week(read_table(spark, data_dir, "ratings"))
    report_dir = new_scratch_path(spark)
    metrics = save_report(
        next_rating.compute_prediction_rmse(predictions), report_dir
    ).first()
    _log.info("prediction errors, stored in %s: %s", report_dir, metrics.asDict())
    return predictions


def forecast_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each movie's rating count for the last week, alongside its actual and prior counts."""
    return volume.forecast_last_week(read_table(spark, data_dir, "ratings"))


def detect_rating_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of suspected coordinated manipulation of a movie's average rating."""
    return campaigns.find_campaigns(read_table(spark, data_dir, "ratings"))
