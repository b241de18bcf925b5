"""Test sketches and models against exact pandas results, holdout data and injected anomalies."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reeltally.models.campaigns import find_campaigns
from reeltally.models.next_rating import predict_last_week, compute_prediction_rmse
from reeltally.models.prior import compute_bayesian_averages
from reeltally.models.profiles import cluster_profiles, build_rating_profiles
from reeltally.models.volume import forecast_last_week
from reeltally.plans import estimates
from reeltally.plans.streams import approx_hot_movies
from reeltally.sources.schemas import RATINGS
from reeltally.sources.tables import read_table
from tests import samples, wire_model
from tests.samples import SECONDS_PER_DAY, at
from tests.support import assert_same_rows, collect_rows, collect_tuples


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, test_data):
    return awkward_dir if request.param == "awkward" else str(test_data / request.param)


def _ratings(data_dir: str) -> pd.DataFrame:
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet", dtype_backend="pyarrow")
    return ratings.assign(
        counted=ratings.movie_id.notna() & ratings.rating.notna(),
        rating=ratings.rating.astype(float),
        day=ratings.received_at.dt.date,
    ).sort_values("seq")


def _read_finite_ratings(data_dir: str) -> pd.DataFrame:
    ratings = _ratings(data_dir)
    return ratings[ratings.counted & np.isfinite(ratings.rating)]


def _read_in_range_ratings(data_dir: str) -> pd.DataFrame:
    return _read_finite_ratings(data_dir).query("0 <= rating <= 10")


def _make_ratings(spark, rows):
    """Build a ratings DataFrame from (movie_id, rating, arrival time in seconds) tuples."""
    rating_rows = [
        (seq, movie_id, rating, None, None, at(t))
        for seq, (movie_id, rating, t) in enumerate(rows)
    ]
    return samples.make_df(spark, RATINGS, rating_rows)


def _assert_quantile(values, estimate, quantile: float, rank_error: float):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= rank_error * len(values) + 1


def test_rating_quantiles_are_within_rank_error(spark, data_dir):
    ratings_by_movie = dict(
        iter(_read_finite_ratings(data_dir).groupby("movie_id").rating)
    )
    result = collect_rows(estimates.approx_rating_quantiles(spark, data_dir))
    assert len(result) == len(ratings_by_movie)
    for row in result:
        values = ratings_by_movie[row["movie_id"]]
        assert row["rating_count"] == len(values)
        for percentile in (10, 50, 90):
            _assert_quantile(values, row[f"p{percentile}"], percentile / 100, 0.01)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    ratings = _ratings(data_dir).dropna(subset="rated_at")
    ratings = ratings[ratings.rated_at >= samples.EPOCH]
    delay_millis = (
        ratings.received_at.astype("int64") - ratings.rated_at.astype("int64")
    ) // 1000
    delays_by_day = dict(iter(delay_millis.groupby(ratings.day)))
    result = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
    assert len(result) == len(delays_by_day)
    for row in result:
        values = delays_by_day[row["arrival_day"]]
        assert row["row_count"] == len(values)
        for percentile in (50, 95, 99):
            _assert_quantile(
                values, row[f"p{percentile}_millis"], percentile / 100, 0.001
            )


def test_active_movie_estimates_are_within_five_percent(spark, data_dir):
    ratings = _ratings(data_dir).query("counted")
    result = collect_rows(estimates.approx_active_movies(spark, data_dir))
    assert len(result) == ratings.day.nunique()
    for row in result:
        age_days = np.array([(row["arrival_day"] - day).days for day in ratings.day])
        assert row["rating_count"] == (age_days == 0).sum()
        for column, window_days in dict(
            movies_day=1, movies_week=7, movies_so_far=10**6
        ).items():
            exact_count = ratings.movie_id[
                (age_days >= 0) & (age_days < window_days)
            ].nunique()
            assert row[column] == pytest.approx(exact_count, rel=0.05)


def test_hot_movie_estimates_are_within_error_bounds(spark, data_dir):
    values = pd.read_parquet(f"{data_dir}/rating_records.parquet").record_value
    payloads = (
        wire_model.decode(value, wire_model.RATING_SCHEMA)[0] for value in values
    )
    exact_counts = Counter(
        payload["movieId"]
        for payload in payloads
        if payload and payload["movieId"] is not None
    )
    result = collect_tuples(approx_hot_movies(spark, data_dir))
    heavy_hitters = {
        movie_id
        for movie_id, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    }
    assert heavy_hitters <= {movie_id for movie_id, _, _ in result}
    for movie_id, estimate, total in result:
        assert total == exact_counts.total() and exact_counts[movie_id] >= 0.005 * total
        assert abs(estimate - exact_counts[movie_id]) <= 0.005 * total


def test_robust_averages_match_reference_for_small_and_large_groups(
    spark, data_dir, tiny_pieces
):
    expected = []
    for movie_id, values in _read_finite_ratings(data_dir).groupby("movie_id").rating:
        huber_mean = mean = values.mean()
        for _ in range(10):
            weights = [
                1 if abs(v - huber_mean) <= 1.5 else 1.5 / abs(v - huber_mean)
                for v in values
            ]
            huber_mean = np.average(values, weights=weights)
        totals = dict(movie_id=movie_id, rating_count=len(values), rating_average=mean)
        expected.append(totals | dict(robust_average=huber_mean))
    assert_same_rows(collect_rows(estimates.robust_average(spark, data_dir)), expected)


def test_day_adjusted_averages(spark, data_dir):
    ratings = _read_in_range_ratings(data_dir)
    day_effect = 0.0
    for _ in range(10):
        score = (
            (ratings.rating - day_effect).groupby(ratings.movie_id).transform("mean")
        )
        day_effect = (ratings.rating - score).groupby(ratings.day).transform("mean")
    expected = ratings.assign(score=score).groupby("movie_id", as_index=False)
    expected = expected.agg(
        rating_count=("rating", "size"),
        rating_average=("rating", "mean"),
        adjusted_average=("score", "first"),
    )
    result = collect_rows(estimates.day_adjusted_averages(spark, data_dir))
    assert_same_rows(result, expected.to_dict("records"))


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    movie_stats = (
        _read_in_range_ratings(data_dir)
        .groupby("movie_id")
        .rating.agg(["size", "mean", "var"])
    )
    pooled_variance = (movie_stats["var"] * (movie_stats["size"] - 1)).sum() / (
        movie_stats["size"] - 1
    ).sum()

    def log_likelihood(mean, variance):
        marginal_variance = variance + pooled_variance / movie_stats["size"]
        return -(
            np.log(marginal_variance)
            + (movie_stats["mean"] - mean) ** 2 / marginal_variance
        ).sum()

    result = collect_rows(estimates.fit_rating_prior(spark, data_dir))
    mean = result[0]["prior_mean"]
    variance = result[0]["prior_variance"]
    for candidate_variance in [
        variance * 0.9999,
        variance * 1.0001,
        *np.linspace(0, 5, 51),
    ]:
        for shift in (-1e-4, 0, 1e-4):
            assert (
                log_likelihood(mean + shift, candidate_variance)
                <= log_likelihood(mean, variance) + 1e-12
            )
    data_weight = variance / (variance + pooled_variance / movie_stats["size"])
    expected = (mean + (movie_stats["mean"] - mean) * data_weight).to_dict()
    assert {row["movie_id"]: row["shrunk_average"] for row in result} == pytest.approx(
        expected
    )


def test_bayesian_averages_handle_zero_variance(spark):
    equal_means_df = _make_ratings(
        spark, [(movie_id, rating, 0) for movie_id in range(3) for rating in (2.0, 8.0)]
    )
    assert (
        collect_tuples(
            compute_bayesian_averages(equal_means_df),
            "prior_variance",
            "shrunk_average",
        )
        == [(0, 5)] * 3
    )
    assert compute_bayesian_averages(
        _make_ratings(spark, [(1, 0.1, 0)] * 3 + [(2, 5.0, 0)])
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clustering_converges_with_low_inertia(spark, test_data, scale):
    data_dir = str(test_data / scale)
    result = pd.DataFrame(
        collect_rows(estimates.rating_profile_clusters(spark, data_dir))
    )
    ratings_by_movie = _read_in_range_ratings(data_dir).groupby("movie_id").rating
    assert len(result) == (ratings_by_movie.size() >= 20).sum()
    for row in result.itertuples():
        counts, _ = np.histogram(
            ratings_by_movie.get_group(row.movie_id), [0, 2, 4, 6, 8, 10]
        )
        assert row.profile == pytest.approx(counts / row.rating_count)
    assert set(result.cluster_id) == {0, 1, 2, 3}
    points = np.stack(result.profile)
    centroids = np.stack(
        [points[result.cluster_id == i].mean(axis=0) for i in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster_id]
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [
        (movie_id, rating, 0) for movie_id, rating in [(1, 10.0), (2, 1.0), (3, 8.0)]
    ] * 20
    clustered_df = cluster_profiles(
        build_rating_profiles(_make_ratings(spark, [*rows, (4, 5.0, 0)]))
    )
    assert collect_tuples(clustered_df, "movie_id", "cluster_id") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_baseline_is_running_average_and_model_rmse_is_within_threshold(
    spark, data_dir
):
    ratings = _read_in_range_ratings(data_dir)
    last_day = _ratings(data_dir).day.max()
    is_holdout = np.array([(last_day - day).days < 7 for day in ratings.day])
    running_average = ratings.groupby("movie_id").rating.transform(
        lambda r: r.expanding().mean().shift()
    )
    baseline = running_average.fillna(ratings.rating[~is_holdout].mean())
    predictions_df = estimates.predict_next_rating(spark, data_dir)
    expected = dict(zip(ratings.seq[is_holdout], baseline[is_holdout]))
    assert dict(collect_tuples(predictions_df, "seq", "baseline")) == pytest.approx(
        expected
    )
    metrics = compute_prediction_rmse(predictions_df).first()
    max_rmse_ratio = 0.99 if metrics.held_out_count > 1000 else 1.05
    assert metrics.model_rmse < max_rmse_ratio * metrics.baseline_rmse


def test_predictions_have_no_target_or_lookahead_leakage(spark, test_data):
    ratings_df = read_table(spark, str(test_data / "sf0.001"), "ratings")
    before = collect_tuples(predict_last_week(ratings_df), "seq", "predicted")
    midpoint = len(before) // 2
    flipped_rating_expr = (
        f"IF(seq >= {before[midpoint][0]}, 10 - rating, rating) AS rating"
    )
    after = predict_last_week(
        ratings_df.selectExpr("* EXCEPT (rating)", flipped_rating_expr)
    )
    after = collect_tuples(after, "seq", "predicted")
    assert dict(after[: midpoint + 1]) == pytest.approx(dict(before[: midpoint + 1]))
    assert dict(after) != pytest.approx(dict(before))


def test_predictions_are_empty_without_training_rows(spark):
    assert predict_last_week(
        _make_ratings(spark, [(1, 5.0, 0), (1, 6.0, 6 * SECONDS_PER_DAY)])
    ).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_volume_forecast_outperforms_naive_baseline(spark, test_data, scale):
    data_dir = str(test_data / scale)
    result = pd.DataFrame(
        collect_rows(estimates.forecast_rating_volume(spark, data_dir))
    )
    all_ratings = _ratings(data_dir)
    ratings = all_ratings.query("counted")
    last_day = all_ratings.day.max()
    weeks_ago = np.array([(last_day - day).days // 7 for day in ratings.day])
    weekly_counts = pd.crosstab(ratings.movie_id, weeks_ago).loc[
        sorted(set(ratings.movie_id[weeks_ago > 0]))
    ]
    result_counts = result.sort_values("movie_id")[
        ["movie_id", "prior_count", "actual_count"]
    ]
    assert (
        result_counts.to_numpy().tolist()
        == weekly_counts[[1, 0]].reset_index().to_numpy().tolist()
    )
    total_abs_error = (result.predicted_count - result.actual_count).abs().sum()
    assert total_abs_error < (result.prior_count - result.actual_count).abs().sum()
    assert result.predicted_count.min() >= 0


def test_volume_forecast_ignores_holdout_week(spark, test_data):
    ratings_df = read_table(spark, str(test_data / "sf0.001"), "ratings")
    augmented_df = ratings_df.unionByName(
        ratings_df.orderBy(ratings_df.received_at.desc()).limit(100)
    )
    before_df, after_df = (forecast_last_week(df) for df in (ratings_df, augmented_df))
    columns = ("movie_id", "predicted_count")
    assert collect_tuples(before_df, *columns) == collect_tuples(after_df, *columns)


def test_detects_injected_campaigns_and_ignores_organic_bursts(spark):
    rng = random.Random(11)
    true_means = {movie_id: rng.uniform(4, 7.5) for movie_id in range(40)} | {40: 9.4}

    def sample_ratings(movie_id, mean, stddev, size, start, duration_seconds):
        scores = (min(10.0, max(0.0, rng.gauss(mean, stddev))) for _ in range(size))
        return [
            (movie_id, score, start + rng.uniform(0, duration_seconds))
            for score in scores
        ]

    rows = []
    for movie_id, mean in true_means.items():
        rows += sample_ratings(
            movie_id, mean, 1.4, 15 if movie_id == 2 else 150, 0, 20 * SECONDS_PER_DAY
        )
        for _ in range(0 if movie_id == 2 else 4):
            rows += sample_ratings(
                movie_id,
                rng.gauss(mean, 0.3),
                1.4,
                40,
                rng.uniform(0, 20 * SECONDS_PER_DAY),
                300,
            )
    rows += sample_ratings(
        1, 1.3, 0.4, 90, 5 * SECONDS_PER_DAY + 600, 1500
    ) + sample_ratings(2, 9.7, 0.4, 80, 9 * SECONDS_PER_DAY, 300)
    campaigns = sorted(
        collect_rows(find_campaigns(_make_ratings(spark, rows))),
        key=lambda row: row["movie_id"],
    )
    assert [(row["movie_id"], row["direction"]) for row in campaigns] == [
        (1, "down"),
        (2, "up"),
    ]
    assert [row["rating_count"] for row in campaigns] == pytest.approx([90, 80], abs=3)
    for row in campaigns:
        assert row["normal_average"] == pytest.approx(
            true_means[row["movie_id"]], abs=1
        )
    assert campaigns[0]["average_shift"] < -0.5 < 0.5 < campaigns[1]["average_shift"]
