"""Cluster movies by rating distribution, such as mostly high, low, mid-range or polarised."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.operators.selection import filter_in_range_ratings
from reeltally.sources.folders import store

_NUM_BINS = 5
_BIN_WIDTH = 2

Centroid = list[float]


def build_rating_profiles(ratings: DataFrame, min_count: int = 20) -> DataFrame:
    """Return each movie's normalised rating histogram, with bins from [0, 2) up to [8, 10]."""
    bin_expr = f"least(floor(rating / {_BIN_WIDTH}), {_NUM_BINS - 1})"
    fractions = ", ".join(
        f"count_if({bin_expr} = {i}) / count(*)" for i in range(_NUM_BINS)
    )
    profiles = aggregate(
        filter_in_range_ratings(ratings),
        ["movie_id"],
        "count(*) AS rating_count",
        f"array({fractions}) AS profile",
    )
    return profiles.filter(f"rating_count >= {min_count}")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered from the lowest-rated cluster to the highest."""
    profiles = store(profiles)
    centroids = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(features)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        centroids = [centroid.tolist() for centroid, size in clusters if size]
        # K-means can leave a cluster empty. Reseed it with the profile furthest from any centroid.
        while len(centroids) < num_clusters:
            distance_desc = F.expr(f"array_min({_squared_distances(centroids)})").desc()
            centroids.append(profiles.orderBy(distance_desc).first().profile)
    centroids.sort(
        key=lambda centroid: sum(i * fraction for i, fraction in enumerate(centroid))
    )
    with_distances = profiles.selectExpr(
        "*", f"{_squared_distances(centroids)} AS distances"
    )
    nearest_cluster = "CAST(array_position(distances, array_min(distances)) - 1 AS INT)"
    return with_distances.selectExpr(
        *profiles.columns, f"{nearest_cluster} AS cluster_id"
    )


def _squared_distances(centroids: list[Centroid]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow(profile[{i}] - {fraction}D, 2)" for i, fraction in enumerate(centroid)
        )
        for centroid in centroids
    )
    return f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"
