"""Current and point-in-time lookups of per-movie rating totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.functions.times import utc_day
from reeltally.operators.pieces import Max, Pieces, Sum
from reeltally.operators.selection import counted


def lookup_movie_totals(view: DataFrame, movie_id: int) -> DataFrame:
    """Return a movie's totals, if any. The filter is pushed down to the view's file scan."""
    return view.filter(F.col("movie_id") == movie_id)


def lookup_requested_totals(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the current totals for each distinct request, omitting movies without totals."""
    keyed_requests = requests.filter("movie_id IS NOT NULL").select(
        "request_id", "movie_id"
    )
    chunks = Pieces.plan(keyed_requests, ["movie_id"], ["request_id"])
    joined = chunks.join(chunks.label(keyed_requests.distinct()), view, "inner")
    return joined.select("request_id", *view.columns)


def count_lookup_outcomes(
    requests: DataFrame, ratings: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count distinct requests by day and ``outcome`` (hit or miss reason) as of request time."""
    first_ratings = aggregate(
        counted(ratings), ["movie_id"], "min(received_at) AS first_rated_at"
    )
    movies = first_ratings.join(
        catalogue.selectExpr("movie_id", "true AS listed"), "movie_id", "full"
    )
    lookups = requests.select("request_id", "movie_id", "requested_at")
    keyed = lookups.filter("movie_id IS NOT NULL")
    unkeyed = lookups.filter("movie_id IS NULL")
    chunks = Pieces.plan(keyed, ["movie_id"], ["request_id"])
    joined = chunks.join(chunks.label(keyed.distinct()), movies)
    outcome = """CASE
        WHEN movie_id IS NULL THEN 'no_movie_id'
        WHEN first_rated_at <= requested_at THEN 'hit'
        WHEN first_rated_at IS NOT NULL THEN 'not_rated_yet'
        WHEN listed THEN 'never_rated'
        ELSE 'unknown_movie' END AS outcome"""
    return aggregate(
        joined.unionByName(unkeyed.distinct(), allowMissingColumns=True),
        [f"{utc_day('requested_at')} AS request_day", outcome],
        "count(*) AS request_count",
    )


def totals_as_of(
    requests: DataFrame, ratings: DataFrame, start: DataFrame | None = None
) -> DataFrame:
    """Return each distinct request with its movie's totals as of the request time.

    ``start`` holds the totals of ratings received before all of these requests. Requests and
    ratings are unioned into one timeline with running totals, which avoids a range join.
    """
    distinct_requests = requests.select(
        "request_id", "movie_id", "requested_at"
    ).distinct()
    # On timestamp ties, ratings sort before requests because their request_id is null.
    timeline = counted(ratings).selectExpr(
        "movie_id",
        "received_at AS at",
        "seq",
        "1L AS rating_count",
        "rating AS rating_sum",
    )
    if start is not None:
        initial_totals = start.select("movie_id", "rating_count", "rating_sum")
        timeline = timeline.unionByName(initial_totals, allowMissingColumns=True)

    def union_with_timeline(df: DataFrame) -> DataFrame:
        keyed_requests = df.filter("movie_id IS NOT NULL")
        request_events = keyed_requests.selectExpr(
            "movie_id", "requested_at AS at", "request_id"
        )
        return timeline.unionByName(request_events, allowMissingColumns=True)

    events_with_duplicates = union_with_timeline(requests)
    chunks = Pieces.plan(
        events_with_duplicates, ["movie_id"], ["at", "request_id", "seq"]
    )
    running_totals = chunks.running(
        chunks.label(union_with_timeline(distinct_requests)),
        events_with_duplicates,
        seen=Sum("rating_count"),
        total=Sum("rating_sum"),
        last_received_at=Max("IF(request_id IS NULL, at, NULL)"),
    )
    unkeyed = distinct_requests.filter("movie_id IS NULL").withColumnRenamed(
        "requested_at", "at"
    )
    request_totals = running_totals.filter("request_id IS NOT NULL")
    return request_totals.unionByName(unkeyed, allowMissingColumns=True).selectExpr(
        "request_id",
        "movie_id",
        "at AS requested_at",
        "coalesce(seen, 0) AS rating_count",
        "total AS rating_sum",
        "try_divide(total, seen) AS rating_average",
        "last_received_at",
    )
