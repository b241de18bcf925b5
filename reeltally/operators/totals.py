"""Per-key count, sum, average and name, as all-time, incremental or running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import average
from reeltally.functions.sql import aggregate, identifier, string_literal
from reeltally.operators.pieces import CHUNK_COLUMN, Pieces, RunningAggregate, Sum
from reeltally.operators.selection import counted


def aggregate_totals_by_key(
    df: DataFrame,
    key: str = "movie_id",
    value: str = "rating",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute ``<value>_count``, ``<value>_sum`` and ``<value>_average`` per key.

    ``extra`` lists additional aggregate expressions. Rows with a null key or value are skipped.
    NaN and infinities propagate. Partial aggregation runs before the single shuffle, so hot keys
    don't cause skew.
    """
    value_col = identifier(value)
    return aggregate(
        counted(df, key, value),
        [identifier(key)],
        f"count(*) AS {identifier(value + '_count')}",
        f"sum({value_col}) AS {identifier(value + '_sum')}",
        f"sum({value_col}) / count(*) AS {identifier(value + '_average')}",
        *extra,
    )


def attach_names(
    totals: DataFrame,
    catalogue: DataFrame,
    key: str = "movie_id",
    name: str = "movie_name",
    catalogue_columns: tuple[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Left-join each key's catalogue name onto aggregated rows.

    ``catalogue_columns`` gives the catalogue's key and name columns if they differ from ``key`` and
    ``name``. An unmatched key gets a null name, or fails the job if ``strict``. The catalogue grows
    with the data, so the broadcast decision is left to Spark's size estimate.
    """
    catalogue_key, catalogue_name = map(identifier, catalogue_columns or (key, name))
    names = catalogue.selectExpr(
        f"{catalogue_key} AS {identifier(key)}",
        f"{catalogue_name} AS {identifier(name)}",
        "true AS _listed",
    )
    joined = totals.join(names, key, "left")
    if strict:
        joined = _assert_in_catalogue(joined, "_listed", key)
    return joined.drop("_listed")


def movie_totals(
    ratings: DataFrame, catalogue: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each rated movie's count, sum, average and catalogue name."""
    return attach_names(aggregate_totals_by_key(ratings), catalogue, strict=strict)


def unlisted_movies(
    ratings: DataFrame, catalogue: DataFrame, strict: bool = False
) -> DataFrame:
    """Return rated movie ids missing from the catalogue. If ``strict``, any such id fails the job."""
    rated_movies = aggregate(
        counted(ratings),
        ["movie_id"],
        "count(*) AS rating_count",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
    )
    joined = rated_movies.join(
        catalogue.selectExpr("movie_id", "true AS _listed"), "movie_id", "left"
    )
    if strict:
        joined = _assert_in_catalogue(joined, "_listed", "movie_id")
    return joined.filter("_listed IS NULL").drop("_listed")


def merge_totals(
    stored: DataFrame,
    delta: DataFrame,
    changed_only: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge the totals of new ratings into stored totals, recording each movie's ``added_count``.

    Movies in ``delta`` take their name from it. Other movies keep their stored name, or are omitted
    if ``changed_only``. ``extra`` lists additional expressions over the aliases ``old`` and ``new``.
    """
    join_type = "left" if changed_only else "full"
    count_expr = "(coalesce(old.rating_count, 0) + coalesce(new.rating_count, 0))"
    sum_expr = "(coalesce(old.rating_sum, 0) + coalesce(new.rating_sum, 0))"
    return (
        delta.alias("new")
        .join(stored.alias("old"), "movie_id", join_type)
        .selectExpr(
            "movie_id",
            f"{count_expr} AS rating_count",
            f"{sum_expr} AS rating_sum",
            f"{average(sum_expr, count_expr)} AS rating_average",
            "IF(new.rating_count IS NULL, old.movie_name, new.movie_name) AS movie_name",
            "coalesce(new.rating_count, 0) AS added_count",
            *extra,
        )
    )


def add_ratings(
    stored: DataFrame, ratings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated count, sum and average of each group present in the counted ratings."""
    delta = aggregate(
        ratings, keys, "count(*) AS added_count", "sum(rating) AS added_sum"
    )
    merged = delta.join(stored, list(keys), "left").selectExpr(
        *keys,
        "coalesce(rating_count, 0) + added_count AS rating_count",
        "coalesce(rating_sum, 0) + added_sum AS rating_sum",
    )
    return merged.selectExpr("*", "rating_sum / rating_count AS rating_average")


def compute_running_totals(
    ratings: DataFrame,
    order_by: Sequence[str],
    start: DataFrame,
    size: int | None = None,
    **extra: RunningAggregate,
) -> DataFrame:
    """Add the movie's running count, sum and average to each counted rating, current row included.

    ``extra`` defines additional running aggregates. ``start`` has at most one row per movie. Any
    of its columns named after an aggregate supplies that aggregate's initial value. The others, such
    as the name, are joined onto each row. Pass an approximate row count as ``size`` to avoid a count.
    """
    measures = {"rating_count": Sum("1L"), "rating_sum": Sum("rating"), **extra}
    seeded_cols = [name for name in start.columns if name in measures]
    start = start.withColumnsRenamed({name: f"_start_{name}" for name in seeded_cols})
    chunks = Pieces.plan(ratings, ["movie_id"], order_by, size=size)
    joined = chunks.join(chunks.running(chunks.label(ratings), **measures), start)
    combined_cols = {
        name: F.expr(measures[name].combine(f"_start_{name}", name))
        for name in seeded_cols
    }
    return (
        joined.withColumns(combined_cols)
        .withColumn("rating_average", F.expr("rating_sum / rating_count"))
        .drop(CHUNK_COLUMN, *(f"_start_{name}" for name in seeded_cols))
    )


def _assert_in_catalogue(df: DataFrame, match_flag: str, key: str) -> DataFrame:
    message = f"concat({string_literal(key + ' ')}, {identifier(key)}, ' is not in the catalogue')"
    return df.filter(f"assert_true({match_flag}, {message}) IS NULL")
