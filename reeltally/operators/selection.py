"""Filters and date helpers for selecting the ratings to aggregate."""

from pyspark.sql import DataFrame

from reeltally.functions.numbers import is_finite
from reeltally.functions.sql import identifier
from reeltally.functions.times import SECONDS_PER_DAY, is_valid_event_time, window_index


def counted(df: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """Keep the rows included in totals: all rows with a non-null key and value."""
    return df.filter(
        f"{identifier(key)} IS NOT NULL AND {identifier(value)} IS NOT NULL"
    )


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep finite ratings with a movie id. A single NaN or infinity would corrupt an aggregate."""
    return ratings.filter(f"movie_id IS NOT NULL AND {is_finite('rating')}")


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Keep finite ratings with a movie id and a valid event time."""
    return filter_finite_ratings(ratings).filter(is_valid_event_time("rated_at"))


def filter_in_range_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a movie id and a value between 0 and 10 inclusive."""
    return ratings.filter("movie_id IS NOT NULL AND rating >= 0 AND rating <= 10")


def get_latest_epoch_day(df: DataFrame, time_col: str = "received_at") -> int:
    """Return the latest row's UTC date as days since the Unix epoch, or 0 if ``df`` is empty."""
    return (
        df.selectExpr(window_index(f"max({time_col})", SECONDS_PER_DAY)).first()[0] or 0
    )


def weeks_before_sql(epoch_day: int, time_col: str = "received_at") -> str:
    """Return SQL for the whole weeks before ``epoch_day`` (0 for the seven days ending on it)."""
    return f"(({epoch_day} - {window_index(time_col, SECONDS_PER_DAY)}) DIV 7)"
