"""Explicit schemas. No input relies on schema inference."""

RECORDS = (
    "partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP,"
    " record_key BINARY, record_value BINARY"
)
RATINGS = (
    "seq BIGINT, movie_id BIGINT, rating DOUBLE, movie STRING,"
    " rated_at TIMESTAMP, received_at TIMESTAMP"
)
CATALOGUE = "movie_id BIGINT, movie_name STRING"
TOTALS = (
    "movie_id BIGINT, rating_count BIGINT, rating_sum DOUBLE,"
    " rating_average DOUBLE, movie_name STRING"
)
REQUESTS = "request_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP"

# JSON payload fields of record values, in serialization order.
RATING_PAYLOAD = "movieId BIGINT, rating DOUBLE, movie STRING, time TIMESTAMP"
TOTALS_PAYLOAD = (
    "movieId BIGINT, count BIGINT, sum DOUBLE, average DOUBLE, movieName STRING"
)

POSITION = ("partition_id", "record_offset")
ARRIVAL_ORDER = ("appended_at", *POSITION)
RECORD_COLUMNS = (*POSITION, "appended_at", "record_key", "record_value")
TOTALS_COLUMNS = (
    "movie_id",
    "rating_count",
    "rating_sum",
    "rating_average",
    "movie_name",
)
