"""Serialization and deserialization of ratings and totals as keyed JSON records."""

from pyspark.sql import DataFrame

from reeltally.functions.keys import key_bytes, key_hash, key_id
from reeltally.functions.sql import identifier
from reeltally.functions.times import WIRE_TIME_PATTERN, parse_time
from reeltally.operators.codec import decode_values, encode_value
from reeltally.operators.pieces import Sum, running
from reeltally.sources import schemas

REJECTS_SCHEMA = f"{schemas.RECORDS}, problem STRING"

# JSON field names mapped to column names, in serialization order.
_RATING_FIELDS = {
    "movieId": "movie_id",
    "rating": "rating",
    "movie": "movie",
    "time": "rated_at",
}
_TOTALS_FIELDS = {
    "movieId": "movie_id",
    "count": "rating_count",
    "sum": "rating_sum",
    "average": "rating_average",
    "movieName": "movie_name",
}


def decode_ratings(
    records: DataFrame, time_pattern: str | None = WIRE_TIME_PATTERN
) -> DataFrame:
    """Decode rating records, adding the rating columns, ``well_formed`` and ``problem``.

    ``time_pattern`` is the producers' timestamp format. Epoch milliseconds are always accepted.
    """
    if time_pattern in (WIRE_TIME_PATTERN, None):
        decoded = decode_values(records, schemas.RATING_PAYLOAD, spelled=["time"])
    else:
        decoded = _decode_with_pattern(records, time_pattern)
    return decoded.selectExpr(
        *records.columns,
        "payload IS NOT NULL AS well_formed",
        "problem",
        f"{key_id('record_key')} AS key_id",
        "payload.movieId AS movie_id",
        "payload.rating AS rating",
        "payload.movie AS movie",
        "payload.time AS rated_at",
        "time_text",
    )


def _decode_with_pattern(records: DataFrame, time_pattern: str) -> DataFrame:
    decoded = decode_values(
        records, schemas.RATING_PAYLOAD.replace("TIMESTAMP", "STRING")
    )
    parsed = decoded.selectExpr(
        "*", f"{parse_time('payload.time', time_pattern)} AS _time"
    )
    is_invalid_time = "payload.time != '' AND _time IS NULL"
    payload = "struct(payload.movieId, payload.rating, payload.movie, _time AS time)"
    return parsed.selectExpr(
        *records.columns,
        f"IF(payload IS NULL OR {is_invalid_time}, NULL, {payload}) AS payload",
        f"IF({is_invalid_time}, 'bad_time', problem) AS problem",
        "payload.time AS time_text",
    )


def decode_totals(records: DataFrame) -> DataFrame:
    """Decode changelog records, adding the version of a movie's totals that each contains.

    The movie id comes from the key, so an invalid key also sets ``problem``. An empty value is a
    tombstone. Missing and null fields default to zero or an empty string.
    """
    return decode_values(records, schemas.TOTALS_PAYLOAD).selectExpr(
        *records.columns,
        "coalesce(problem, IF(length(record_key) = 8, NULL, 'unreadable_key')) AS problem",
        "payload IS NULL AS deleted",
        f"{key_id('record_key')} AS movie_id",
        "coalesce(payload.count, 0) AS rating_count",
        "coalesce(payload.sum, 0) AS rating_sum",
        "coalesce(payload.average, 0) AS rating_average",
        "coalesce(payload.movieName, '') AS movie_name",
    )


def project_for_cache(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select record metadata and ``columns`` for caching, keeping raw bytes only for rejects."""
    return decoded.selectExpr(
        *schemas.ARRIVAL_ORDER,
        "IF(problem IS NULL, NULL, record_key) AS record_key",
        "IF(problem IS NULL, NULL, record_value) AS record_value",
        "problem",
        *columns,
    )


def rejects(decoded: DataFrame) -> DataFrame:
    """Return malformed records with the columns needed to repair and replay them."""
    return decoded.filter("problem IS NOT NULL").selectExpr(
        *schemas.RECORD_COLUMNS, "problem"
    )


def fail_on_malformed(decoded: DataFrame) -> DataFrame:
    """Pass decoded records through unchanged, failing the job on any malformed record."""
    message = """format_string('malformed record at partition %s, offset %s: %s',
        partition_id, record_offset, problem)"""
    return decoded.filter(f"assert_true(problem IS NULL, {message}) IS NULL")


def partition_id_sql(key: str, num_partitions: int) -> str:
    """Return SQL for an id's partition under the default partitioner. Null ids map to 0."""
    return f"coalesce({key_hash(key)} % {num_partitions}, 0L)"


def encode_records(
    df: DataFrame,
    key: str,
    field_map: dict[str, str],
    time_pattern: str | None = WIRE_TIME_PATTERN,
) -> DataFrame:
    """Serialize the id as ``record_key`` and the mapped columns as a JSON ``record_value``."""
    fields = ", ".join(
        f"{column} AS {identifier(name)}" for name, column in field_map.items()
    )
    with_payload = df.selectExpr("*", f"struct({fields}) AS _payload")
    schema = with_payload.schema["_payload"].dataType
    return with_payload.selectExpr(
        "* EXCEPT (_payload)",
        f"{key_bytes(key)} AS record_key",
        f"{encode_value('_payload', schema, time_pattern)} AS record_value",
    )


def encode_ratings(
    ratings: DataFrame, time_pattern: str | None = WIRE_TIME_PATTERN
) -> DataFrame:
    """Add the serialized key and value for each rating."""
    return encode_records(ratings, "movie_id", _RATING_FIELDS, time_pattern)


def encode_totals(totals: DataFrame) -> DataFrame:
    """Add the serialized key and value for each row of totals."""
    return encode_records(totals, "movie_id", _TOTALS_FIELDS)


def parse_totals(records: DataFrame) -> DataFrame:
    """Parse totals from record values without applying defaults. Inverse of ``encode_totals``."""
    return decode_values(records, schemas.TOTALS_PAYLOAD).selectExpr(
        *records.columns,
        *(f"payload.{field} AS {column}" for field, column in _TOTALS_FIELDS.items()),
    )


def rekey(decoded: DataFrame, num_partitions: int) -> DataFrame:
    """Rekey records by payload ``movie_id``, assigning new partitions and arrival-ordered offsets.

    The original values are kept in ``source_partition_id``, ``source_offset`` and ``source_key``.
    """
    rekeyed = decoded.selectExpr(
        f"{partition_id_sql('movie_id', num_partitions)} AS partition_id",
        "appended_at",
        f"{key_bytes('movie_id')} AS record_key",
        "record_value",
        "partition_id AS source_partition_id",
        "record_offset AS source_offset",
        "record_key AS source_key",
    )
    arrival_order = ["appended_at", "source_partition_id", "source_offset"]
    numbered = running(rekeyed, ["partition_id"], arrival_order, _place=Sum("1L"))
    return numbered.selectExpr("* EXCEPT (_place)", "_place - 1 AS record_offset")


def filter_changed_keys(rekeyed: DataFrame) -> DataFrame:
    """Return rekeyed records whose original key was missing, invalid or a different movie id."""
    return rekeyed.filter("NOT source_key <=> record_key").selectExpr(
        "source_partition_id AS partition_id",
        "source_offset AS record_offset",
        f"{key_id('record_key')} AS movie_id",
        "hex(source_key) AS old_key_hex",
        "hex(record_key) AS new_key_hex",
        """CASE WHEN source_key IS NULL THEN 'missing'
            WHEN length(source_key) != 8 THEN 'unreadable'
            ELSE 'other_movie' END AS problem""",
    )
