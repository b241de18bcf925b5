"""Queries that ingest and publish keyed JSON records."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.times import SECONDS_PER_DAY, window_index
from reeltally.jobs import ingest, publish
from reeltally.operators import records
from reeltally.operators.codec import decode_values
from reeltally.operators.pieces import Sum, running
from reeltally.operators.selection import get_latest_epoch_day
from reeltally.operators.totals import movie_totals
from reeltally.sources.folders import new_scratch_path
from reeltally.sources.schemas import POSITION, TOTALS_COLUMNS
from reeltally.sources.tables import read_table
from reeltally.sources.topics import ensure_topic, read_topic

# Schema of the viewing metadata that some producers add to a rating.
VIEWING_PAYLOAD = (
    "movieId BIGINT, client STRUCT<app: STRING, build: BIGINT>, tags ARRAY<STRING>,"
    " aspects MAP<STRING, DOUBLE>, watchedAt TIMESTAMP"
)

# Unlike the default, this pattern uses a 24-hour clock and preserves milliseconds.
MILLIS_TIME_PATTERN = "yyyy/MM/dd HH:mm:ss.SSS"

_RECORD_TEXT_EXPRS = (
    "hex(record_key) AS key_hex",
    "CAST(record_value AS STRING) AS record_value",
)


def publish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings and return each written record with its decoded fields."""
    topic = new_scratch_path(spark)
    ratings = read_table(spark, data_dir, "ratings")
    publish.send_ratings(ratings, topic, batch_id=0, seq_as_offset=True)
    decoded = records.decode_ratings(
        read_topic(spark, topic, publish.PUBLISHED_RATINGS)
    )
    payload_exprs = ("movie_id", "rating", "movie", "time_text AS wire_time")
    return decoded.selectExpr("seq", *_RECORD_TEXT_EXPRS, *payload_exprs)


def publish_ratings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings sorted by movie and return each written record with its offset."""
    topic = new_scratch_path(spark)
    publish.send_sorted_ratings(
        read_table(spark, data_dir, "ratings"), topic, batch_id=0
    )
    decoded = decode_values(
        read_topic(spark, topic, publish.PUBLISHED_RATINGS), "time STRING"
    )
    offset_expr = "record_offset AS send_position"
    return decoded.selectExpr(
        "seq", offset_expr, *_RECORD_TEXT_EXPRS, "payload.time AS wire_time"
    )


def append_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish earlier ratings, append the last day's as a second batch, and return the topic contents."""
    ratings = read_table(spark, data_dir, "ratings")
    topic = new_scratch_path(spark)
    ensure_topic(spark, topic, partitions=6)
    is_before_last_day = f"{window_index('received_at', SECONDS_PER_DAY)} < {get_latest_epoch_day(ratings)}"
    for batch_id, condition in enumerate(
        (is_before_last_day, f"NOT {is_before_last_day}")
    ):
        publish.send_ratings(
            ratings.filter(condition), topic, batch_id, MILLIS_TIME_PATTERN
        )
    published = read_topic(spark, topic, publish.PUBLISHED_RATINGS)
    keyed_count = Sum("IF(record_key IS NULL, 0L, 1L)")
    with_counts = running(
        published, ["partition_id"], ["record_offset"], keyed=keyed_count
    )
    return records.decode_ratings(with_counts, MILLIS_TIME_PATTERN).selectExpr(
        "seq",
        *POSITION,
        "IF(record_key IS NULL, NULL, keyed - 1) AS keyed_place",
        "time_text AS wire_time",
        *("movie_id", "rating", "movie", "rated_at"),
    )


def decode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into a typed table for backfills and analysis."""
    raw_records = read_table(spark, data_dir, "rating_records")
    return (
        ingest.ingest_ratings(raw_records, new_scratch_path(spark))
        .table.read()
        .drop("appended_at")
    )


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw topic and return the records written to the rejects table, with reasons."""
    raw_records = read_table(spark, data_dir, "rating_records")
    rejects = ingest.forward_valid_records(
        raw_records, new_scratch_path(spark)
    ).rejects.read()
    return rejects.selectExpr(
        *POSITION,
        "hex(record_key) AS key_hex",
        "CAST(length(record_value) AS BIGINT) AS value_bytes",
        "problem AS reason",
    )


def salvage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair records rejected because of known producer errors and return the recovered ratings."""
    output_dir = new_scratch_path(spark)
    topic = new_scratch_path(spark)
    ingested = ingest.ingest_ratings(
        read_table(spark, data_dir, "rating_records"), output_dir
    )
    publish.send_salvaged(ingested.rejects.read(), topic, batch_id=0)
    ingest.ingest_ratings(read_topic(spark, topic), output_dir)
    repairs = read_topic(spark, topic, publish.SALVAGED_RECORDS).select(
        *POSITION, "repair"
    )
    recovered = ingested.table.read().join(repairs, list(POSITION))
    return recovered.select(*POSITION, "repair", "movie_id", "rating", "rated_at")


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw topic's nested viewing metadata after an ingest and export round trip."""
    raw_records = read_table(spark, data_dir, "rating_records")
    viewings = ingest.ingest_typed(
        raw_records, VIEWING_PAYLOAD, new_scratch_path(spark)
    ).table.read()
    topic = new_scratch_path(spark)
    publish.send_typed(viewings, topic, batch_id=0)
    aspects_type = "ARRAY<STRUCT<name: STRING, score: DOUBLE>>"
    return decode_values(read_topic(spark, topic), VIEWING_PAYLOAD).selectExpr(
        *POSITION,
        "payload.movieId AS movie_id",
        "payload.client.app AS client_app",
        "payload.client.build AS client_build",
        "payload.tags AS tags",
        f"CAST(sort_array(map_entries(payload.aspects)) AS {aspects_type}) AS aspects",
        "payload.watchedAt AS watched_at",
    )


def export_totals_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each movie's totals as a record, and load the written records back."""
    ratings = read_table(spark, data_dir, "ratings")
    topic = new_scratch_path(spark)
    totals = movie_totals(ratings, read_table(spark, data_dir, "movies"))
    publish.send_totals(totals, topic, batch_id=0)
    return records.parse_totals(read_topic(spark, topic)).selectExpr(
        *TOTALS_COLUMNS, *_RECORD_TEXT_EXPRS
    )


def rekey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the raw topic by payload movie id and return the records whose key changed."""
    topic = new_scratch_path(spark)
    raw_records = read_table(spark, data_dir, "rating_records")
    publish.send_rekeyed(raw_records, topic, batch_id=0, partitions=8)
    return records.filter_changed_keys(
        read_topic(spark, topic, publish.REKEYED_RECORDS)
    )
