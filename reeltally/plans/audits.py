"""Data quality audits for the raw topic, producer-supplied titles and lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import titles, topic_audits
from reeltally.operators.drift import profile_json_fields
from reeltally.operators.lookups import count_lookup_outcomes
from reeltally.operators.records import decode_ratings
from reeltally.sources.tables import read_table

CANDIDATE_PARTITION_COUNTS = (4, 8, 16, 32, 64)


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records included in the totals and those dropped, by reason."""
    classified = topic_audits.classify_records(
        read_table(spark, data_dir, "rating_records")
    )
    return topic_audits.count_outcomes(classified)


def strict_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's first strict-mode failure: offset, reason and blocked record count."""
    classified = topic_audits.classify_records(
        read_table(spark, data_dir, "rating_records")
    )
    return topic_audits.find_first_failures(
        classified, read_table(spark, data_dir, "movies")
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source partition's offset gaps, size and key skew, as a check before a replay."""
    return topic_audits.profile_partitions(
        read_table(spark, data_dir, "rating_records")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type in the topic, known or not, and when each was first seen."""
    return profile_json_fields(read_table(spark, data_dir, "rating_records"))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate records. The main job does not deduplicate them."""
    return topic_audits.find_duplicate_records(
        read_table(spark, data_dir, "rating_records")
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted titles that differ from the catalogue, which may indicate a wrong movie id."""
    ratings = read_table(spark, data_dir, "ratings")
    return titles.find_mismatched_titles(ratings, read_table(spark, data_dir, "movies"))


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing movie ids by fuzzy matching rating titles against the catalogue."""
    ratings = read_table(spark, data_dir, "ratings")
    return titles.recover_ids(ratings, read_table(spark, data_dir, "movies"))


def partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the skew of the rekeyed topic for each candidate partition count."""
    decoded = decode_ratings(read_table(spark, data_dir, "rating_records"))
    return topic_audits.estimate_partition_skew(decoded, CANDIDATE_PARTITION_COUNTS)


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookup hits and misses, with misses broken down by reason."""
    table_names = ("lookup_requests", "ratings", "movies")
    return count_lookup_outcomes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
