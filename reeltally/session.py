"""Spark session configuration. The library also accepts an existing session and preserves its config."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column slows down planning in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each micro-batch runs several queries, so keep their generated code cached between batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the jobs' SparkSession. Master and resources are left to ``spark-submit``."""
    merged_settings = {**_SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("reeltally")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
