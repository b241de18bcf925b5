"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import schemas

TABLE_SCHEMAS = {
    "rating_records": schemas.RECORDS,
    "store_records": schemas.RECORDS,
    "ratings": schemas.RATINGS,
    "movies": schemas.CATALOGUE,
    "saved_totals": schemas.TOTALS,
    "lookup_requests": schemas.REQUESTS,
    "events": "event_id BIGINT, user_id BIGINT, value DOUBLE",
    "customer": "c_custkey BIGINT, c_name STRING",
}

_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default input size of a micro-batch: a fixed number of bytes per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, with no ordering guarantee.

    Order-dependent jobs should use a ``Replay`` of the table instead.
    """
    batch_bytes = default_batch_bytes(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
