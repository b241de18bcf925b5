"""Read and write topics of keyed records with the ``schemas.RECORDS`` schema.

A location is a directory of Parquet record files, or ``kafka://host:port[,host:port]/topic``. The
latter requires Spark's Kafka connector on the classpath.
"""

from hashlib import sha256
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.sql import aggregate
from reeltally.operators.pieces import Sum, running
from reeltally.sources import schemas
from reeltally.sources.folders import Folder, Workspace, get_shared_folder
from reeltally.sources.outputs import STRETCH, AppendTable, BatchMetadata
from reeltally.sources.receipts import Receipt
from reeltally.sources.tables import default_batch_bytes

_SETTINGS = "_topic"
# Approximate on-disk record size, used to convert a byte limit to Kafka's record-count limit.
_BYTES_PER_RECORD = 32
_RECORDS_PER_BROKER_SEND = 10_000_000


def read_topic(
    spark: SparkSession, location: str, schema: str = schemas.RECORDS
) -> DataFrame:
    """Read a topic's current records. For file-based topics, ``schema`` may add extra columns."""
    return _load_topic(spark.read, location, schema)


def stream_topic(
    spark: SparkSession, location: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest record, or from the job's checkpoint if one exists.

    A backlog is read at about ``batch_bytes`` per trigger. Files are read whole and oldest first,
    so each must continue where the previous one ends, as ``write_topic`` guarantees. Use a
    ``Replay`` for an unordered table.
    """
    batch_bytes = batch_bytes or default_batch_bytes(spark)
    if parse_kafka_location(location) is None:
        rate_limit = {"maxBytesPerTrigger": batch_bytes}
    else:
        rate_limit = {"maxOffsetsPerTrigger": max(1, batch_bytes // _BYTES_PER_RECORD)}
    return _load_topic(
        spark.readStream.options(**rate_limit), location, schemas.RECORDS
    )


def ensure_topic(
    spark: SparkSession, location: str, partitions: int | None = None
) -> int:
    """Return a topic's partition count, creating a file-based topic if it doesn't exist.

    A new topic gets ``partitions`` partitions, one by default. A Kafka topic is treated as having
    one partition, because the producer handles partitioning.
    """
    if parse_kafka_location(location) is not None:
        return 1
    folder = Folder(spark, location)
    if not folder.has(_SETTINGS):
        folder.publish_note(_SETTINGS, {"partitions": partitions or 1})
    actual_partitions = folder.read_note(_SETTINGS)["partitions"]
    if partitions not in (None, actual_partitions):
        raise ValueError(
            f"{location} has {actual_partitions} partitions, not {partitions}"
        )
    return actual_partitions


def get_end_offsets(spark: SparkSession, location: str) -> dict[int, int]:
    """Return each non-empty partition's next offset. Empty for Kafka, which assigns its own."""
    if parse_kafka_location(location) or all(
        n[0] in "_." for n in Folder(spark, location).names()
    ):
        return {}
    offsets_df = aggregate(
        read_topic(spark, location), ["partition_id"], "max(record_offset) + 1"
    )
    return dict(offsets_df.collect())


def write_topic(df: DataFrame, location: str, batch_id: int, receipt: Receipt) -> None:
    """Append records, which must be in arrival order globally or within each ``STRETCH`` chunk.

    Repeating a ``batch_id`` is a no-op if the receipts match, and fails otherwise. File-based
    topics preserve extra columns and split large partitions across files. Kafka delivery is
    at-least-once: an interrupted write may produce duplicates.
    """
    if parse_kafka_location(location) is not None:
        _write_to_kafka(df, location, batch_id, receipt)
        return
    table = AppendTable(
        df.sparkSession, location, df.drop(STRETCH).schema, is_topic=True
    )
    if table.has(batch_id):
        receipt.confirm_retry(table.note(batch_id).get("receipt"), location, batch_id)
    else:
        table.append(batch_id, df, {"receipt": receipt})


def parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic of a Kafka location, or None for a directory."""
    parts = urlsplit(str(location))
    return (parts.netloc, parts.path.lstrip("/")) if parts.scheme == "kafka" else None


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the record schema."""
    return df.selectExpr(
        "CAST(`partition` AS BIGINT) AS partition_id",
        "`offset` AS record_offset",
        "`timestamp` AS appended_at",
        "key AS record_key",
        "value AS record_value",
    )


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """Map records to the Kafka sink columns, keeping each key's records ordered within one task.

    No partition column is set, so the producer assigns partitions.
    """
    shuffle_key_expr = (
        "IF(record_key IS NULL, record_offset, xxhash64(record_key)) AS sender"
    )
    partitioned_df = df.selectExpr("*", shuffle_key_expr).repartition("sender")
    return partitioned_df.sortWithinPartitions(*schemas.POSITION).selectExpr(
        "record_key AS key", "record_value AS value"
    )


def _write_to_kafka(
    df: DataFrame, location: str, batch_id: int, receipt: Receipt
) -> None:
    """Write records in sequential, bounded chunks, resuming after the last completed chunk.

    Per-key ordering allows only one writer per key at a time, so chunking limits the load that a
    hot key puts on a single task.
    """
    spark = df.sparkSession
    progress_subdir = f"sends/{sha256(location.encode()).hexdigest()}/{batch_id}"
    progress = BatchMetadata(spark, get_shared_folder(spark).child(progress_subdir))
    if saved_progress := progress.read():
        receipt.confirm_retry(saved_progress["receipt"], location, batch_id)
    with Workspace(spark) as workspace:
        stored_df = workspace.store(df.select(*schemas.RECORD_COLUMNS))
        numbered_df = running(stored_df, [], schemas.POSITION, place=Sum("1L"))
        chunk_expr = f"(place - 1) DIV {_RECORDS_PER_BROKER_SEND} AS {STRETCH}"
        chunked_df = workspace.store(numbered_df.selectExpr("*", chunk_expr), [STRETCH])
        for idx in range(
            progress.next_batch(), -(-stored_df.count() // _RECORDS_PER_BROKER_SEND)
        ):
            _produce(to_kafka_rows(chunked_df.filter(f"{STRETCH} = {idx}")), location)
            progress.save(idx, {"receipt": receipt})


def _produce(df: DataFrame, location: str) -> None:
    servers, topic = parse_kafka_location(location)
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).save(
        topic=topic
    )


def _load_topic(reader, location: str, schema: str) -> DataFrame:
    kafka_location = parse_kafka_location(location)
    if kafka_location is None:
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(str(location))
        )
    servers, topic = kafka_location
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    return from_kafka_rows(
        reader.load(format="kafka", startingOffsets="earliest", **options)
    )
