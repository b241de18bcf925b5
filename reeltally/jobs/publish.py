"""Publish tables to a topic as keyed JSON records.

Each write has a caller-supplied ``batch_id``. Retrying a batch is a no-op, and reusing a batch id
with different rows is an error. ``partitions`` is only needed to create a multi-partition topic.

Records with the same key go to the same topic partition, ordered by offset. Rows are split into
contiguous chunks before encoding, so a partition with a hot key is still written by many tasks
in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.keys import key_bytes
from reeltally.functions.sql import lookup_int
from reeltally.functions.times import WIRE_TIME_PATTERN
from reeltally.operators import records as wire
from reeltally.operators.codec import encode_value
from reeltally.operators.pieces import (
    MAX_CHUNKS,
    CHUNK_COLUMN,
    Pieces,
    Sum,
    choose_chunk_count,
)
from reeltally.operators.salvage import repair_rejects
from reeltally.operators.selection import counted
from reeltally.sources.folders import Workspace
from reeltally.sources.outputs import STRETCH
from reeltally.sources.receipts import Receipt
from reeltally.sources.schemas import ARRIVAL_ORDER, POSITION, RECORD_COLUMNS, RECORDS
from reeltally.sources.topics import get_end_offsets, ensure_topic, write_topic

# File-based topics store lineage columns alongside each record.
PUBLISHED_RATINGS = f"{RECORDS}, seq BIGINT"
REKEYED_RECORDS = (
    f"{RECORDS}, source_partition_id BIGINT, source_offset BIGINT, source_key BINARY"
)
SALVAGED_RECORDS = f"{RECORDS}, repair STRING"

_SENT_COLUMNS = ("seq", "movie_id", "rating", "movie", "rated_at")


def send_ratings(
    ratings: DataFrame,
    destination: str,
    batch_id: int,
    time_pattern: str | None = WIRE_TIME_PATTERN,
    partitions: int | None = None,
    seq_as_offset: bool = False,
) -> None:
    """Publish all ratings in ``seq`` order, continuing from each partition's end offset.

    With ``seq_as_offset``, ``seq`` is used as the offset, shifted up only if the topic's end offset
    already exceeds the smallest ``seq``.
    """
    ratings = ratings.select(*_SENT_COLUMNS)
    receipt = Receipt.of(ratings)
    partitioned = _assign_partitions(ratings, destination, partitions)
    if seq_as_offset:
        end_offsets = get_end_offsets(ratings.sparkSession, destination).values()
        min_seq = ratings.selectExpr("min(seq)").first()[0] if end_offsets else None
        with_offsets = _assign_offsets_from_seq(
            partitioned, 0 if min_seq is None else max(0, max(end_offsets) - min_seq)
        )
    else:
        with_offsets = _assign_next_offsets(
            partitioned, ["seq"], destination, receipt.rows
        )
    _write_records(
        wire.encode_ratings(with_offsets, time_pattern), destination, batch_id, receipt
    )


def send_sorted_ratings(
    ratings: DataFrame,
    destination: str,
    batch_id: int,
    time_pattern: str | None = WIRE_TIME_PATTERN,
    partitions: int | None = None,
) -> None:
    """Publish all ratings sorted by movie id (ascending, nulls last), breaking ties by ``seq``."""
    ratings = ratings.selectExpr(*_SENT_COLUMNS, "movie_id IS NULL AS no_id")
    receipt = Receipt.of(ratings)
    partitioned = _assign_partitions(ratings, destination, partitions)
    with_offsets = _assign_next_offsets(
        partitioned, ["no_id", "movie_id", "seq"], destination, receipt.rows
    )
    _write_records(
        wire.encode_ratings(with_offsets, time_pattern), destination, batch_id, receipt
    )


def send_totals(
    totals: DataFrame, destination: str, batch_id: int, partitions: int | None = None
) -> None:
    """Publish one record for each movie's totals."""
    with Workspace(totals.sparkSession) as workspace:
        totals = workspace.store(totals)
        # Round sums for the receipt: a retry may add in another order, changing the low-order bits.
        rounded = totals.selectExpr(
            "movie_id", "rating_count", "FLOAT(rating_sum) s", "movie_name"
        )
        receipt = Receipt.of(rounded)
        partitioned = _assign_partitions(totals, destination, partitions)
        with_offsets = _assign_next_offsets(
            partitioned, ["movie_id"], destination, receipt.rows
        )
        _write_records(wire.encode_totals(with_offsets), destination, batch_id, receipt)


def send_updates(updates: DataFrame, destination: str, batch_id: int) -> None:
    """Publish a stream's updated totals, using the triggering rating's ``seq`` as the offset."""
    receipt = Receipt.of(updates.select("seq", "movie_id", "rating"))
    with_offsets = _assign_offsets_from_seq(
        _assign_partitions(updates, destination, None), 0
    )
    _write_records(wire.encode_totals(with_offsets), destination, batch_id, receipt)


def send_typed(
    df: DataFrame, destination: str, batch_id: int, time_pattern: str | None = None
) -> None:
    """Publish ingested rows of any schema at their original partitions and offsets.

    Timestamps are encoded as epoch milliseconds by default.
    """
    value_expr = encode_value("payload", df.schema["payload"].dataType, time_pattern)
    records = df.selectExpr(
        *ARRIVAL_ORDER,
        f"{key_bytes('key_id')} AS record_key",
        f"{value_expr} AS record_value",
    )
    _write_preserving_offsets(records, destination, batch_id)


def send_rekeyed(
    records: DataFrame, destination: str, batch_id: int, partitions: int | None = None
) -> None:
    """Republish records that have a movie id and a rating, keyed and partitioned by movie id."""
    spark = records.sparkSession
    with Workspace(spark) as workspace:
        valid_records = counted(wire.decode_ratings(records)).select(
            *RECORD_COLUMNS, "movie_id"
        )
        valid_records = workspace.store(valid_records)
        rekeyed = wire.rekey(
            valid_records, ensure_topic(spark, destination, partitions)
        )
        rekeyed = _shift_by_end_offsets(rekeyed, destination).orderBy(*ARRIVAL_ORDER)
        write_topic(rekeyed, destination, batch_id, Receipt.of(valid_records))


def send_salvaged(rejects: DataFrame, destination: str, batch_id: int) -> None:
    """Repair rejects where possible and publish them at their original offsets for re-ingestion."""
    _write_preserving_offsets(repair_rejects(rejects), destination, batch_id)


def _assign_partitions(
    df: DataFrame, destination: str, partitions: int | None
) -> DataFrame:
    num_partitions = ensure_topic(df.sparkSession, destination, partitions)
    partition_expr = (
        wire.partition_id_sql("movie_id", num_partitions)
        if num_partitions > 1
        else "0L"
    )
    return df.selectExpr(
        "*", f"{partition_expr} AS partition_id", "now() AS appended_at"
    )


def _assign_offsets_from_seq(df: DataFrame, shift: int) -> DataFrame:
    return df.withColumn("record_offset", F.col("seq") + shift).orderBy(*POSITION)


def _assign_next_offsets(
    df: DataFrame, order_by: Sequence[str], destination: str, size: int
) -> DataFrame:
    """Assign each row a chunk id and the next consecutive offset in its topic partition."""
    num_chunks = choose_chunk_count(df.sparkSession, size)
    chunks = Pieces.plan(df, ["partition_id"], order_by, num_chunks, size)
    with_offsets = chunks.running(chunks.label(df), place=Sum("1L")).selectExpr(
        *df.columns,
        "place - 1 AS record_offset",
        f"partition_id * {MAX_CHUNKS} + {CHUNK_COLUMN} AS {STRETCH}",
    )
    return _shift_by_end_offsets(with_offsets, destination).sortWithinPartitions(
        STRETCH, "record_offset"
    )


def _shift_by_end_offsets(records: DataFrame, destination: str) -> DataFrame:
    end_offset = lookup_int(
        "partition_id", get_end_offsets(records.sparkSession, destination)
    )
    return records.withColumn(
        "record_offset", F.expr(f"record_offset + coalesce({end_offset}, 0)")
    )


def _write_records(
    encoded: DataFrame, destination: str, batch_id: int, receipt: Receipt
) -> None:
    extra_columns = (name for name in ("seq", STRETCH) if name in encoded.columns)
    write_topic(
        encoded.select(*RECORD_COLUMNS, *extra_columns), destination, batch_id, receipt
    )


def _write_preserving_offsets(
    records: DataFrame, destination: str, batch_id: int
) -> None:
    with Workspace(records.sparkSession) as workspace:
        records = workspace.store(records)
        write_topic(
            records.orderBy(*ARRIVAL_ORDER), destination, batch_id, Receipt.of(records)
        )
