"""Event time assignment: use a row's timestamp, falling back to its source's running maximum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    has_ambiguous_hour,
    is_valid_event_time,
    add_seconds,
    utc_day,
)
from reeltally.operators.joins import size_aware_join, with_partition_metadata
from reeltally.operators.pieces import CHUNK_COLUMN, Max, Pieces, running
from reeltally.operators.selection import counted
from reeltally.sources.folders import Materializer, store

# A block is 1,024 consecutive positions.
_BLOCK_BITS = 10


def with_event_time(
    df: DataFrame,
    source_keys: Sequence[str],
    order: Sequence[str],
    time_expr: str = "rated_at",
    prior_max_expr: str = "NULL",
    materialize: Materializer = store,
    size: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Add ``event_time`` and drop rows where it is still null or falls before 1970.

    ``time_expr`` is a SQL expression for a row's own timestamp, and ``prior_max_expr`` for its
    source's maximum timestamp before these rows. The ordered scan outputs only the few rows with a
    missing timestamp. These go to ``materialize``, so the result is as cheap to reread as ``df``.

    Set ``dense`` when ``order`` is a single integer column with few gaps, such as an offset. The
    result is the same, but the scan skips rows that cannot supply a fallback timestamp.
    """
    timestamped_df = df.withColumn("event_time", F.expr(time_expr))
    # Rows with a timestamp only feed the running maximum, so avoid shuffling their other columns.
    projected_df = timestamped_df.selectExpr(
        *source_keys,
        *order,
        "event_time",
        "IF(event_time IS NULL, struct(*), NULL) AS untimed",
    )
    if dense:
        scanned_df = _scan_block_max_times(
            projected_df, source_keys, *order, materialize
        )
    else:
        chunk_plan = Pieces.plan(projected_df, source_keys, order, size=size)
        scanned_df = chunk_plan.running(
            chunk_plan.label(projected_df), highest=Max("event_time")
        )
    missing_time_df = scanned_df.filter("untimed IS NOT NULL")
    fallback_time = F.expr(f"greatest(highest, {prior_max_expr})")
    filled_structs = missing_time_df.select(
        F.col("untimed").withField("event_time", fallback_time).alias("filled")
    )
    filled_df = materialize(filled_structs.select("filled.*"))
    return timestamped_df.unionByName(filled_df).filter(
        is_valid_event_time("event_time")
    )


def _scan_block_max_times(
    df: DataFrame,
    source_keys: Sequence[str],
    position_col: str,
    materialize: Materializer,
) -> DataFrame:
    """Return rows that need or may supply a fallback time, with the running maximum as ``highest``.

    Each earlier block of positions contributes a single summary row. Within a block, a timestamp
    matters only if it exceeds the earlier blocks' maximum and precedes a row without a timestamp.
    """
    block_keys = [*source_keys, "_block"]
    with_block_df = df.selectExpr(
        "*", f"shiftright({position_col}, {_BLOCK_BITS}) AS _block"
    )
    last_untimed_expr = (
        f"max(IF(event_time IS NULL, {position_col}, NULL)) AS _last_untimed"
    )
    block_stats = materialize(
        aggregate(
            with_block_df, block_keys, "max(event_time) AS _top", last_untimed_expr
        )
    )
    running_max_df = running(
        block_stats, source_keys, ["_block"], _earlier=Max("_top", exclusive=True)
    )
    blocks_to_fill = materialize(
        running_max_df.filter("_last_untimed IS NOT NULL").drop("_top")
    )
    candidates = size_aware_join(
        with_block_df, blocks_to_fill, block_keys, [position_col], "inner"
    ).filter(
        f"{position_col} <= _last_untimed AND (event_time <= _earlier) IS NOT TRUE"
    )
    window_spec = f"PARTITION BY {', '.join(block_keys)} ORDER BY {position_col} ROWS UNBOUNDED PRECEDING"
    return candidates.selectExpr(
        "*", f"greatest(_earlier, max(event_time) OVER ({window_spec})) AS highest"
    )


def with_partition_time(
    records: DataFrame,
    time_expr: str,
    prior_max_expr: str = "NULL",
    size: int | None = None,
) -> DataFrame:
    """Add ``partition_time``, the max of ``prior_max_expr`` and ``time_expr`` at lower offsets."""
    chunk_plan = Pieces.plan(records, ["partition_id"], ["record_offset"], size=size)
    scanned_df = chunk_plan.running(
        chunk_plan.label(records), partition_time=Max(time_expr, exclusive=True)
    )
    max_time = F.expr(f"greatest(partition_time, {prior_max_expr})")
    return scanned_df.withColumn("partition_time", max_time).drop(CHUNK_COLUMN)


def filter_accepted_ratings(ratings: DataFrame) -> DataFrame:
    """Return the typed ratings that pass the ``counted`` filter and have an event time.

    Excluded rows still contribute their timestamps to the running maximum.
    """
    df = ratings.select("seq", "movie_id", "rating", "rated_at")
    return counted(with_event_time(df, [], ["seq"])).drop("rated_at")


def find_first_timestamp_offsets(decoded_df: DataFrame) -> DataFrame:
    """Return the offsets of the first non-null and first valid timestamps in each partition."""
    timestamped_df = decoded_df.filter("rated_at IS NOT NULL").selectExpr(
        "partition_id",
        "record_offset AS first_timed_offset",
        f"IF({is_valid_event_time('rated_at')}, record_offset, NULL) AS first_valid_offset",
    )
    return aggregate(
        timestamped_df,
        ["partition_id"],
        "min(first_timed_offset) AS first_timed_offset",
        "min(first_valid_offset) AS first_valid_offset",
    )


def with_outcome(decoded_df: DataFrame, timestamp_offsets: DataFrame) -> DataFrame:
    """Add each record's ``outcome``: ``accepted``, or the first matching rejection reason.

    A fallback timestamp is valid if and only if a valid timestamp exists at a lower offset. Given
    stored ``timestamp_offsets`` that cover these records, classification therefore needs no sort.
    """
    outcome_expr = f"""CASE
        WHEN problem IS NOT NULL THEN 'malformed'
        WHEN NOT well_formed THEN 'empty'
        WHEN rated_at IS NULL AND (first_timed_offset < record_offset) IS NOT TRUE THEN 'no_time'
        WHEN NOT coalesce({is_valid_event_time("rated_at")}, first_valid_offset < record_offset, false)
            THEN 'negative_time'
        WHEN movie_id IS NULL THEN 'no_movie_id'
        WHEN rating IS NULL THEN 'no_rating'
        ELSE 'accepted' END AS outcome"""
    return with_partition_metadata(decoded_df, timestamp_offsets).selectExpr(
        *decoded_df.columns, outcome_expr
    )


def plausible_sender_time(
    max_delay_seconds: int = SECONDS_PER_DAY, arrival_col: str = "received_at"
) -> str:
    """Return SQL for ``rated_at``, or null if it is after the arrival time or too far before it."""
    lower_bound = add_seconds(arrival_col, -max_delay_seconds)
    return (
        f"IF(rated_at >= {lower_bound} AND rated_at <= {arrival_col}, rated_at, NULL)"
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add the current timestamp as ``processed_at``.

    A streaming query checkpoints this value per micro-batch, so it is stable across retries.
    """
    return df.withColumn("processed_at", F.current_timestamp())


def repair_12_hour_times(
    decoded_df: DataFrame, max_clock_skew_seconds: int = 300
) -> DataFrame:
    """Shift ambiguous 12-hour timestamps to PM where the record's append time allows it.

    ``max_clock_skew_seconds`` is how far a producer's clock may run ahead of the topic's.
    """
    pm_time = add_seconds("rated_at", 12 * SECONDS_PER_HOUR)
    upper_bound = add_seconds("appended_at", max_clock_skew_seconds)
    return decoded_df.filter("rated_at IS NOT NULL").selectExpr(
        "partition_id",
        "record_offset",
        "rated_at",
        f"{pm_time} <= {upper_bound} AND {has_ambiguous_hour('time_text')} AS shifted",
        f"IF(shifted, {pm_time}, rated_at) AS repaired_at",
    )


def profile_event_lateness(ratings: DataFrame) -> DataFrame:
    """Count rows per arrival day, bucketed by their lag behind the running maximum timestamp."""
    df = ratings.selectExpr(
        "seq", "rated_at", f"{utc_day('received_at')} AS arrival_day"
    )
    lag_df = running(df, [], ["seq"], highest=Max("rated_at")).selectExpr(
        "*", "(unix_micros(highest) - unix_micros(rated_at)) / 1e6 AS lag_seconds"
    )
    bucket_expr = f"""CASE
        WHEN rated_at IS NULL THEN 'no_time'
        WHEN NOT {is_valid_event_time("rated_at")} THEN 'before_1970'
        WHEN lag_seconds = 0 THEN 'in_order'
        WHEN lag_seconds < 20 THEN 'under_20s'
        WHEN lag_seconds < {SECONDS_PER_HOUR} THEN 'under_1h'
        WHEN lag_seconds < {SECONDS_PER_DAY} THEN 'under_24h'
        ELSE '24h_or_more' END AS lag_band"""
    return aggregate(
        lag_df, ["arrival_day", bucket_expr], "count(*) AS row_count"
    ).selectExpr(
        "*", "row_count / sum(row_count) OVER (PARTITION BY arrival_day) AS day_share"
    )
