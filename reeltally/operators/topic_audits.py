"""Raw topic audits for dropped records, strict-mode failures, offset gaps, skew and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.functions.times import millis_between, utc_day
from reeltally.operators.event_time import find_first_timestamp_offsets, with_outcome
from reeltally.operators.joins import size_aware_join, with_partition_metadata
from reeltally.operators.pieces import Min, running
from reeltally.operators.records import decode_ratings, partition_id_sql
from reeltally.operators.selection import counted
from reeltally.sources.folders import Materializer, store
from reeltally.sources.schemas import ARRIVAL_ORDER, POSITION

VALUE_DIGEST = "unhex(sha2(record_value, 256))"


def classify_records(records: DataFrame) -> DataFrame:
    """Return each record's position, rating and ``outcome``. Values are decoded once, eagerly."""
    return classify_decoded_records(decode_ratings(records), store)


def classify_decoded_records(
    decoded: DataFrame, materialize: Materializer
) -> DataFrame:
    """Like ``classify_records``, for decoded input. ``materialize`` persists reused DataFrames."""
    columns = (
        *ARRIVAL_ORDER,
        "well_formed",
        "problem",
        "movie_id",
        "rating",
        "rated_at",
    )
    decoded = materialize(decoded.select(*columns))
    return with_outcome(decoded, materialize(find_first_timestamp_offsets(decoded)))


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count records by partition, arrival day and outcome."""
    day = f"{utc_day('appended_at')} AS arrival_day"
    return aggregate(
        classified, ["partition_id", day, "outcome"], "count(*) AS record_count"
    )


def find_first_failures(classified: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find each partition's first strict-mode failure and count the records it would block."""
    candidates = aggregate(
        classified.filter("outcome IN ('malformed', 'accepted')"),
        ["partition_id", "outcome", "movie_id"],
        "count(*) AS records",
        "min(record_offset) AS first_offset",
    )
    # Malformed records have a null movie id, so the anti join retains them too.
    failures = aggregate(
        candidates.join(catalogue, "movie_id", "left_anti"),
        ["partition_id"],
        "sum(records) AS fatal_count",
        "min(first_offset) AS stop_offset",
        "min_by(outcome = 'malformed', first_offset) AS stops_at_malformed",
    )
    return aggregate(
        with_partition_metadata(classified, store(failures)),
        ["partition_id"],
        "count(*) AS record_count",
        "coalesce(max(fatal_count), 0) AS fatal_count",
        "max(stop_offset) AS stop_offset",
        """CASE max(stops_at_malformed) WHEN true THEN 'malformed' WHEN false THEN 'unlisted_movie'
            END AS stop_reason""",
        "count_if(record_offset >= stop_offset) AS blocked_count",
    )


def profile_partitions(records: DataFrame) -> DataFrame:
    """Report each partition's size, offset gaps and most frequent key."""
    key_stats = aggregate(
        records,
        ["partition_id", "record_key"],
        "count(*) AS records",
        "min(record_offset) AS lowest",
        "max(record_offset) AS highest",
        "sum(coalesce(length(record_value), 0)) AS bytes",
    )
    partition_stats = aggregate(
        key_stats,
        ["partition_id"],
        "sum(records) AS record_count",
        "min(lowest) AS first_offset",
        "max(highest) AS last_offset",
        "sum(bytes) AS value_bytes",
        """min(struct(-records AS negated, hex(record_key) AS hex))
            FILTER (WHERE record_key IS NOT NULL) AS top""",
    )
    return partition_stats.join(_count_offset_runs(records), "partition_id").selectExpr(
        "partition_id",
        "record_count",
        "first_offset",
        "last_offset",
        "runs - 1 AS gap_count",
        "last_offset - first_offset - (record_count - 1) AS missing_offsets",
        "value_bytes",
        "top.hex AS top_key_hex",
        "coalesce(-top.negated, 0) AS top_key_count",
    )


def estimate_partition_skew(
    decoded: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Compute the largest partition's size for each partition count when keying by movie id.

    ``hottest_movie_share`` is a lower bound on that partition's share at any partition count.
    """
    movie_counts = aggregate(counted(decoded), ["movie_id"], "count(*) AS records")
    stack_args = ", ".join(
        f"{n}L, {partition_id_sql('movie_id', n)}" for n in partition_counts
    )
    assignments = movie_counts.selectExpr(
        "records",
        f"stack({len(partition_counts)}, {stack_args}) AS (partition_count, home)",
    )
    partition_sizes = aggregate(
        assignments,
        ["partition_count", "home"],
        "sum(records) AS load",
        "max(records) AS hottest",
    )
    return aggregate(
        partition_sizes,
        ["partition_count"],
        "count(*) AS used_partitions",
        "max(load) AS fullest_count",
        "max(load) / sum(load) AS fullest_share",
        "max(hottest) / sum(load) AS hottest_movie_share",
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Find ratings with byte-identical values, each with the position of the first occurrence.

    Only records with a movie id, rating and event time are considered. A cheap hash prefilters
    the topic so that only candidate duplicates are decoded.
    """
    hashed = records.filter("record_value IS NOT NULL").selectExpr(
        "*", "xxhash64(record_value) AS value_hash"
    )
    duplicate_hashes = store(
        hashed.groupBy("value_hash").count().filter("count > 1").drop("count")
    )
    candidates = size_aware_join(
        hashed, duplicate_hashes, ["value_hash"], POSITION, "left_semi"
    )
    complete = counted(decode_ratings(candidates)).filter("rated_at IS NOT NULL")
    digests = store(
        complete.selectExpr(*ARRIVAL_ORDER, "movie_id", f"{VALUE_DIGEST} AS digest")
    )
    first_seen = Min(f"struct({', '.join(ARRIVAL_ORDER)})", exclusive=True)
    duplicates = running(
        digests, ["digest"], ARRIVAL_ORDER, original=first_seen
    ).filter("original IS NOT NULL")
    return duplicates.selectExpr(
        *POSITION,
        "movie_id",
        "original.partition_id AS first_partition_id",
        "original.record_offset AS first_offset",
        f"{millis_between('original.appended_at', 'appended_at')} AS gap_millis",
    )


def _count_offset_runs(records: DataFrame) -> DataFrame:
    """Count each partition's runs of consecutive offsets without sorting them.

    Each record sets the bit for its offset in one bitmap and for offset + 1 in another, packed
    into 64-bit words. A run starts wherever a bit is set in the first bitmap but not the second.
    """
    offset_bits = records.selectExpr(
        "partition_id",
        "stack(2, record_offset, true, try_add(record_offset, 1), false) AS (marked, is_own)",
    ).selectExpr("*", "shiftleft(1L, CAST(marked & 63 AS INT)) AS bit")
    bitmaps = aggregate(
        offset_bits,
        ["partition_id", "shiftright(marked, 6) AS word"],
        "bit_or(IF(is_own, bit, 0)) AS present",
        "bit_or(IF(is_own, 0, bit)) AS successors",
    )
    return aggregate(
        bitmaps, ["partition_id"], "sum(bit_count(present & ~successors)) AS runs"
    )
