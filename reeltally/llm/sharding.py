"""Size-bounded sharding using extendible hashing.

Each document's address is a hash of its id, and a bucket holds the addresses that share a bit
prefix. Starting from a single bucket, only buckets over the byte limit are split, on their next
bit. As the corpus grows, shards within the limit therefore keep their names and documents, and the
shard directory is enough to look up the shard for an id.

A bucket is encoded as an integer: a leading 1 bit, then its prefix. Its parent is ``bucket // 2``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate, identifier
from reeltally.llm.corpus import TEXT, ScratchWorkspace, materialize_result
from reeltally.operators.joins import MAX_BROADCAST_ROWS
from reeltally.sources.folders import write_parquet

SHARD_BYTES = 32 * 1024 * 1024

_ADDRESS_BITS = 62
_HASH = f"IF(doc_id IS NULL, xxhash64({TEXT}), xxhash64(doc_id))"
_ADDRESS = f"shiftrightunsigned({_HASH}, {64 - _ADDRESS_BITS}) | {1 << _ADDRESS_BITS}L AS address"
# Extra tree levels to resolve in one pass, beyond the depth implied by the total size.
_LEVELS_AHEAD = 4


def plan_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the shard directory, with one row per non-empty shard.

    Each row has the ``shard`` name (``b`` plus its bit prefix), the ``bucket``, its ``depth`` in
    bits, ``shard_rows``, and ``shard_bytes``, the UTF-8 size of its texts. Null text counts as 0.

    Texts are never split. Rows with the same id, or with a null id and the same text, are
    colocated. If they exceed the limit on their own, they get a dedicated shard flagged as
    ``oversized``. Empty input produces no shards. Only addresses and sizes are shuffled.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    needs_split = f"shard_bytes > {max_bytes} AND lowest != highest"
    with ScratchWorkspace(documents.sparkSession) as scratch:
        pending_df = scratch.store(
            documents.selectExpr(_ADDRESS, f"octet_length({TEXT}) AS bytes")
        )
        total_bytes = pending_df.selectExpr("coalesce(sum(bytes), 0)").first()[0]
        min_depth, max_depth = (
            0,
            (total_bytes // max_bytes).bit_length() + _LEVELS_AHEAD,
        )
        leaves = []
        while True:
            tree = scratch.store(
                _compute_bucket_sizes(pending_df, min_depth, max_depth)
            )
            child_buckets = tree.filter(needs_split).selectExpr(
                "explode(array(2 * bucket, 2 * bucket + 1))"
            )
            unsplit_buckets = tree.filter(f"NOT ({needs_split})")
            leaves += [
                unsplit_buckets.filter("depth = 0"),
                unsplit_buckets.join(child_buckets.toDF("bucket"), "bucket"),
            ]
            pending_buckets = tree.filter(f"depth = {max_depth} AND {needs_split}")
            if pending_buckets.isEmpty():
                break
            join_condition = F.expr(f"{_bucket_of('address', max_depth)} = bucket")
            pending_df = scratch.store(
                pending_df.join(pending_buckets, join_condition, "left_semi")
            )
            min_depth, max_depth = max_depth, min(
                max_depth + 2 * _LEVELS_AHEAD, _ADDRESS_BITS
            )
        shard_directory = reduce(DataFrame.unionByName, leaves).selectExpr(
            f"{_shard_name('bucket')} AS shard",
            "bucket",
            "depth",
            "shard_rows",
            "shard_bytes",
            f"shard_bytes > {max_bytes} AS oversized",
        )
        return materialize_result(shard_directory)


def assign_shards(documents: DataFrame, shard_directory: DataFrame) -> DataFrame:
    """Add each document's ``shard`` name, replacing any existing column of that name.

    The join key is the address prefix at the minimum shard depth, so each key has only a few
    candidate shards. Documents that match no shard get null.
    """
    shard_count, min_depth = shard_directory.selectExpr(
        "count(*)", "coalesce(min(depth), 0)"
    ).first()
    shards_by_prefix = aggregate(
        shard_directory,
        [f"shiftright(bucket, depth - {min_depth}) AS slot"],
        "collect_list(struct(bucket, depth)) AS shards",
    )
    if shard_count <= MAX_BROADCAST_ROWS:
        shards_by_prefix = F.broadcast(shards_by_prefix)
    df = documents.selectExpr("struct(*) AS document", _ADDRESS)
    df = df.join(
        shards_by_prefix, F.expr(f"{_bucket_of('address', min_depth)} = slot"), "left"
    )
    bucket_expr = f"get(filter(shards, s -> {_bucket_of('address', 's.depth')} = s.bucket), 0).bucket"
    passthrough_columns = (
        name for name in documents.columns if name.lower() != "shard"
    )
    column_exprs = (f"document.{identifier(name)}" for name in passthrough_columns)
    return df.selectExpr(*column_exprs, f"{_shard_name(bucket_expr)} AS shard")


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write all columns to a new path, with one Parquet file per ``shard=NAME`` partition.

    Returns the shard directory. See ``plan_shards`` for how ``max_bytes`` is applied.
    """
    shard_directory = plan_shards(documents, max_bytes)
    # Partition by bit prefix to get one task per shard. Hash collisions would cause skew.
    prefix_bits = shard_directory.count().bit_length()
    partition_id = F.expr(
        f"INT(conv(rpad(substr(shard, 2), {prefix_bits}, '0'), 2, 10))"
    )
    partitioned_df = assign_shards(documents, shard_directory).repartitionById(
        2**prefix_bits, partition_id
    )
    write_parquet(partitioned_df, path, ["shard"])
    return shard_directory


def _compute_bucket_sizes(
    document_sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Compute the size and address range of every bucket from ``min_depth`` to ``max_depth``."""
    deepest_buckets = aggregate(
        document_sizes,
        [f"{_bucket_of('address', max_depth)} AS bucket"],
        "count(*) AS shard_rows",
        "sum(bytes) AS shard_bytes",
        "min(address) AS lowest",
        "max(address) AS highest",
    )
    return aggregate(
        deepest_buckets.selectExpr(
            "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
        ),
        [f"{_bucket_of('lowest', 'depth')} AS bucket", "depth"],
        "sum(shard_rows) AS shard_rows",
        "sum(shard_bytes) AS shard_bytes",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )


def _bucket_of(address: str, depth: int | str) -> str:
    return f"shiftright({address}, {_ADDRESS_BITS} - {depth})"


def _shard_name(bucket: str) -> str:
    return f"concat('b', substr(bin({bucket}), 2))"
