"""Many-to-one lookup joins that handle large or skewed inputs on either side."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.pieces import CHUNK_COLUMN, Pieces
from reeltally.sources.folders import Workspace
from reeltally.sources.tables import estimated_bytes

# Tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Spark config key for the minimum size at which a stored table is pre-filtered before a join.
MIN_BYTES_SETTING = "spark.reeltally.minNarrowedBytes"
_MIN_BYTES = 64 * 1024 * 1024


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join to a lookup table of any size, splitting hot keys by ``salt_cols``."""
    chunk_plan = Pieces.plan(df, join_keys, salt_cols)
    return chunk_plan.join(chunk_plan.label(df), lookup_df, how).drop(CHUNK_COLUMN)


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Use a broadcast join if the lookup table has few rows, otherwise a salted join.

    ``lookup_df`` should be materialized and have only fixed-width columns.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_cols, how)


def with_partition_metadata(
    records: DataFrame, partition_metadata: DataFrame
) -> DataFrame:
    """Left join each record to the stored offsets and timestamps for its partition."""
    return size_aware_join(
        records, partition_metadata, ["partition_id"], ["record_offset"], "left"
    )


class BatchKeyFilter:
    """Pre-filter stored tables to the keys present in a batch.

    A batch often touches few of a large table's keys, yet a left join would shuffle the whole
    table. With this filter, the table is only scanned. Filtering is skipped if the table is small
    or there are too many keys to broadcast, so the downstream join must not rely on it.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        workspace: Workspace,
        keys: Sequence[str] = ("movie_id",),
    ):
        self._rows = batch_df
        self._workspace = workspace
        self._keys = list(keys)

    def __call__(self, table: DataFrame) -> DataFrame:
        min_bytes = int(
            self._workspace.spark.conf.get(MIN_BYTES_SETTING, str(_MIN_BYTES))
        )
        if estimated_bytes(table) < min_bytes or self._few_keys is None:
            return table
        return table.join(F.broadcast(self._few_keys), self._keys, "left_semi")

    @cached_property
    def _few_keys(self) -> DataFrame | None:
        distinct_keys = self._workspace.store(self._rows.select(*self._keys).distinct())
        return distinct_keys if distinct_keys.count() <= MAX_BROADCAST_ROWS else None
