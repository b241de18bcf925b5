"""Skew-resistant window aggregations and joins based on range partitioning.

A window partitioned by key sends all of a key's rows to one task, and an unpartitioned window does
the same with the whole table. ``Pieces`` instead splits rows into chunks by key and sort order,
using sampled range boundaries. A hot key spans many chunks of similar size, while nearly every
other key stays in one. Windows run per key and chunk, and each result is then combined with the
aggregate of the preceding chunks. Sampling affects only the distribution of work, never the output.
"""

import json
import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reeltally.functions.sql import aggregate, identifier
from reeltally.sources.folders import store

CHUNK_COLUMN = "_piece"

# Spark config key for the minimum chunk size that justifies a separate task.
MIN_ROWS_SETTING = "spark.reeltally.minPieceRows"
_MIN_ROWS = 10_000
_MAX_ROWS = 2_000_000
_CHUNKS_PER_CORE = 4
_MIN_TASK_ROWS = 100_000
# Keys already distribute work, so skew detection pays off only above this many minimum-size chunks.
_KEYED_BREAK_EVEN = 25

# These two limits bound the size of the sample, the boundary list and every broadcast here.
MAX_CHUNKS = 65_536
_SAMPLES_PER_CHUNK = 20
# Longer boundary lists use a scalar subquery, because large literals slow down query planning.
_MAX_INLINE_BOUNDARIES = 256

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate of a SQL expression. ``exclusive`` omits the current row."""

    value: str
    exclusive: bool = False

    @abstractmethod
    def in_order(self, value: str) -> str:
        """Return the SQL window function applied to ``value``."""

    def of_piece(self, order: str) -> str:
        """Return SQL that aggregates a whole chunk without requiring sorted input."""
        return self.in_order(self.value)

    @abstractmethod
    def combine(self, earlier: str, later: str) -> str:
        """Return SQL that merges consecutive partial aggregates. Either may be null if empty."""


class Sum(RunningAggregate):
    """Running sum."""

    def in_order(self, value):
        return f"sum({value})"

    def combine(self, earlier, later):
        return f"coalesce({earlier} + {later}, {earlier}, {later})"


class Max(RunningAggregate):
    """Running maximum."""

    def in_order(self, value):
        return f"max({value})"

    def combine(self, earlier, later):
        return f"greatest({earlier}, {later})"


class Min(RunningAggregate):
    """Running minimum."""

    def in_order(self, value):
        return f"min({value})"

    def combine(self, earlier, later):
        return f"least({earlier}, {later})"


class Last(RunningAggregate):
    """Last non-null value. With ``exclusive``, acts as a ``lag`` that ignores nulls."""

    def in_order(self, value):
        return f"last({value}, true)"

    def of_piece(self, order):
        return f"max_by({self.value}, struct({order})) FILTER (WHERE {self.value} IS NOT NULL)"

    def combine(self, earlier, later):
        return f"coalesce({later}, {earlier})"


@dataclass(frozen=True)
class Pieces:
    """Range boundaries that split rows, sorted by ``keys`` and then ``order``, into chunks.

    Keys must be non-null. ``order`` should be unique within a key, as ties cannot span chunks.
    """

    spark: SparkSession
    keys: tuple[str, ...]
    order: tuple[str, ...]
    position_type: StructType
    cuts: tuple[dict, ...]
    tasks: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
        size: int | None = None,
    ) -> "Pieces":
        """Compute boundaries for ``count`` chunks, by default based on row count and parallelism.

        Eagerly counts ``df``, unless ``size`` gives its row count, and samples it. The boundaries
        can be reused for any DataFrame with a similar distribution.
        """
        sort_keys = df.selectExpr(*map(identifier, (*keys, *order)))
        spark = df.sparkSession
        size = sort_keys.count() if size is None else size
        count = min(
            count or choose_chunk_count(spark, size, bool(keys)), size, MAX_CHUNKS
        )
        bounds = _sample_range_bounds(sort_keys, size, count) if count > 1 else []
        if keys:
            # A key with only one boundary landed on it by chance and is not a hot key.
            bounds_per_key = Counter(map(itemgetter(*keys), bounds))
            bounds = [
                bound
                for bound in bounds
                if bounds_per_key[itemgetter(*keys)(bound)] > 1
            ]
        num_tasks = min(count, size // _MIN_TASK_ROWS)
        return cls(
            spark, tuple(keys), tuple(order), sort_keys.schema, tuple(bounds), num_tasks
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK_COLUMN``, which is 0 for a key's first chunk and increases for later ones."""
        if not self.cuts:
            return df.withColumn(CHUNK_COLUMN, F.lit(0))
        sort_key = F.struct(*map(identifier, self.keys + self.order))
        chunked = df.withColumns({"_position": sort_key, CHUNK_COLUMN: F.lit(0)})
        # Binary search for the last boundary at or before the row, unrolled to stay in codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            bound = F.get(self._cut_array, F.expr(f"{CHUNK_COLUMN} + {(1 << bit) - 1}"))
            chunk_id = F.when(bound <= F.expr("_position"), 1 << bit).otherwise(
                0
            ) + F.expr(CHUNK_COLUMN)
            if bit and bit % 5 == 0:
                # The optimizer expands chained steps exponentially. A generator acts as a barrier.
                chunk_id = F.explode(F.array(chunk_id))
            chunked = chunked.withColumn(CHUNK_COLUMN, chunk_id)
        for key in self.keys:
            same_key = F.get(self._cut_array, F.expr(f"{CHUNK_COLUMN} - 1"))[
                key
            ] == F.expr(identifier(key))
            chunked = chunked.withColumn(
                CHUNK_COLUMN, F.when(same_key, F.expr(CHUNK_COLUMN)).otherwise(0)
            )
        return chunked.drop("_position")

    def running(
        self,
        chunked: DataFrame,
        upstream: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add a per-key running aggregate column to ``chunked`` for each keyword argument.

        Chunk-level aggregates need a separate pass. If ``chunked`` is expensive to recompute, pass
        the same rows from an earlier step, with all required columns, as ``upstream``.
        """
        partition_cols = [*self.keys, CHUNK_COLUMN]
        window_spec = (
            f"PARTITION BY {_listed(partition_cols)} ORDER BY {_listed(self.order)}"
        )
        partial_cols = {
            name: F.expr(
                f"{agg.in_order(agg.value)} OVER ({window_spec} {_window_frame_sql(agg.exclusive)})"
            )
            for name, agg in aggregates.items()
        }
        if not self.cuts:
            return chunked.withColumns(partial_cols)
        merged_cols = {
            name: F.expr(agg.combine(f"_before_{name}", name))
            for name, agg in aggregates.items()
        }
        prefix_aggs = self._carries(
            chunked if upstream is None else self.label(upstream), aggregates
        )
        joined = (
            self.gather(chunked)
            .withColumns(partial_cols)
            .join(F.broadcast(prefix_aggs), partition_cols, "left")
        )
        return joined.withColumns(merged_cols).drop(
            *(f"_before_{name}" for name in aggregates)
        )

    def join(
        self, chunked: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join to a lookup table with one row per key, using the chunk id as the salt."""
        salted_lookup = lookup.withColumn(CHUNK_COLUMN, F.lit(0))
        if self.cuts:
            hot_key_replicas = lookup.join(
                F.broadcast(self._cut_rows()), list(self.keys)
            )
            salted_lookup = salted_lookup.unionByName(hot_key_replicas)
        return chunked.join(salted_lookup, [*self.keys, CHUNK_COLUMN], how)

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key spans multiple chunks."""
        if not self.keys:
            return df
        return df.join(F.broadcast(self._cut_rows()), list(self.keys), "left_semi")

    def of_whole_keys(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has a single chunk."""
        return df.join(F.broadcast(self._cut_rows()), list(self.keys), "left_anti")

    def gather(self, chunked: DataFrame) -> DataFrame:
        """Repartition by key and chunk, and sort within partitions ahead of a window function."""
        partition_cols = [*self.keys, CHUNK_COLUMN]
        shuffle_partitions = int(
            chunked.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_count_args = [self.tasks] if self.tasks > shuffle_partitions else []
        # Spark's fast prefix sort uses only the first column, which is constant in a hot chunk.
        # Presorting by the order columns makes the second sort cheap and halves the total cost.
        return chunked.repartition(
            *partition_count_args, *partition_cols
        ).sortWithinPartitions(*self.order)

    def _carries(
        self, chunked: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute prefix aggregates for each chunk of a hot key (at most two rows per boundary)."""
        order_by = _listed(self.order)
        group_cols = [*map(identifier, self.keys), CHUNK_COLUMN]
        chunk_aggs = aggregate(
            self.of_cut_keys(chunked),
            group_cols,
            *(
                f"{agg.of_piece(order_by)} AS {name}"
                for name, agg in aggregates.items()
            ),
        )
        partition_by = f"PARTITION BY {_listed(self.keys)}" if self.keys else ""
        window_spec = f"{partition_by} ORDER BY {CHUNK_COLUMN} {_window_frame_sql(exclusive=True)}"
        return chunk_aggs.selectExpr(
            *group_cols,
            *(
                f"{agg.in_order(name)} OVER ({window_spec}) AS _before_{name}"
                for name, agg in aggregates.items()
            ),
        )

    @cached_property
    def _cut_array(self) -> Column:
        array_type = ArrayType(self.position_type)
        bounds = F.from_json(F.lit(json.dumps(self.cuts)), array_type, _JSON_OPTIONS)
        if len(self.cuts) <= _MAX_INLINE_BOUNDARIES:
            return bounds
        return store(self.spark.sql("SELECT 1").select(bounds.alias("cuts"))).scalar()

    def _cut_rows(self) -> DataFrame:
        """Return each boundary's key columns and the id of the chunk that it starts."""
        bounds = self.spark.sql("SELECT 1").select(F.posexplode(self._cut_array))
        key_exprs = (f"col.{identifier(key)}" for key in self.keys)
        return bounds.selectExpr(*key_exprs, f"pos + 1 AS {CHUNK_COLUMN}")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, or over all rows if there are no keys.

    ``df`` is shuffled once but scanned several times, so it should be materialized or cached.
    """
    chunks = Pieces.plan(df, keys, order)
    return chunks.running(chunks.label(df), **aggregates).drop(CHUNK_COLUMN)


def choose_chunk_count(spark: SparkSession, size: int, keyed: bool = False) -> int:
    """Choose a chunk count for ``size`` rows. Small keyed inputs are not split."""
    max_useful_chunks = size // int(spark.conf.get(MIN_ROWS_SETTING, str(_MIN_ROWS)))
    if keyed and max_useful_chunks <= _KEYED_BREAK_EVEN:
        return 1
    target_chunks = _CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(min(max_useful_chunks, target_chunks), math.ceil(size / _MAX_ROWS))


def _sample_range_bounds(sort_keys: DataFrame, size: int, count: int) -> list[dict]:
    sample_size = max(count * _SAMPLES_PER_CHUNK, 1000)
    sample = sort_keys.sample(min(1.0, sample_size / size), seed=0)
    # In practice the sample never reaches twice its target size. The limit bounds it and collects
    # it into one partition within the same Spark job.
    sample = sample.orderBy(*map(identifier, sort_keys.columns)).limit(2 * sample_size)
    sorted_sample = sample.selectExpr("sort_array(collect_list(struct(*))) AS sample")
    nth_quantile = f"get(sample, CAST(n * size(sample) DIV {count} AS INT))"
    bounds = F.expr(
        f"array_compact(transform(sequence(1L, {count - 1}L), n -> {nth_quantile}))"
    )
    return json.loads(sorted_sample.select(F.to_json(bounds, _JSON_OPTIONS)).first()[0])


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(map(identifier, columns))


def _window_frame_sql(exclusive: bool) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if exclusive else 'CURRENT ROW'}"
