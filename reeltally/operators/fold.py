"""Apply a user-defined step function to each key's rows in order.

A fold is inherently sequential, but a hot key must not end up in one task. Each hot key is split
into chunks that are folded in parallel from speculative start states and then merged. The merge
replays a chunk's first rows (its prefix) from the actual state. If that converges with the
speculative run, the run's end state is correct. Folds in which old values decay, such as damped and
smoothed scores, almost always converge. A chunk that does not is recomputed from its actual state,
which also serves as a better estimate for later chunks. The result is exact for any step function,
and no task has to hold more than one chunk of a key.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reeltally.functions.sql import identifier
from reeltally.operators.pieces import CHUNK_COLUMN, Pieces
from reeltally.sources.folders import Workspace

State = tuple
_ROWS_PER_BATCH = 1_000


def splice_if_equal(
    true: State, speculative: State, speculative_end: State
) -> State | None:
    """Return the speculative end state if the two runs have converged, otherwise None."""
    return speculative_end if true == speculative else None


@dataclass(frozen=True)
class Fold:
    """An order-dependent aggregate.

    The state is a tuple with the fields of the DDL ``schema``. ``step(state, value)`` returns the
    next state and must not mutate its input. ``splice(actual, speculative, speculative_end)`` takes
    the states of two runs at the same row, plus the speculative run's end state. It returns the
    actual end state, or None if that cannot be determined. A custom ``splice`` speeds up folds that
    track a count or a running maximum, since their states never become equal.

    For additive states such as a count and a sum, prefer ``combine(left, right)``, which merges the
    states of two consecutive row ranges that were each folded from ``initial``.
    """

    schema: str
    initial: State
    step: Callable[[State, Any], State]
    splice: Callable[[State, State, State], State | None] = splice_if_equal
    opening_rows: int = 2_000
    combine: Callable[[State, State], State] | None = None


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    fold: Fold,
    start: DataFrame | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return one row per key in ``df``, with the fields of its final state as columns.

    ``start`` is a previous result to resume from. Rows with a null key are skipped.
    """
    workspace = workspace or Workspace(df.sparkSession)
    state_type = StructType.fromDDL(fold.schema)
    order_cols = [f"order{i}" for i in range(len(order))]
    df = (
        df.select(key, value, *order)
        .toDF("key", "value", *order_cols)
        .where("key IS NOT NULL")
    )
    chunk_plan = Pieces.plan(df, ["key"], order_cols)
    chunked_df = chunk_plan.label(df)
    if start is None:
        seeded_df = chunked_df.withColumn("state", F.lit(None).cast(state_type))
    else:
        fields = ", ".join(map(identifier, state_type.fieldNames()))
        start_states = start.selectExpr(
            f"{identifier(key)} AS key", f"struct({fields}) AS state"
        )
        seeded_df = chunk_plan.join(chunked_df, start_states)
    final_states = partials = _run_pieces(seeded_df, order_cols, fold)
    if chunk_plan.cuts:
        partials = workspace.store(partials)
        merged_df = _resolve_split_keys(
            chunk_plan.of_cut_keys(partials), chunked_df, order_cols, fold, workspace
        )
        final_states = chunk_plan.of_whole_keys(partials).unionByName(
            merged_df, allowMissingColumns=True
        )
    return final_states.selectExpr(f"key AS {identifier(key)}", "state.*")


def _resolve_split_keys(
    partials: DataFrame,
    chunked_df: DataFrame,
    order: Sequence[str],
    fold: Fold,
    workspace: Workspace,
) -> DataFrame:
    """Merge the partial states of split keys, recomputing any chunk that fails to converge."""
    merged_df = workspace.store(_merge_partial_states(partials, fold))
    rows_by_chunk = None
    for attempt in itertools.count(1):
        # There is at most one unresolved row per split, so these are safe to collect and broadcast.
        unresolved_df = merged_df.where(
            f"{CHUNK_COLUMN} IS NOT NULL"
        ).withColumnRenamed(CHUNK_COLUMN, "stuck_at")
        unresolved_chunks = [
            row[0] for row in unresolved_df.select("stuck_at").collect()
        ]
        if not unresolved_chunks:
            break
        unresolved_df = F.broadcast(unresolved_df)
        if rows_by_chunk is None:
            rows_by_chunk = workspace.store(
                chunked_df.join(unresolved_df, "key", "left_semi"), [CHUNK_COLUMN]
            )
        # Back off speculation exponentially, since it cannot help a fold that never converges.
        if attempt.bit_count() == 1:
            retry_df = rows_by_chunk.where(
                F.col(CHUNK_COLUMN) >= min(unresolved_chunks)
            ).join(unresolved_df, "key")
            partials = workspace.store(
                _run_pieces(retry_df.where(f"{CHUNK_COLUMN} >= stuck_at"), order, fold)
            )
            pending_partials = partials
        else:
            retry_df = rows_by_chunk.where(
                F.col(CHUNK_COLUMN).isin(unresolved_chunks)
            ).join(unresolved_df, "key")
            later_partials = partials.join(unresolved_df.drop("state"), "key").where(
                f"{CHUNK_COLUMN} > stuck_at"
            )
            pending_partials = _run_pieces(
                retry_df.where(f"{CHUNK_COLUMN} = stuck_at"), order, fold
            )
            pending_partials = pending_partials.unionByName(
                later_partials.drop("stuck_at")
            )
        resolved_df = merged_df.where(f"{CHUNK_COLUMN} IS NULL")
        merged_df = workspace.store(
            _merge_partial_states(pending_partials, fold).unionByName(resolved_df)
        )
    return merged_df


def _run_pieces(df: DataFrame, order: Sequence[str], fold: Fold) -> DataFrame:
    """Fold each chunk, starting from its ``state``.

    The result contains the end ``state``, the prefix values as ``opening`` (except for a key's
    first chunk) and, if the chunk has a full-length prefix, the state after it as ``opened``.
    """
    input_schema = df.schema
    output_schema = StructType([input_schema["key"], input_schema[CHUNK_COLUMN]])
    output_schema.add("state", input_schema["state"].dataType).add(
        "opened", input_schema["state"].dataType
    )
    output_schema.add("opening", ArrayType(input_schema["value"].dataType))
    arrow_schema = to_arrow_schema(output_schema)

    def fold_chunk(first_row: dict, values: Iterator) -> dict:
        state = (
            fold.initial
            if first_row["state"] is None
            else _struct_to_state(first_row["state"])
        )
        if fold.combine and first_row[CHUNK_COLUMN]:
            return first_row | {"state": reduce(fold.step, values, fold.initial)}
        prefix = list(
            itertools.islice(
                values, fold.opening_rows if first_row[CHUNK_COLUMN] else 0
            )
        )
        prefix_state = reduce(fold.step, prefix, state)
        return first_row | {
            "state": reduce(fold.step, values, prefix_state),
            "opened": prefix_state if len(prefix) == fold.opening_rows else None,
            "opening": prefix,
        }

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(map(_convert_to_utc, batches))
        return _to_batches(itertools.starmap(fold_chunk, chunks), arrow_schema)

    sorted_df = df.repartition("key", CHUNK_COLUMN).sortWithinPartitions(
        "key", CHUNK_COLUMN, *order
    )
    return sorted_df.select("key", CHUNK_COLUMN, "state", "value").mapInArrow(
        fold_partition, output_schema
    )


def _merge_partial_states(partials: DataFrame, fold: Fold) -> DataFrame:
    """Return each key's final state, or its first unresolved chunk and the state before it.

    A key's first chunk must have been folded from its actual state.
    """
    input_schema = partials.schema
    output_schema = StructType(
        [
            input_schema["key"],
            StructField(CHUNK_COLUMN, IntegerType()),
            input_schema["state"],
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def merge_key(key: Any, key_partials: Iterator[dict]) -> dict:
        state = _struct_to_state(next(key_partials)["state"])
        for partial in key_partials:
            if fold.combine:
                state = fold.combine(state, _struct_to_state(partial["state"]))
                continue
            next_state = reduce(fold.step, partial["opening"], state)
            if partial["opened"] is not None:
                next_state = fold.splice(
                    next_state,
                    _struct_to_state(partial["opened"]),
                    _struct_to_state(partial["state"]),
                )
            if next_state is None:
                return {"key": key, CHUNK_COLUMN: partial[CHUNK_COLUMN], "state": state}
            state = next_state
        return {"key": key, CHUNK_COLUMN: None, "state": state}

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = map(_convert_to_utc, batches)
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        rows_by_key = itertools.groupby(rows, lambda row: row["key"])
        return _to_batches(itertools.starmap(merge_key, rows_by_key), arrow_schema)

    return (
        partials.repartition("key")
        .sortWithinPartitions("key", CHUNK_COLUMN)
        .mapInArrow(merge_partition, output_schema)
    )


def _convert_to_utc(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cast timestamps to UTC, since Python compares same-zone datetimes by wall-clock time."""
    return batch.cast(to_arrow_schema(from_arrow_schema(batch.schema)))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator]]:
    """Yield each chunk's first row and a lazy iterator over its values across Arrow batches."""
    slices = itertools.chain.from_iterable(map(_iter_batch_slices, batches))
    for _, group in itertools.groupby(
        slices, lambda item: (item[0]["key"], item[0][CHUNK_COLUMN])
    ):
        first_row, values = next(group)
        remaining_values = itertools.chain.from_iterable(
            slice_values for _, slice_values in group
        )
        yield first_row, itertools.chain(values, remaining_values)


def _iter_batch_slices(batch: pa.RecordBatch) -> Iterator[tuple[dict, list]]:
    keys, chunk_ids = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("key", CHUNK_COLUMN)
    )
    is_start = np.ones(len(batch), dtype=bool)
    is_start[1:] = (keys[1:] != keys[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    starts = np.flatnonzero(is_start)
    first_rows = batch.drop_columns("value").take(starts).to_pylist()
    values = batch["value"].to_pylist()
    for first_row, (begin, end) in zip(
        first_rows, itertools.pairwise([*starts, len(batch)])
    ):
        yield first_row, values[begin:end]


def _to_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _struct_to_state(struct: dict) -> State:
    return tuple(struct.values())
