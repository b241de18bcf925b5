"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from reeltally.llm.corpus import TEXT_BYTES

BLOCK_BYTES = 1 << 20


def blocks(
    batches: Iterable[pa.RecordBatch], column_index: int, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of rows with about ``size`` bytes or list items in one column."""
    for batch in batches:
        values = batch.column(column_index)
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def map_arrow_blocks(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    func: Callable[..., Iterable],
    output_schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Select the SQL expressions in ``keep`` plus the columns ``func`` computes from ``inputs``.

    ``func`` takes one Arrow array per input and returns one sequence of values per field of
    ``output_schema``. Block size is measured on the first input.
    """
    output_fields = StructType.fromDDL(output_schema)
    schema = StructType([*df.selectExpr(*keep).schema, *output_fields])
    names = schema.fieldNames()
    arrow_types = to_arrow_schema(output_fields).types
    num_kept = len(keep)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, num_kept, size):
            output_arrays = map(pa.array, func(*block.columns[num_kept:]), arrow_types)
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:num_kept], *output_arrays], names
            )

    input_exprs = (f"{expr} AS _input{i}" for i, expr in enumerate(inputs))
    return df.selectExpr(*keep, *input_exprs).mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    func: Callable[..., tuple],
    output_schema: str,
) -> DataFrame:
    """Like ``map_arrow_blocks``, but ``func`` takes and returns the values of a single row."""

    def apply_rowwise(*columns: pa.Array) -> Iterable:
        return zip(*map(func, *(column.to_pylist() for column in columns)))

    return map_arrow_blocks(df, keep, inputs, apply_rowwise, output_schema)


def count_features(
    documents: DataFrame, extract_features: Callable[[bytes], np.ndarray], buckets: int
) -> np.ndarray:
    """Count the occurrences of each feature index in ``range(buckets)`` across all texts.

    Each task pre-aggregates its counts, so it shuffles at most ``buckets`` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in blocks(batches, 0):
            np.add.at(
                counts,
                np.concatenate(list(map(extract_features, block[0].to_pylist()))),
                1,
            )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "occurrences": counts[bucket_ids]})

    texts = documents.selectExpr(f"{TEXT_BYTES} AS text")
    partial_counts = texts.mapInArrow(
        count_partition, "bucket BIGINT, occurrences BIGINT"
    )
    bucket_ids, occurrences = (
        partial_counts.groupBy("bucket").sum("occurrences").toArrow().columns
    )
    totals = np.zeros(buckets, np.int64)
    totals[bucket_ids.to_numpy()] = occurrences.to_numpy()
    return totals


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
