"""Ingest a topic into a table and quarantine records that cannot be decoded.

Each (partition, offset) is stored once, even if records are redelivered or arrive out of order. A
repaired record is ingested at its original offset, and its row in the rejects table is retained
as history.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.keys import key_id
from reeltally.functions.sql import aggregate
from reeltally.functions.times import WIRE_TIME_PATTERN
from reeltally.operators.codec import decode_values
from reeltally.operators.joins import size_aware_join, with_partition_metadata
from reeltally.operators.records import (
    REJECTS_SCHEMA,
    decode_ratings,
    fail_on_malformed,
    project_for_cache,
)
from reeltally.sources.folders import Workspace
from reeltally.sources.outputs import AppendTable, split_and_append
from reeltally.sources.schemas import ARRIVAL_ORDER, POSITION, RECORD_COLUMNS


class IngestResult(NamedTuple):
    """The output table and rejects table of an ingestion job."""

    table: AppendTable
    rejects: AppendTable


def ingest_ratings(
    records: DataFrame,
    output_dir: str,
    strict: bool = False,
    time_pattern: str | None = WIRE_TIME_PATTERN,
) -> IngestResult:
    """Write well-formed records to ``ratings`` as typed rows, and malformed ones to ``rejects``.

    If ``strict``, a malformed record fails the job and nothing is written.
    """
    typed_columns = ("key_id", "movie_id", "rating", "movie", "rated_at")

    def decode(df: DataFrame) -> DataFrame:
        return project_for_cache(
            decode_ratings(df, time_pattern), "well_formed", *typed_columns
        )

    return _ingest(
        records, decode, (*ARRIVAL_ORDER, *typed_columns), output_dir, "ratings", strict
    )


def forward_valid_records(records: DataFrame, output_dir: str) -> IngestResult:
    """Forward well-formed rating records unchanged to the file-based topic ``records``."""

    def decode(df: DataFrame) -> DataFrame:
        return decode_ratings(df).select(*RECORD_COLUMNS, "problem", "well_formed")

    return _ingest(
        records, decode, RECORD_COLUMNS, output_dir, "records", is_topic=True
    )


def ingest_typed(
    records: DataFrame, schema: StructType | str, output_dir: str, strict: bool = False
) -> IngestResult:
    """Write each record value matching ``schema`` to the ``typed`` table as a ``payload`` struct."""

    def decode(df: DataFrame) -> DataFrame:
        columns = (
            f"{key_id('record_key')} AS key_id",
            "payload IS NOT NULL AS well_formed",
        )
        return project_for_cache(decode_values(df, schema), "payload", *columns)

    columns = (*ARRIVAL_ORDER, "key_id", "payload")
    return _ingest(records, decode, columns, output_dir, "typed", strict)


def _ingest(
    records: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    columns: tuple[str, ...],
    output_dir: str,
    table_name: str,
    strict: bool = False,
    is_topic: bool = False,
) -> IngestResult:
    """Decode and append, in a single pass, the records not yet ingested into ``output_dir``."""
    spark = records.sparkSession
    schema = decode(records).select(*columns).schema
    table = AppendTable(spark, f"{output_dir}/{table_name}", schema, is_topic)
    rejects = AppendTable(spark, f"{output_dir}/rejects", REJECTS_SCHEMA)
    with Workspace(spark) as workspace:
        if table.next_batch():
            records = _filter_new_records(table.read(), records, workspace)
        decoded = (
            decode(records)
            .filter("well_formed OR problem IS NOT NULL")
            .drop("well_formed")
        )
        decoded = decoded.withColumn("rejected", F.expr("problem IS NOT NULL"))
        if rejects.next_batch():
            existing_rejects = rejects.read().selectExpr(*POSITION, "true AS rejected")
            decoded = decoded.join(
                existing_rejects, existing_rejects.columns, "left_anti"
            )
        if is_topic:
            decoded = workspace.store(decoded).orderBy(*ARRIVAL_ORDER)
        split_and_append(
            fail_on_malformed(decoded) if strict else decoded,
            "rejected",
            [table, rejects],
        )
    return IngestResult(table, rejects)


def _filter_new_records(
    existing: DataFrame, records: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the records whose (partition, offset) is not in ``existing``.

    Only offsets at or below a partition's highest ingested offset need the anti join.
    """
    max_offsets = aggregate(existing, ["partition_id"], "max(record_offset) AS reached")
    with_max_offset = with_partition_metadata(records, workspace.store(max_offsets))
    new_records = with_max_offset.filter(
        "reached IS NULL OR record_offset > reached"
    ).drop("reached")
    overlap = with_max_offset.filter("record_offset <= reached").drop("reached")
    missing_offsets = workspace.store(
        overlap.select(*POSITION).join(existing, list(POSITION), "left_anti")
    )
    late_records = size_aware_join(
        overlap, missing_offsets, POSITION, ["appended_at"], "left_semi"
    )
    return new_records.unionByName(late_records.distinct())
