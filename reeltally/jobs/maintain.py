"""Maintain materialized totals: merge new ratings, apply change records and restore a lost view.

The caller assigns each batch an id, and the table stores a receipt for it. Replaying a batch is a
no-op, and reusing a batch id with different rows is an error.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import changes
from reeltally.operators.joins import BatchKeyFilter
from reeltally.operators.records import (
    REJECTS_SCHEMA,
    decode_totals,
    rejects,
    project_for_cache,
)
from reeltally.operators.sketches import (
    DAILY_SKETCHES_SCHEMA,
    build_daily_sketches,
    merge_daily_sketches,
)
from reeltally.operators.totals import merge_totals, movie_totals
from reeltally.sources.folders import Workspace
from reeltally.sources.outputs import SEED_BATCH, AppendTable, KeyedTable
from reeltally.sources.receipts import Receipt
from reeltally.sources.schemas import POSITION, TOTALS, TOTALS_COLUMNS

DEFAULT_VIEW = "movie_totals"


def open_totals_view(
    spark: SparkSession,
    output_dir: str,
    name: str = DEFAULT_VIEW,
    extra_columns: str = "",
) -> KeyedTable:
    """Open a totals view under ``output_dir``. Any session can read it while a job writes to it."""
    schema = f"{TOTALS}, {extra_columns}" if extra_columns else TOTALS
    return KeyedTable(spark, f"{output_dir}/{name}", schema, ["movie_id"])


def merge_ratings(
    view: KeyedTable,
    batch_id: int,
    ratings: DataFrame,
    catalogue: DataFrame,
    strict: bool = False,
) -> None:
    """Merge a batch of ratings into a view, upserting only the affected movies."""
    receipts = _get_receipt_if_new_batch(view, batch_id, ratings)
    if receipts is None:
        return
    with Workspace(view.spark) as workspace:
        key_filter = BatchKeyFilter(ratings, workspace)
        batch_totals = movie_totals(ratings, key_filter(catalogue), strict)
        merged = merge_totals(
            view.read(narrow=key_filter), batch_totals, changed_only=True
        )
        view.revise(merged, receipts=receipts)


def apply_change_records(
    view: KeyedTable, batch_id: int, records: DataFrame, rejects_dir: str
) -> None:
    """Apply change records to a view as inserts, updates and deletes, quarantining malformed ones.

    Batches must arrive in increasing id order, or older versions would overwrite newer ones.
    """
    receipts = _get_receipt_if_new_batch(view, batch_id, records)
    if receipts is None:
        return
    if any(int(applied_id) > batch_id for applied_id in view.receipts()):
        raise ValueError(
            f"{view.folder.path} has had later changes than those of batch {batch_id}"
        )
    with Workspace(view.spark) as workspace:
        latest_changes = _decode_latest_changes(records, rejects_dir, workspace)
        view.revise(
            changes.apply_changes(view.read(), latest_changes),
            whole=True,
            receipts=receipts,
        )


def restore_view(
    view: KeyedTable, snapshot: DataFrame, records: DataFrame, rejects_dir: str
) -> None:
    """Restore a view from a snapshot and subsequent change records. No-op if the view exists."""
    if view.last_batch() is not None:
        return
    with Workspace(view.spark) as workspace:
        latest_changes = _decode_latest_changes(records, rejects_dir, workspace)
        restored = changes.apply_changes(snapshot, latest_changes)
        view.replace(SEED_BATCH, changes.with_exact_average(restored))


def compact_change_records(
    view: KeyedTable, records: DataFrame, rejects_dir: str
) -> None:
    """Overwrite a view with each movie's latest version in a changelog, omitting deleted movies."""
    with Workspace(view.spark) as workspace:
        latest_changes = _decode_latest_changes(records, rejects_dir, workspace)
        view.replace(view.next_batch(), latest_changes.filter("NOT deleted"))


def add_daily_sketches(ratings: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Merge a batch of ratings into the stored sketches and return them, one row per day."""
    table = KeyedTable(
        ratings.sparkSession, path, DAILY_SKETCHES_SCHEMA, ["arrival_day"]
    )
    if receipts := _get_receipt_if_new_batch(table, batch_id, ratings):
        sketches = build_daily_sketches(ratings).unionByName(table.read())
        table.revise(merge_daily_sketches(sketches), whole=True, receipts=receipts)
    return table.read()


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` as the next version of a table and read it back."""
    table = KeyedTable(df.sparkSession, path, df.schema)
    table.replace(table.next_batch(), df)
    return table.read()


def _get_receipt_if_new_batch(
    table: KeyedTable, batch_id: int, batch_df: DataFrame
) -> dict | None:
    """Return the receipt to commit with a new batch, or None if the batch was already applied."""
    receipt = Receipt.of(batch_df)
    saved_receipt = table.receipts().get(str(batch_id))
    if saved_receipt is None:
        return {str(batch_id): receipt}
    receipt.confirm_retry(saved_receipt, table.folder.path, batch_id)
    return None


def _decode_latest_changes(
    records: DataFrame, rejects_dir: str, workspace: Workspace
) -> DataFrame:
    decoded = project_for_cache(decode_totals(records), "deleted", *TOTALS_COLUMNS)
    decoded = workspace.cache(decoded)
    quarantine = AppendTable(workspace.spark, rejects_dir, REJECTS_SCHEMA)
    new_rejects = (
        rejects(decoded).distinct().join(quarantine.read(), list(POSITION), "left_anti")
    )
    quarantine.append(quarantine.next_batch(), new_rejects)
    return changes.get_latest_versions(decoded)
