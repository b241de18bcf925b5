"""Parquet output tables with exactly-once writes per batch ID.

Each batch is written to a hidden staging directory and committed by rename, so readers never see
a partial batch. Committed batches are skipped, which makes retries idempotent. Like a streaming
checkpoint, this requires a file system with atomic renames and a single writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.functions.sql import identifier
from reeltally.sources.folders import Folder, write_parquet

_log = logging.getLogger(__name__)

# Batch ID for data loaded before a stream starts. Micro-batch IDs start at 0.
SEED_BATCH = -1
# Column that numbers contiguous chunks of a topic's rows, used when a task holds several chunks.
STRETCH = "stretch"

_CHANGE_SETS_PER_SNAPSHOT = 8
_VERSIONS_KEPT_FOR_READERS = 20
_TOPIC_FILE_OPTIONS = {"maxRecordsPerFile": 1_000_000}

KeyFilter = Callable[[DataFrame], DataFrame]


def _all_keys(df: DataFrame) -> DataFrame:
    return df


class _Version(NamedTuple):
    batch_id: int
    revision: int = 0

    @property
    def name(self) -> str:
        return f"batch={self.batch_id}" + (f".{self.revision}" if self.revision else "")


class _BatchFolder:
    """A directory with one subdirectory per committed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or None if there are no batches."""
        return max((version.batch_id for version in self._versions()), default=None)

    def next_batch(self) -> int:
        """Return the next batch ID, starting from 0."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def _versions(self, before: int | None = None) -> list[_Version]:
        matches = (
            re.fullmatch(r"batch=(-?\d+)(?:\.(\d+))?", name)
            for name in self.folder.names()
        )
        versions = (
            _Version(int(match[1]), int(match[2] or 0)) for match in matches if match
        )
        return sorted(v for v in versions if before is None or v.batch_id < before)

    def _last_note(self, versions: Sequence[_Version]) -> dict:
        return self.folder.read_note(versions[-1].name) if versions else {}

    def _remove_own(self, versions: Iterable[_Version]) -> None:
        for version in versions:
            if self.folder.made(version.name):
                self.folder.remove(version.name)


class BatchMetadata(_BatchFolder):
    """Small metadata values carried between batches, saved without running a Spark job."""

    def read(self, before: int | None = None) -> dict:
        """Return the latest metadata, or the metadata as of the start of batch ``before``."""
        return self._last_note(self._versions(before))

    def save(self, batch_id: int, metadata: dict) -> None:
        """Save a batch's final metadata, unless it is already committed."""
        versions = self._versions()
        if _Version(batch_id) not in versions:
            self.folder.publish_note(_Version(batch_id).name, metadata)
            self._remove_own(versions[:-_VERSIONS_KEPT_FOR_READERS])


class _OutputTable(_BatchFolder):
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = [identifier(name) for name in self.schema.fieldNames()]

    def _note_retry(self, batch_id: int) -> None:
        _log.warning(
            "%s already has batch %d, which is skipped", self.folder.path, batch_id
        )

    def _scan(
        self, names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or self.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*map(self.folder.child, names))
        return df if names else df.filter("false")


class AppendTable(_OutputTable):
    """An append-only table with one ``batch=N`` directory per batch, readable as plain Parquet.

    If ``is_topic`` is set, the input must be sorted. Files are then bounded in size and their
    modification times follow the sort order, so a stream can read a few files per trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        is_topic: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.is_topic = is_topic

    def append(
        self, batch_id: int, df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Append a batch with optional metadata, unless it is already committed."""
        if self.has(batch_id):
            self._note_retry(batch_id)
            return
        partition_cols = [STRETCH] if self.is_topic and STRETCH in df.columns else []
        df = df.selectExpr(*self._columns, *partition_cols)
        with self.folder.staging() as staging_path:
            write_parquet(df, staging_path, partition_cols, **self._file_options)
            self._publish(staging_path, batch_id, metadata)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self.folder.has(_Version(batch_id).name)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [version.batch_id for version in self._versions()]

    def note(self, batch_id: int) -> dict:
        """Return the metadata stored with a batch."""
        return self.folder.read_note(_Version(batch_id).name)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan([""] if self.folder.exists() else [])

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches as originally written."""
        return self._scan([_Version(batch_id).name for batch_id in batch_ids])

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches, skipping any that this instance did not write."""
        self._remove_own(map(_Version, batch_ids))

    @property
    def _file_options(self) -> dict:
        return _TOPIC_FILE_OPTIONS if self.is_topic else {}

    def _publish(
        self, staging_path: str, batch_id: int, metadata: dict | None = None
    ) -> None:
        if self.is_topic:
            Folder(self.spark, staging_path).date_files_by_name()
        if metadata:
            Folder(self.spark, staging_path).write_note(metadata)
        self.folder.publish(staging_path, _Version(batch_id).name)


def split_and_append(
    df: DataFrame, flag_col: str, tables: Sequence[AppendTable]
) -> None:
    """Split rows on a boolean column in one pass and append each side as a table's next batch.

    Rows where ``flag_col`` is false go to the first table, and rows where it is true to the second.
    No batch is committed to a table that receives no rows.
    """
    with tables[0].folder.staging() as staging_path:
        write_parquet(df, staging_path, [flag_col], **tables[0]._file_options)
        staging_dir = Folder(df.sparkSession, staging_path)
        for name, table in zip((f"{flag_col}=false", f"{flag_col}=true"), tables):
            if staging_dir.has(name):
                table._publish(staging_dir.child(name), table.next_batch())


class KeyedTable(_OutputTable):
    """A merge-on-read table with one current row per key.

    Each version stores only its changed rows, plus a manifest listing its layers: a base snapshot
    and subsequent deltas. Accumulated deltas are compacted into one, and the snapshot is rewritten
    only once they reach half its size. Reads therefore merge only a few layers, and write cost is
    proportional to the changes.

    ``section`` is an integer SQL expression over the keys, such as a day, that partitions the
    table. Each partition has its own layers, and a batch only reads or rewrites those it affects.

    Batch IDs must increase. Changes made outside a job are revisions, which consume no batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        section: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.section = section
        self._stored = StructType([*self.schema])
        self._stored.add("_deleted", "boolean").add("_serial", "long")

    def read(
        self,
        before: int | None = None,
        narrow: KeyFilter = _all_keys,
        sections: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the latest committed state, or the state as of the start of batch ``before``.

        ``narrow`` is an optional key filter applied before versions are merged.
        """
        layers = self._last_note(self._versions(before)).get("layers", {})
        stacks = [
            stack
            for name, stack in layers.items()
            if sections is None or name in sections
        ]
        snapshots = [stack[0] for stack in stacks]
        deltas = [stack[1:] for stack in stacks]
        return self._current(self._merge(snapshots, deltas, narrow))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch: its upserts, plus any rows rewritten by compaction."""
        name = _Version(batch_id).name
        return self._current(
            self._scan([name] if self.folder.has(name) else [], self._stored)
        )

    def sections_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the keys in ``df`` belong to."""
        if self.section is None:
            return [""]
        return [
            f"section={row[0]}"
            for row in df.selectExpr(self.section).distinct().collect()
        ]

    def receipts(self) -> dict:
        """Return all receipts recorded by revisions."""
        return self._last_note(self._versions()).get("receipts", {})

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        if self._is_new(batch_id):
            self._add_version(_Version(batch_id), df, whole=True)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        keep: str = "true",
        sections: Sequence[str] | None = None,
    ) -> None:
        """Upsert rows, at most one per key. Pass the affected partitions as ``sections`` if known.

        ``keep`` is a retention predicate: stored rows that fail it are dropped from the next
        snapshot.
        """
        if self._is_new(batch_id):
            self._add_version(_Version(batch_id), df, keep=keep, sections=sections)

    def revise(
        self,
        df: DataFrame,
        deleted: str = "false",
        whole: bool = False,
        receipts: dict | None = None,
    ) -> None:
        """Atomically upsert rows between batches, or overwrite the table if ``whole`` is set.

        Rows matching the ``deleted`` predicate are tombstones that delete their keys.
        """
        latest_version = max(self._versions(), default=_Version(SEED_BATCH))
        version = _Version(latest_version.batch_id, latest_version.revision + 1)
        self._add_version(version, df, deleted, whole, receipts=receipts)

    def superseded(self) -> list[str]:
        """Return the paths of versions that no recent state references and are safe to delete.

        A running job cleans up its own versions. Those from earlier runs are left to the
        directory's owner.
        """
        return [
            self.folder.child(version.name)
            for version in self._superseded(self._versions())
        ]

    def _is_new(self, batch_id: int) -> bool:
        versions = self._versions()
        if _Version(batch_id) in versions:
            self._note_retry(batch_id)
            return False
        if versions and versions[-1] > _Version(batch_id):
            raise ValueError(
                f"{self.folder.path} is past batch {batch_id}, which it doesn't have"
            )
        return True

    def _add_version(
        self,
        version: _Version,
        df: DataFrame,
        deleted: str = "false",
        whole: bool = False,
        keep: str = "true",
        sections: Sequence[str] | None = None,
        receipts: dict | None = None,
    ) -> None:
        prior_versions = self._versions()
        manifest = {"serial": 0, "layers": {}, "receipts": {}} | self._last_note(
            prior_versions
        )
        manifest["serial"] += 1
        manifest["receipts"] |= receipts or {}
        layers = manifest["layers"] = {} if whole else manifest["layers"]
        metadata_exprs = (f"{deleted} AS _deleted", f"{manifest['serial']}L AS _serial")
        df = df.selectExpr(*self._columns, *metadata_exprs)
        sections = self.sections_of(df) if sections is None else sections
        df = self._compact([layers.setdefault(name, []) for name in sections], df, keep)
        for name in sections:
            layers[name].append(f"{version.name}/{name}")
        partition_cols = ["section"] if self.section else []
        df = df.selectExpr(
            "*", *(f"{self.section} AS {name}" for name in partition_cols)
        )
        with self.folder.staging() as staging_path:
            # Sorting lets key lookups skip nearly all Parquet pages.
            sorted_df = (
                df.sortWithinPartitions(*partition_cols, *self.keys)
                if self.keys
                else df
            )
            write_parquet(sorted_df, staging_path, partition_cols)
            Folder(self.spark, staging_path).write_note(manifest)
            self.folder.publish(staging_path, version.name)
        self._remove_own(self._superseded([*prior_versions, version]))

    def _compact(
        self, stacks: Sequence[list[str]], df: DataFrame, keep: str
    ) -> DataFrame:
        """Remove layers from oversized stacks in place, and upsert ``df`` into their rows."""
        snapshots, deltas = [], []
        for stack in stacks:
            if len(stack) > _CHANGE_SETS_PER_SNAPSHOT:
                deltas.append(stack[1:])
                del stack[1:]
                if 2 * sum(map(self.folder.size, deltas[-1])) >= self.folder.size(
                    stack[0]
                ):
                    snapshots.append(stack.pop())
        if not deltas:
            return df
        compacted_df = self._merge(snapshots, deltas)
        if len(snapshots) == len(deltas):
            # No older layers remain, so dropping a row cannot resurrect an earlier version of it.
            compacted_df = compacted_df.filter(f"NOT _deleted AND ({keep})")
        return self._overlay(compacted_df, df)

    def _merge(
        self,
        snapshots: list[str],
        deltas: list[list[str]],
        narrow: KeyFilter = _all_keys,
    ) -> DataFrame:
        base_df = narrow(self._scan(snapshots, self._stored))
        if not any(deltas):
            return base_df
        delta_df = narrow(
            self._scan([name for stack in deltas for name in stack], self._stored)
        )
        if max(map(len, deltas)) > 1:
            max_expr = f"max(_serial) OVER (PARTITION BY {', '.join(map(identifier, self.keys))})"
            delta_df = delta_df.selectExpr("*", f"{max_expr} AS _latest").filter(
                "_serial = _latest"
            )
        return self._overlay(base_df, delta_df.drop("_latest"))

    def _overlay(self, old: DataFrame, new: DataFrame) -> DataFrame:
        return new.unionByName(old.join(new, self.keys, "left_anti"))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT _deleted").selectExpr(*self._columns)

    def _superseded(self, versions: Sequence[_Version]) -> list[_Version]:
        expired = versions[: -_VERSIONS_KEPT_FOR_READERS - 1]
        stacks = self._last_note(expired).get("layers", {}).values()
        referenced = {layer.partition("/")[0] for stack in stacks for layer in stack}
        return [
            v
            for v in expired[:-1]
            if v.name not in referenced and v != _Version(SEED_BATCH)
        ]
