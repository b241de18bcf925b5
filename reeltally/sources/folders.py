"""Directory utilities for Hadoop-compatible file systems, and temporary shared storage."""

import itertools
import json
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import fallback_settings

_METADATA_FILE = "_note.json"

_WRITE_SETTINGS = {
    # Spark's default timestamp type (INT96) has no statistics, which prevents predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers let tasks write a few partitions without sorting by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Writer options for temporary files, where write speed matters more than file size.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Materializes a DataFrame for reuse and returns the stored copy, e.g. ``Workspace.store``.
Materializer = Callable[[DataFrame], DataFrame]


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> None:
    """Write Parquet to a path that must not exist yet, passing ``options`` to the writer."""
    with fallback_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.options(**options).partitionBy(*partition_by).parquet(path)


class Folder:
    """A directory on local or cluster storage, accessed through the Hadoop FileSystem API.

    An instance can only delete entries that it created or published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether a child entry exists."""
        return self._files.exists(self._to_path(self.child(name)))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._root)

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(
            self._to_path(self.child(name))
        ).getLength()

    def write_note(self, metadata: dict) -> None:
        """Write metadata to a JSON sidecar file that table readers ignore."""
        stream = self._files.create(self._to_path(self.child(_METADATA_FILE)), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict:
        """Return a subdirectory's metadata, or an empty dict if it has none."""
        path = self._to_path(self.child(f"{name}/{_METADATA_FILE}"))
        if not self._files.exists(path):
            return {}
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def date_files_by_name(self) -> None:
        """Set modification times so that a file stream reads the files in natural path order."""
        file_iter = self._files.listFiles(self._root, True)
        paths = []
        while file_iter.hasNext():
            paths.append(file_iter.next().getPath().toString())
        paths.sort(
            key=lambda path: re.sub(r"\d+", lambda match: match[0].zfill(20), path)
        )
        start_ms = time.time_ns() // 1_000_000 - len(paths)
        for mtime_ms, path in enumerate(paths, start_ms):
            self._files.setTimes(self._to_path(path), mtime_ms, -1)

    def make_temporary(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self._to_path(self.child(name))
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        self._made.add(name)
        return name

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a staging path that is hidden from readers and deleted when the block exits."""
        name = self.make_temporary("_staged")
        try:
            yield self.child(f"{name}/rows")
        finally:
            self.remove(name)

    def publish(self, staging_path: str, name: str) -> None:
        """Commit a fully written staging directory with an atomic rename."""
        self.create()
        dest = self._to_path(self.child(name))
        if self._files.exists(dest) or not self._files.rename(
            self._to_path(staging_path), dest
        ):
            raise OSError(
                f"cannot publish {self.child(name)}; is another writer running?"
            )
        self._made.add(name)

    def publish_note(self, name: str, metadata: dict) -> None:
        """Atomically create a subdirectory containing only a metadata file."""
        with self.staging() as staging_path:
            Folder(self._spark, staging_path).write_note(metadata)
            self.publish(staging_path, name)

    def made(self, name: str) -> bool:
        """Return whether this instance created or published the entry."""
        return name in self._made

    def remove(self, name: str) -> None:
        """Delete an entry that this instance created or published."""
        if not self.made(name):
            raise PermissionError(f"{self.child(name)} was not made in this run")
        path = self._to_path(self.child(name))
        self._files.delete(path, True)
        self._files.cancelDeleteOnExit(path)
        self._made.remove(name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared directory set by ``spark.checkpoint.dir``, which survives executor loss."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = f"file:{_get_local_temp_dir().name}"
    return Folder(spark, path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="reeltally-", ignore_cleanup_errors=True)


class Workspace:
    """Manages intermediate results, either cached or materialized under the shared directory.

    As a context manager, it releases them on exit. Otherwise they last for the lifetime of the
    Spark application, which suits results that will be read lazily later.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._parent: Folder | None = None
        self._name = ""
        self._numbers = itertools.count()
        self._cached: list[DataFrame] = []

    def new_path(self, prefix: str) -> str:
        """Return a unique path in the workspace."""
        if self._parent is None:
            self._parent = get_shared_folder(self.spark)
            self._name = self._parent.make_temporary("reeltally")
        return f"{self._parent.child(self._name)}/{prefix}-{next(self._numbers)}"

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame for reuse. Blocks lost with an executor are recomputed."""
        self._cached.append(df.persist())
        return df

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Eagerly write a DataFrame and read it back, truncating lineage and freezing values."""
        path = self.new_path("table")
        write_parquet(df, path, partition_by, **TEMP_WRITE_OPTIONS)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        if self._parent is not None:
            self._parent.remove(self._name)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory for the lifetime of the application."""
    return Workspace(df.sparkSession).store(df)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    return Workspace(spark).new_path("scratch")
