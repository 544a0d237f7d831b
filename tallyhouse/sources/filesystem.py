"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode, session_settings

_MAX_PARALLEL_REQUESTS = 8
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply ``func`` to ``items`` in a thread pool and return the results in order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_REQUESTS) as pool:
        return list(pool.map(func, items))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def listing(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes partition discovery for this file system.

        Listing is fastest on the driver for mounted disks, and with one task per directory elsewhere.
        """
        is_mounted = self._hadoop.getUri().getScheme() == "file"
        return session_settings(
            self._spark, _DRIVER_LISTING_SETTINGS if is_mounted else {}
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, as required by the catalog."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file. The path must exist."""
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def modified_at(self, pattern: str) -> dict[str, int]:
        """Map each path matching ``pattern`` to its modification time in epoch milliseconds."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in matches
        }

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files at or under ``path``."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def touch(self, paths: Iterable[str]) -> None:
        """Create an empty file at each path, along with any missing parent directories."""
        parallel_map(lambda path: self._hadoop.create(self._path(path)).close(), paths)

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a small file, overwriting it if it exists."""
        stream = self._hadoop.create(self._path(path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


@dataclass(frozen=True)
class JsonStateFile:
    """Small JSON state. Writes alternate between two files, so a failed write keeps the old value."""

    files: FileSystem
    path: str

    def read(self) -> Any:
        """Return the latest value, or ``None`` if nothing has been written."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        """Replace the stored value."""
        version = self._latest()[0] + 1
        self.files.write_bytes(
            f"{self.path}.{version % 2}", json.dumps([version, value]).encode()
        )

    def _latest(self) -> list:
        entries = [[0, None]]
        for path in filter(self.files.exists, (f"{self.path}.0", f"{self.path}.1")):
            with suppress(json.JSONDecodeError):
                entries.append(json.loads(self.files.read_bytes(path)))
        return max(entries, key=lambda entry: entry[0])


class ScratchFolder(FileSystem):
    """A temporary directory shared by all executors and deleted when the application exits.

    It is created under ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """

    def __init__(self, spark: SparkSession) -> None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
        if not checkpoint_dir and not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        parent_dir = (checkpoint_dir or f"file://{tempfile.gettempdir()}").rstrip("/")
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/tallyhouse-{uuid.uuid4().hex}"
        self._own_folder = self._path(self.path)
        self._hadoop.mkdirs(self._own_folder)
        self._hadoop.deleteOnExit(self._own_folder)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._hadoop.cancelDeleteOnExit(self._own_folder)
        self._hadoop.delete(self._own_folder, True)


def _materialize(rows: DataFrame, scratch_dir: ScratchFolder) -> DataFrame:
    rows.write.parquet(f"{scratch_dir.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir.path}/rows"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to avoid recomputation.

    The Parquet copy survives executor loss and allows column pruning for each reader.
    """
    return _materialize(rows, ScratchFolder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the copy when the context exits."""
    scratch_dir = ScratchFolder(rows.sparkSession)
    try:
        yield _materialize(rows, scratch_dir)
    finally:
        scratch_dir.discard()
