"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import session_settings

_GLOB_CHARS = re.compile(r"[*?\[\]{}\\]")


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or directories by literal path, escaping glob characters that Spark would expand."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Limit file listing parallelism, since by default Spark launches one task per path.
    n_tasks = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    ):
        return reader.parquet(*(_GLOB_CHARS.sub(r"\\\g<0>", path) for path in paths))


def is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan, whose row order is stable across task retries."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and len(df._jdf.inputFiles()) > 0


class StoragePath:
    """A file or directory path resolved with the session's Hadoop configuration. `path / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath.__new__(StoragePath)
        child.path, child._new_path, child._files = (
            f"{self.path}/{name}",
            self._new_path,
            self._files,
        )
        child._path = self._new_path(child.path)
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def child_names(self) -> Iterator[str]:
        """Yield the names of this directory's entries, or nothing if it does not exist."""
        if self.exists():
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def touch(self) -> None:
        """Create or truncate the file, updating its modification time."""
        self._files.create(self._path, True).close()

    def move_to(self, destination: StoragePath) -> None:
        """Rename this path to `destination`, which must not already exist."""
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"Could not move {self.path} to {destination.path}")


class TemporaryFolder(StoragePath):
    """A uniquely named directory, created on initialization. This is the only kind of path the library deletes.

    It is deleted when `remove` is called or when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/quayside-{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def keep(self) -> None:
        """Prevent the directory from being deleted when the application exits."""
        self._files.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
