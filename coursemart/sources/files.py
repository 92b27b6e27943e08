"""Path utilities for any file system that Spark can access, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, like the data files themselves."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def hadoop(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> Location:
        """Return the fully qualified path (absolute, with a scheme), as Spark reports file paths."""
        file_system, path = self.hadoop()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def uri(self) -> str:
        """The location with special characters escaped, as in the `_metadata.file_path` of a row."""
        return self.hadoop()[1].toUri().toString()

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def entries(self) -> list[str]:
        """List the names of all entries in this folder. Raises if the folder doesn't exist."""
        file_system, path = self.hadoop()
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's path relative to this path's parent, modification time (ms) and size (bytes)."""
        file_system, path = self.hadoop()
        stack = [("", file_system.getFileStatus(path))]
        while stack:
            prefix, status = stack.pop()
            path = status.getPath()
            name = prefix + path.getName()
            if status.isDirectory():
                stack += [(f"{name}/", child) for child in file_system.listStatus(path)]
            else:
                yield name, status.getModificationTime(), status.getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
        file_system, path = self.hadoop()
        _, temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        ).hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another process")

    def _matches(self, pattern: str):
        file_system, path = (self / pattern).hadoop()
        return file_system.globStatus(path) or []


def new_scratch_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the session's checkpoint directory, which survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursemart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield the path of a new scratch folder and delete the folder on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = folder.hadoop()
        file_system.delete(path, True)
