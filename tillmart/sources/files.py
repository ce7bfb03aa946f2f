"""Utilities for any file system Spark is configured to use. These handle paths and manifests, never table data."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it doesn't exist."""
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def files(self) -> Iterator[tuple[str, str, int]]:
        """Recursively yield the URI, relative path and size of each file at this path or glob."""
        matches = (
            [self._system.getFileStatus(self._path)]
            if self.exists()
            else self._system.globStatus(self._path)
        )
        stack = [
            (entry, entry.getPath().getName() if entry.isFile() else "")
            for entry in matches or []
        ]
        while stack:
            entry, rel_path = stack.pop()
            if entry.isFile():
                yield entry.getPath().toUri().toString(), rel_path, entry.getLen()
            else:
                children = self._system.listStatus(entry.getPath())
                stack += [
                    (child, f"{rel_path}/{child.getPath().getName()}")
                    for child in children
                ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, content: str | bytes) -> None:
        """Atomically create this file with ``content``. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            self._system.delete(temp_file._path, False)
            raise FileExistsError(str(self))


class OwnFolder(Location):
    """A uniquely named folder. Unlike other locations, it is safe to delete because it holds only this run's output."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
