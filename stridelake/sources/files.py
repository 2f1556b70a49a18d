"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory, or in `subdir` if given."""
        dir_path = self._child(subdir)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def data_file_sizes(self, subdir: str) -> list[int]:
        """Return the size in bytes of each data file in `subdir`, excluding marker and checksum files."""
        statuses = self._fs.listStatus(self._child(subdir))
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def total_bytes(self) -> int:
        return (
            self._fs.getContentSummary(self._child("")).getLength()
            if self.has("")
            else 0
        )

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and record it as owned by this instance."""
        name = prefix + uuid.uuid4().hex
        self._own.add(name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a path only if it is at or under a subdirectory allocated by this instance's `new_name`."""
        return name.split("/")[0] in self._own and self._fs.delete(
            self._child(name), True
        )

    def move(self, name: str, path: str) -> None:
        """Move a subdirectory to `path`, which must be on the same file system and must not exist."""
        target = self._hadoop_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"{self.path}/{name} can't be moved to {path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class Journal:
    """An append-only log of JSON files, versioned consecutively from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the version and content of the latest entry, or `(0, {})` if the log is empty."""
        # Streams add an entry per micro-batch. Exponential search stays fast as the log grows; listing would not.
        step = 1
        while step:
            if self._folder.has(self._name(self._seen + step)):
                self._seen, step = self._seen + step, step * 2
            else:
                step //= 2
        if not self._seen:
            return 0, {}
        return self._seen, json.loads(self._folder.read_text(self._name(self._seen)))

    def add(self, version: int, entry: dict) -> None:
        self._folder.create_text(self._name(version), json.dumps(entry))
