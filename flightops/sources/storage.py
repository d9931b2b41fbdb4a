"""Path operations for any file system available to the Spark session.

PySpark has no API to check, list or rename a path, so this module wraps Hadoop's ``FileSystem``.
It handles only paths and small marker files, never table data, and has no delete operation.
"""

from __future__ import annotations

import copy
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Copied files keep their modification time, and by default a file stream skips files a week older than the newest.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class StoragePath:
    """A fully qualified path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: object):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> StoragePath:
        return self._on_same_system(f"{self._text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    @property
    def uri(self) -> str:
        """The path with special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as glob patterns."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self._text)

    def beside(self, name: str) -> StoragePath:
        return self._on_same_system(f"{self._text.rsplit('/', 1)[0]}/{name}")

    def relative_to(self, base_dir: StoragePath) -> str:
        return self._text.removeprefix(str(base_dir)).lstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or []
        )
        return [
            self._on_same_system(path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(str(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._on_same_system(f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._text)

    def _on_same_system(self, qualified_path: str) -> StoragePath:
        new_path = copy.copy(self)
        new_path._text = qualified_path
        return new_path
