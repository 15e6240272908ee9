"""File operations on local paths, HDFS and object stores via the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from gradewood.errors import CommitConflictError


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri)
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.path.getName()

    @property
    def parent(self) -> Location:
        path = self.file_system.makeQualified(self.path).getParent()
        return Location(self.spark, path.toString())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self.file_system.getContentSummary(self.path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified URI, as expected by `open_in_task`."""
        return self.file_system.makeQualified(self.path).toString()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise CommitConflictError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Write a small file atomically. Return False if the path already exists."""
        if self.exists():
            return False
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.file_system.rename(temp_file.path, self.path)


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)


def open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
