"""Folder utilities built on the Hadoop FileSystem API, so they support any path Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def signature(self) -> str:
        """Return a fingerprint that changes when Spark adds, removes or rewrites files."""
        summary = self._fs.getContentSummary(self._path)
        mtime = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{mtime}"

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        )

    def file_size(self, name: str) -> int | None:
        """Return the size in bytes of a file in this folder, or None if it does not exist."""
        file_path = self._hadoop_path(self._path, name)
        return (
            self._fs.getFileStatus(file_path).getLen()
            if self._fs.exists(file_path)
            else None
        )

    def write_json(self, name: str, content: Any) -> None:
        stream = self._fs.create(self._hadoop_path(self._path, name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, returning None if it is missing or malformed (e.g. truncated)."""
        if self.file_size(name) is None:
            return None
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def create(self) -> None:
        self._fs.mkdirs(self._path)


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted by ``remove()`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tenderlake-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.uri())
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
