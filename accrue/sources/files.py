"""Small-file operations on any Hadoop-compatible file system (local, HDFS or object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
