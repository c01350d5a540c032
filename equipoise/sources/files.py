"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme if the path has none."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, which becomes visible to readers atomically."""
        self._files.create(self._to_path(self._path, name), False).close()

    def new_scratch(self) -> str:
        """Create a uniquely named scratch subdirectory that is deleted when the application exits."""
        scratch_path = self._to_path(self._path, f"scratch_{uuid.uuid4().hex}")
        self._files.mkdirs(scratch_path)
        self._files.deleteOnExit(scratch_path)
        return scratch_path.toString()
