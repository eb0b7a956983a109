"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from crowdtape.session import preferring


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


class FileSystem:
    """Wrapper around the Hadoop file system for `location` (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))


class TemporaryFolder(FileSystem):
    """A uniquely named temporary directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = self.qualify(f"{parent}/crowdtape-{uuid.uuid4().hex}")
        self._created = self._path(self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the directory this instance created. This is the only place where crowdtape deletes files."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)
