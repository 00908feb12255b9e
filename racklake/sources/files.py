"""File system helpers for operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so paths can be on any storage that Spark can access.
Nothing in this module deletes files.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path segments with slashes, leaving a scheme such as ``hdfs://`` intact."""
    return "/".join([str(root).rstrip("/"), *parts])


class Storage:
    """Wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def partition_folders(self, root: str, partition_cols: Sequence[str]) -> list[str]:
        """List a table's leaf partition directories, relative to its root."""
        if not partition_cols:
            return [""]
        pattern = self._path(join_path(root, *(f"{name}=*" for name in partition_cols)))
        paths = (
            status.getPath().toString() for status in self._files.globStatus(pattern)
        )
        return ["/".join(path.split("/")[-len(partition_cols) :]) for path in paths]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream: JavaObject = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a file, overwriting any existing content."""
        stream: JavaObject = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Cannot publish {source} as {target}")
