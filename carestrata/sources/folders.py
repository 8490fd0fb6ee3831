"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the folder."""
        return self._path.toUri().toASCIIString()

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must be on the same file system and not yet exist."""
        target_path = self._hadoop_path(path)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise OSError(f"cannot move {self.path} to {path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f".{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named folder, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent_path: str) -> None:
        super().__init__(spark, f"{parent_path}/carestrata-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the folder if it still exists."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
