"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """A Hadoop FileSystem wrapper for one base directory. All names are relative to that directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_single_file(self) -> bool:
        """Return whether the base path is a file rather than a directory."""
        return self._system.isFile(self._path(""))

    def qualified(self) -> str:
        """Return the directory's fully qualified path, as it appears in file paths reported by Spark."""
        return self._system.makeQualified(self._path("")).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path that matches a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(name)):
            raise OSError(f"Could not write {self._folder}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        target = self._hadoop_path(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path(name), target):
            raise OSError(f"Could not move {self._folder}/{name} to {destination}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path(""))

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion when the application exits. Raise if it already exists."""
        folder = self._path("")
        if self._system.exists(folder):
            raise FileExistsError(self._folder)
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)

    def _path(self, name: str):
        return self._hadoop_path(f"{self._folder}/{name}")

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
