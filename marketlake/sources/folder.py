"""Directory operations on any file system that Spark is configured for."""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return sorted(map(self._name, self._fs.globStatus(self._entry(pattern)) or ()))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by relative path."""
        statuses = self._fs.globStatus(self._entry(pattern)) or ()
        return {self._name(status): status.getLen() for status in statuses}

    def walk(self) -> Iterator[FileInfo]:
        """Recursively yield all files, including empty and hidden ones, if the directory exists."""
        pending_dirs = [self._entry("")] if self.exists() else []
        while pending_dirs:
            for status in self._fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    yield FileInfo(
                        self._name(status),
                        status.getLen(),
                        status.getModificationTime(),
                    )

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination's parent directory must exist."""
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._entry(name), epoch_millis, -1)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.tmp"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ManagedDirectory(HadoopDirectory):
    """A new, uniquely named directory. The library only ever deletes directories of this type."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._fs.delete(self._entry(""), True)
