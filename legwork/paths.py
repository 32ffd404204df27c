"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path wrapper for the file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = location

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self._location.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._resolve()[1].getName()

    @property
    def parent(self) -> "StoragePath":
        file_system, path = self._resolve()
        return StoragePath(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield entry names matching a glob pattern in descending order, or nothing if the directory is missing.

        Names are fetched lazily, so reading the last few entries of a long listing is cheap.
        """
        file_system, path = (self / pattern)._resolve()
        for status in reversed(file_system.globStatus(path) or ()):
            yield status.getPath().getName()

    def touch(self) -> None:
        """Create an empty file. Creation is atomic, so it is safe to use as a marker file."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        file_system, path = self._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise OSError(f"cannot move {self} to {target}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedDirectory(StoragePath):
    """A directory created by this run and deleted on exit unless kept. A run never deletes any other directory."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def keep(self) -> None:
        """Cancel deletion on exit so that the directory persists after the application ends."""
        file_system, path = self._resolve()
        file_system.cancelDeleteOnExit(path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
