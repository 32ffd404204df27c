"""Atomic publishing of multiple tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from legwork.paths import ManagedDirectory, StoragePath


class VersionedTableStore:
    """Stores each version as a directory of plain Parquet tables, committed by a marker under ``_published``.

    Readers use the latest marker, so they see a complete, consistent snapshot of all tables even if a writer
    fails. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._root = StoragePath(spark, base_dir)
        self._markers = self._root / "_published"
        self._written_here: list[ManagedDirectory] = []

    def exists(self) -> bool:
        return any(self._markers.names())

    def current(self) -> StoragePath:
        for latest_version in self._markers.names():
            return self._root / latest_version
        raise FileNotFoundError(f"nothing is published at {self._root}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(str(self.current() / table))

    @contextmanager
    def publishing(self) -> Iterator[StoragePath]:
        """Yield an empty directory, committing it as the current version on success and removing it on failure."""
        version = sum(1 for _ in self._markers.names())
        version_dir = ManagedDirectory(
            self.spark, str(self._root / f"edition-{version:08d}-{uuid.uuid4().hex}")
        )
        try:
            yield version_dir
        except BaseException:
            version_dir.remove()
            raise
        version_dir.keep()
        self._written_here.append(version_dir)
        (self._markers / version_dir.name).touch()

    def discard_own(self) -> None:
        """Remove superseded versions written by this instance. Other writers must clean up their own versions."""
        current_version = self.current().name
        for version_dir in self._written_here:
            if version_dir.name != current_version:
                version_dir.remove()

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded versions and of uncommitted versions left by a killed writer."""
        current_version = self.current().name
        return [
            str(self._root / name)
            for name in self._root.names("edition-*")
            if name != current_version
        ]
