"""Versioned table snapshots with atomic commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelflow.sources import storage

_VERSION_MARKER_PREFIX = "_version_"


class SnapshotFolder:
    """Versioned storage that alternates between two folders and commits with a marker file.

    Each new version is written alongside the current one, so it can read from it, and a job that
    fails mid-write leaves the current version intact. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def version(self) -> int:
        """Return the zero-based current version number, or -1 if none has been committed."""
        return self._latest()[0]

    def exists(self) -> bool:
        return self.version() >= 0

    def current(self) -> str:
        """Return the path of the current version."""
        version, slot = self._latest()
        if version < 0:
            raise FileNotFoundError(f"{self._path} has no finished version")
        return f"{self._path}/slot_{slot}"

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a folder to overwrite, and commit it as the current version on success."""
        version, slot = self._latest()
        folder = f"{self._path}/slot_{1 - slot}"
        yield folder
        storage.write_line(
            self._spark, f"{folder}/{_VERSION_MARKER_PREFIX}{version + 1}"
        )

    def _versions_in(self, folder: str) -> list[int]:
        markers = storage.glob_paths(
            self._spark, f"{storage.escape_glob(folder)}/{_VERSION_MARKER_PREFIX}*"
        )
        return sorted(
            int(path.rpartition(_VERSION_MARKER_PREFIX)[2]) for path in markers
        )

    def _latest(self) -> tuple[int, int]:
        slot_versions = (
            self._versions_in(f"{self._path}/slot_{slot}") for slot in (0, 1)
        )
        return max(
            (max(versions, default=-1), slot)
            for slot, versions in enumerate(slot_versions)
        )


class SnapshotTable(SnapshotFolder):
    """A Parquet table that is fully replaced on each publish."""

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.current())

    def publish(self, df: DataFrame) -> None:
        with self.next_version() as folder:
            df.write.mode("overwrite").parquet(folder)
