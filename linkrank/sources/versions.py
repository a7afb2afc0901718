"""Versioned Parquet folders with atomic commits."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkrank.sources.storage import StoragePath

_ATTEMPT_DIR_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+(?:-\w+)?")

_paths_written_by_process: set[str] = set()


class VersionStore:
    """Versioned storage for table snapshots, iteration checkpoints or streaming micro-batches.

    Every write goes to a new folder ``v<version>-<attempt>`` and becomes visible only once Spark has committed
    it with a ``_SUCCESS`` marker. Nothing is overwritten, so an interrupted write cannot affect readers, and
    rewriting a committed version is a no-op. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._committed: dict[int, str] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        cached_folders, self._committed = set(self._committed.values()), {}
        for name in sorted(StoragePath(self.spark, self.path).children()):
            match = _ATTEMPT_DIR_PATTERN.fullmatch(name)
            folder = f"{self.path}/{name}"
            if match and (
                folder in cached_folders
                or StoragePath(self.spark, f"{folder}/_SUCCESS").exists()
            ):
                self._committed.setdefault(int(match[1]), folder)
        return sorted(self._committed)

    def write(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``, unless that version is already committed."""
        if version not in self.numbers():
            writer_with_success_marker(df.to(StructType.fromDDL(self.schema))).parquet(
                self.new_folder(version)
            )

    def new_folder(self, version: int, label: str | None = None) -> str:
        """Return a unique output path for ``version``, suffixed with ``label`` if given.

        Use with ``writer_with_success_marker`` to write a version with a custom layout.
        """
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex}" + (
            f"-{label}" if label else ""
        )
        _paths_written_by_process.add(folder)
        return folder

    def publish(self, df: DataFrame) -> int:
        """Commit ``df`` as the next version, and return its number."""
        version = max(self.numbers(), default=-1) + 1
        self.write(version, df)
        return version

    def expire(self, before: int) -> list[str]:
        """Delete the versions below ``before`` that this application wrote, always retaining the latest version.

        Returns the expired folders written by other applications, which are left for their owner to remove.
        """
        expired_folders = self.folders(min(before, max(self.numbers(), default=0)))
        for folder in expired_folders:
            self.discard(folder)
        return [
            folder
            for folder in expired_folders
            if folder not in _paths_written_by_process
        ]

    def discard(self, folder: str, subpath: str = "") -> None:
        """Delete a version's folder, or a ``subpath`` within it, if this application wrote it."""
        if folder in _paths_written_by_process:
            # Delete the marker first so that a partially deleted version is never treated as committed.
            for name in [subpath] if subpath else ["_SUCCESS", ""]:
                target = StoragePath(self.spark, f"{folder}/{name}")
                target.file_system.delete(target.location, True)

    def folders(self, before: int | None = None) -> list[str]:
        """Return the folders of committed versions, oldest first, optionally only those below ``before``."""
        return [
            self._committed[version]
            for version in self.numbers()
            if before is None or version < before
        ]

    def read(self, version: int) -> DataFrame:
        """Read a committed version."""
        if version not in self.numbers():
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        return read_parquet_folders(self.spark, [self._committed[version]], self.schema)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given), or return an empty DataFrame if there is none."""
        return read_parquet_folders(self.spark, self.folders(before)[-1:], self.schema)

    def combined(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions (below ``before``, if given), for use as an append-only log."""
        return read_parquet_folders(self.spark, self.folders(before), self.schema)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the session default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: str
) -> DataFrame:
    """Read Parquet folders into a single DataFrame, which is empty if no folders are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).filter(lit(False))
