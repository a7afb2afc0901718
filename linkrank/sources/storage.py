"""Path utilities for Hadoop-compatible file systems, using the Spark session's credentials."""

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self.file_system.getFileStatus(self.location).isDirectory()
        )

    def children(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.location)
        ]

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.location).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports input file paths."""
        return self.file_system.makeQualified(self.location).toUri().toASCIIString()


def get_write_mode(overwrite: bool) -> str:
    """Return the Spark save mode: overwrite existing output if requested, otherwise fail if it exists."""
    return "overwrite" if overwrite else "errorifexists"


def require_writable_output(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail fast if the output path already exists and ``overwrite`` is false."""
    if not overwrite and StoragePath(spark, path).exists():
        raise FileExistsError(
            f"{path} already exists; choose another path or ask to replace it"
        )
