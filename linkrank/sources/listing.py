"""Distributed listing and reading of many small files. Spark's built-in listing collects every path on the driver.

Functions that run in tasks are nested so that they are serialized by value and executors need not import the library.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce
from io import BufferedReader
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from linkrank.scratch import stage_table
from linkrank.session import estimate_partition_count
from linkrank.sources.storage import StoragePath

# Opening a file or directory costs about as much as processing this many rows.
_ROWS_PER_FILE_OPEN = 250
_BYTES_PER_ROW = 32
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 2**22


def get_arrow_uri(folder: StoragePath) -> str | None:
    """Return the directory's PyArrow URI, or None if PyArrow cannot access it with its own credentials."""
    uri = folder.uri().replace("s3a://", "s3://", 1)
    try:
        file_system, root = FileSystem.from_uri(uri)
        return (
            uri if file_system.get_file_info(root).type == FileType.Directory else None
        )
    except (OSError, pa.ArrowException):
        return None


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list files as ``name, size`` rows, with names relative to ``uri``.

    Each pass lists one level of the tree. Files and directories that Spark treats as hidden are skipped.
    """

    def is_hidden(name: str) -> bool:
        return (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        schema = pa.schema({"name": pa.string(), "size": pa.int64()})
        entries = (
            {
                "name": prefix + entry.base_name,
                "size": entry.size if entry.is_file else None,
            }
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for entry in file_system.get_file_info(FileSelector(f"{root}/{prefix}"))
            if entry.type in (FileType.File, FileType.Directory)
            and not is_hidden(entry.base_name)
        )
        for chunk in batched(entries, _BATCH_ENTRIES):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    folders = spark.range(0, 1, numPartitions=1).selectExpr("'' AS prefix")
    files_by_level = []
    while True:
        listing = stage_table(
            folders.mapInArrow(list_folders, "name STRING, size BIGINT"),
            files=count("size"),
        )
        files_by_level.append(listing.table.filter("size IS NOT NULL"))
        if not (num_subfolders := listing.rows - listing.totals["files"]):
            return reduce(DataFrame.union, files_by_level)
        folders = listing.table.filter("size IS NULL").selectExpr(
            "concat(name, '/') AS prefix"
        )
        folders = folders.repartition(
            estimate_partition_count(spark, num_subfolders * _ROWS_PER_FILE_OPEN),
            "prefix",
        )


def read_files(files: DataFrame, uri: str) -> DataFrame:
    """Read the raw bytes of files from ``list_files`` as ``name, content`` rows. Each file must fit in memory."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for name in batch["name"].to_pylist():
                with file_system.open_input_file(f"{root}/{name}") as file:
                    buffer.append({"name": name, "content": file.read()})
                buffered_bytes += len(buffer[-1]["content"])
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ENTRIES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    num_files, total_bytes = files.agg(count("*"), zeroifnull(F.sum("size"))).first()
    num_partitions = estimate_partition_count(
        files.sparkSession,
        num_files * _ROWS_PER_FILE_OPEN + total_bytes // _BYTES_PER_ROW,
    )
    return (
        files.select("name")
        .repartition(num_partitions, "name")
        .mapInArrow(read_partition, "name STRING, content BINARY")
    )


def read_file_splits(splits: DataFrame, uri: str) -> DataFrame:
    """Read ``name, start, end`` splits of uncompressed text files as ``name, content`` rows.

    Each row contains the lines that start within the split's byte range. A file's leading byte-order mark is
    stripped. ``splits`` may be a streaming DataFrame.
    """

    def read_split(file: BufferedReader, start: int, end: int) -> bytes:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        content = file.read(max(0, end - file.tell()))
        if content and not content.endswith(b"\n"):
            content += file.readline()
        return content if start else content.removeprefix(BOM_UTF8)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            with BufferedReader(
                file_system.open_input_file(f"{root}/{split['name']}")
            ) as file:
                buffer.append(
                    {
                        "name": split["name"],
                        "content": read_split(file, split["start"], split["end"]),
                    }
                )
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ENTRIES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return splits.mapInArrow(read_partition, "name STRING, content BINARY")


def stream_new_files(
    files: DataFrame, manifest_path: str, files_per_batch: int
) -> DataFrame:
    """Append new ``list_files`` rows to the manifest table and return the manifest as a stream.

    Spark then tracks one manifest part file per micro-batch instead of every input file. Part files are committed
    atomically, so an interrupted write cannot cause duplicate entries. Concurrent writers are not supported.
    """
    spark = files.sparkSession
    folder = StoragePath(files.sparkSession, manifest_path)
    folder.file_system.mkdirs(folder.location)
    new_files = stage_table(
        files.join(
            spark.read.schema(files.schema).parquet(manifest_path), "name", "anti"
        )
    )
    if new_files.rows:
        repartitioned = new_files.table.repartition(
            math.ceil(new_files.rows / files_per_batch)
        )
        repartitioned.write.option("maxRecordsPerFile", files_per_batch).parquet(
            manifest_path, mode="append"
        )
    new_files.discard()
    return (
        spark.readStream.schema(files.schema)
        .options(maxFilesPerTrigger=1, maxFileAge="36500d")
        .parquet(manifest_path)
    )
