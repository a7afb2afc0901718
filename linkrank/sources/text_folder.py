"""Read directories of text files by line or by file, and write DataFrame rows as individual text files."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    when,
)

from linkrank.operators.joins import LookupTable
from linkrank.scratch import materialize, scratch_scope
from linkrank.session import optimize_small_file_reads, get_size_setting_bytes
from linkrank.sources.listing import (
    get_arrow_uri,
    list_files,
    read_files,
    read_file_splits,
    stream_new_files,
)
from linkrank.sources.storage import StoragePath

SMALL_FILE_BYTES = 2**24

_BYTE_ORDER_MARK = "\ufeff"
_BOM_BYTES = len(_BYTE_ORDER_MARK.encode())
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_MAX_NAME_LENGTH = 200


class TextFolder:
    """A directory tree of UTF-8 files. All readers return ``file_path`` relative to the root directory.

    Following Spark's convention, names starting with ``_`` or ``.`` are treated as hidden and skipped. Set
    ``escaped_names`` for a directory written by ``unpack_files`` to decode the original file names.
    """

    def __init__(self, spark: SparkSession, path: str, escaped_names: bool = False):
        folder = StoragePath(spark, path)
        if not folder.is_folder():
            raise FileNotFoundError(f"there is no folder {path}")
        self.spark = spark
        self.path = path
        self._escaped_names = escaped_names
        self._prefix_length = len(unquote(urlsplit(folder.uri()).path).rstrip("/")) + 1

    def lines(self) -> DataFrame:
        """Return ``file_path, line`` rows, stripping any leading byte-order mark (BOM). Large files are split."""
        return self._scan().select(self._file_path(), col("value").alias("line"))

    def whole_files(self) -> DataFrame:
        """Return ``file_path, file_text`` for every non-empty file. Each file must fit in memory."""
        return self._scan(wholetext=True).select(
            self._file_path(), col("value").alias("file_text")
        )

    def verbatim_lines(self) -> DataFrame:
        """Return ``file_path, line`` for every non-empty line, exactly as stored. Large files are split.

        File listing and reads of small uncompressed files run on executors. Spark's built-in listing and reader
        handle only large or compressed files, unless PyArrow cannot access the directory.
        """
        folder = StoragePath(self.spark, self.path)
        if uri := get_arrow_uri(folder):
            files = list_files(self.spark, uri).filter("size > 0")
            max_bytes = min(
                SMALL_FILE_BYTES,
                get_size_setting_bytes(self.spark, "spark.sql.files.maxPartitionBytes"),
            )
            is_small = (col("size") <= max_bytes) & ~col("name").rlike(
                _COMPRESSED_FILE_PATTERN
            )
            contents = read_files(files.filter(is_small), uri)
            text_df = contents.select(
                self._restored(col("name")),
                col("content").cast("string").alias("value"),
            )
            if remaining_files := files.filter(~is_small).select("name").collect():
                root = folder.absolute()
                paths = [
                    re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{name}")
                    for (name,) in remaining_files
                ]
                text_df = text_df.union(self._verbatim_texts(paths))
        else:
            text_df = self._verbatim_texts([self.path])
        return text_df.select(
            "file_path", explode(split("value", "[\r\n]+")).alias("line")
        ).filter("line <> ''")

    def _verbatim_texts(self, paths: list[str]) -> DataFrame:
        """Read ``paths`` as ``file_path, value`` rows, each containing one or more complete lines.

        Spark's line reader strips the BOM, so it is restored when a file's line lengths fall short of its size.
        This check does not work for compressed files or files that may contain only a BOM, so those are read whole.
        """
        size = col("_metadata.file_size")
        needs_wholetext = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN) | (
            size <= _BOM_BYTES
        )
        lines = (
            self._scan(paths, lineSep="\n")
            .filter(~needs_wholetext)
            .select(self._file_path(), "value", size)
        )
        with optimize_small_file_reads(self.spark):
            records = materialize(
                lines.withColumn("row", monotonically_increasing_id())
            )
        # The last line may have no trailing newline, so the sum can be one byte too high.
        has_bom = (
            F.max("file_size") - F.sum(octet_length("value") + 1) >= _BOM_BYTES - 1
        )
        bom = when(has_bom, _BYTE_ORDER_MARK).alias("mark")
        bom_rows = (
            records.groupBy("file_path")
            .agg(F.min("row").alias("first_row"), bom)
            .drop("file_path")
            .dropna()
        )
        joined = LookupTable.save(bom_rows).attach(records, "row", "left")
        restored = joined.select("file_path", concat_ws("", "mark", "value"))
        return (
            self._scan(paths, wholetext=True)
            .filter(needs_wholetext)
            .select(self._file_path(), "value")
            .union(restored)
        )

    def stream_lines(self, files_per_batch: int) -> DataFrame:
        """Stream ``file_path, line`` rows, processing each file once as it arrives."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files over a week older than the newest one, which can affect moved files.
        stream = reader.option("maxFileAge", "36500d").text(
            self.path, recursiveFileLookup=True
        )
        return stream.select(self._file_path(), col("value").alias("line"))

    def stream_arrivals(self, manifest_path: str, files_per_batch: int) -> DataFrame:
        """Stream ``file_path, line`` rows for the non-empty lines of the uncompressed files currently present.

        Unlike ``stream_lines``, this lists and opens files on executors, so it scales to any number of files. The
        table at ``manifest_path`` tracks file names, and later calls append new ones. PyArrow must be able to access
        the directory.
        """
        if not (uri := get_arrow_uri(StoragePath(self.spark, self.path))):
            raise ValueError(f"PyArrow cannot reach {self.path}; use stream_lines")
        with scratch_scope():
            files = list_files(self.spark, uri).filter("size > 0")
            if not files.filter(col("name").rlike(_COMPRESSED_FILE_PATTERN)).isEmpty():
                raise ValueError(
                    f"{self.path} holds compressed files; use stream_lines"
                )
            new_files = stream_new_files(files, manifest_path, files_per_batch)
        offsets = new_files.selectExpr(
            "name",
            "size",
            f"explode(sequence(0L, size - 1, {SMALL_FILE_BYTES}L)) AS start",
        )
        splits = offsets.selectExpr(
            "name", "start", f"least(size, start + {SMALL_FILE_BYTES}) AS end"
        )
        contents = read_file_splits(
            splits.repartition(
                self.spark.sparkContext.defaultParallelism, "name", "start"
            ),
            uri,
        )
        line = explode(split(col("content").cast("string"), "[\r\n]+")).alias("line")
        return (
            contents.select(self._restored(col("name")), "content")
            .select("file_path", line)
            .filter("line <> ''")
        )

    def _scan(self, paths: list[str] | None = None, **options: str | bool) -> DataFrame:
        with optimize_small_file_reads(self.spark):
            return self.spark.read.text(
                paths or self.path, recursiveFileLookup=True, **options
            )

    def _file_path(self) -> Column:
        absolute_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
        decoded_path = url_decode(replace(absolute_path, lit("+"), lit("%2B")))
        return self._restored(substr(decoded_path, lit(self._prefix_length + 1)))

    def _restored(self, relative_path: Column) -> Column:
        if self._escaped_names:
            relative_path = url_decode(
                regexp_replace(relative_path, r"\+/|!|\.txt$", "")
            )
        return relative_path.alias("file_path")


def unpack_files(files: DataFrame, path: str) -> TextFolder:
    """Write each ``file_path, file_text`` row as a UTF-8 file under ``path``. Null text produces an empty file.

    File names come from the data, so they are percent-encoded to prevent path traversal and to stop Spark from
    treating them as hidden or compressed. ``!`` encodes an empty name, ``+/`` splits a long name across directories,
    and the ``.txt`` suffix avoids collisions with a directory of the same name. Each file is written atomically,
    so task retries are safe.

    Spark cannot set output file names, so PyArrow writes the files using its own credentials. If PyArrow cannot
    access the path, ``ValueError`` is raised before any task starts.
    """
    spark = files.sparkSession
    folder = StoragePath(spark, path)
    folder.file_system.mkdirs(folder.location)
    uri = folder.uri().replace("s3a://", "s3://", 1)
    _require_reachable(uri)

    # Both functions are nested so that they are serialized by value and executors need not import the library.
    def escape_name(name: str) -> str:
        encoded = quote(name, safe="").replace(".", "%2E").replace("_", "%5F") or "!"
        return "+/".join(
            encoded[start : start + _MAX_NAME_LENGTH]
            for start in range(0, len(encoded), _MAX_NAME_LENGTH)
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                target_path = (
                    "/".join([root, *map(escape_name, row["file_path"].split("/"))])
                    + ".txt"
                )
                parent = target_path.rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(row["content"] or b"")
                file_system.move(temp_path, target_path)
            yield batch.select(["file_path"])

    contents = files.hint("rebalance", "file_path").select(
        "file_path", col("file_text").cast("binary").alias("content")
    )
    contents.mapInArrow(write_files, "file_path STRING").write.format("noop").mode(
        "append"
    ).save()
    return TextFolder(spark, path, escaped_names=True)


def _require_reachable(uri: str) -> None:
    try:
        file_system, root = FileSystem.from_uri(uri)
        if file_system.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(root)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"files cannot be unpacked to {uri}, which Spark reaches but PyArrow does not"
        ) from error
