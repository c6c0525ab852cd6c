"""Distributed file listing for date folders, and a fallback reader for files that Spark can't open.

Spark ignores files whose names start with `_` or a dot, and Hadoop fails on names containing a colon. File names are
chosen upstream, so these files are read by byte range through Arrow's filesystem, with equivalent results.
"""

import codecs
from collections.abc import Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from barmill.frames import empty_frame, local_frame
from barmill.schema import BOOLEAN, LONG, STRING, columns
from barmill.storage import to_arrow_uri, glob_paths, open_filesystem

LISTED_FILES_SCHEMA = columns(folder=STRING, file_name=STRING, file_size=LONG)
RANGE_LINES_SCHEMA = columns(
    LISTED_FILES_SCHEMA, in_first_split=BOOLEAN, line_text=STRING
)
RANGE_BYTES = 16 << 20


def folder_pattern(base_path: str, period: int | date | None) -> str:
    """Build a glob matching the date folders for one year, one day, or all days."""
    date_glob = (
        f"{period:04}-??-??" if isinstance(period, int) else period or "????-??-??"
    )
    return f"{base_path.rstrip('/')}/{date_glob}"


def spark_can_open(path: Column) -> Column:
    """Check whether Spark's built-in readers can discover and open a file with this name or relative path."""
    return ~path.rlike(r"(\A|/)[_./]|:|\._COPYING_\z")


def list_files(
    spark: SparkSession, base_path: str, period: int | date | None, suffix: str
) -> DataFrame:
    """List files ending in `suffix` directly under the date folders. Only the folders are listed on the driver."""
    folders = [
        (path.rpartition("/")[2],)
        for path in glob_paths(spark, folder_pattern(base_path, period))
    ]
    list_partition = partial(_list_folders, to_arrow_uri(spark, base_path), suffix)
    return local_frame(spark, folders, columns(folder=STRING)).mapInArrow(
        list_partition, LISTED_FILES_SCHEMA
    )


def _list_folders(
    uri: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(uri)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        if not filesystem.get_file_info(f"{base_path}/{folder}").is_file:
            files = [
                {
                    "folder": folder,
                    "file_name": file_info.base_name,
                    "file_size": file_info.size,
                }
                for file_info in filesystem.get_file_info(
                    FileSelector(f"{base_path}/{folder}", allow_not_found=True)
                )
                if file_info.is_file and file_info.base_name.endswith(suffix)
            ]
            yield pa.RecordBatch.from_pylist(
                files, to_arrow_schema(LISTED_FILES_SCHEMA)
            )


def read_by_ranges(
    files: DataFrame, base_path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read lines by byte range, splitting large files across tasks. Each line belongs to the range it starts in."""
    start_offsets = sequence(lit(0), col("file_size") - 1, lit(range_bytes))
    ranges = files.where("file_size > 0").select(
        *LISTED_FILES_SCHEMA.names, explode(start_offsets).alias("start")
    )
    if not (range_count := ranges.count()):
        return empty_frame(files.sparkSession, RANGE_LINES_SCHEMA)
    read_partition = partial(
        _read_ranges, to_arrow_uri(files.sparkSession, base_path), range_bytes
    )
    return ranges.repartition(range_count).mapInArrow(
        read_partition, RANGE_LINES_SCHEMA
    )


def _read_ranges(
    uri: str, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(
            f"{base_path}/{entry['folder']}/{entry['file_name']}"
        ) as file:
            start, end = (
                _find_line_start(file, entry["start"] + offset)
                for offset in (0, range_bytes)
            )
            content = file.read_at(end - start, start)
        content = content if entry["start"] else content.removeprefix(codecs.BOM_UTF8)
        lines = [line.decode(errors="replace") for line in content.splitlines()]
        metadata_values = [
            *map(entry.get, LISTED_FILES_SCHEMA.names),
            entry["start"] == 0,
        ]
        metadata_arrays = [pa.repeat(value, len(lines)) for value in metadata_values]
        yield pa.record_batch(
            [*metadata_arrays, lines], schema=to_arrow_schema(RANGE_LINES_SCHEMA)
        )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line boundary at or after `offset`: the start of the file, the byte after a line feed, or EOF."""
    while 0 < offset < file.size():
        chunk = file.read_at(1 << 16, offset - 1)
        if (newline_index := chunk.find(b"\n")) >= 0:
            return offset + newline_index
        offset += len(chunk)
    return min(offset, file.size())


def starts_with_bom(
    spark: SparkSession, base_path: str, relative_path: Column
) -> Column:
    """Check whether a file starts with a UTF-8 byte order mark, which Spark's text reader silently strips."""
    uri = to_arrow_uri(spark, base_path)

    def detect_bom(paths: pa.Array) -> pa.Array:
        filesystem, root = open_filesystem(uri)

        def has_bom(path: str) -> bool:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                return file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

        return pa.array(map(has_bom, paths.to_pylist()), pa.bool_())

    return arrow_udf(detect_bom, BOOLEAN)(relative_path)
