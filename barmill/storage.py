"""Path and scratch directory utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3"}


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob, or an empty list if none match."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Concatenate in the JVM: fetching elements individually takes several Py4J calls per path.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Recursively search `folder` and return the first Parquet file path found, avoiding a full listing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        path = entries.next().getPath().toString()
        if path.endswith(".parquet"):
            return path
        if "=" in path.rpartition("/")[2] and (
            data_file := find_any_data_file(spark, path)
        ):
            return data_file
    return None


def read_small_files(spark: SparkSession, pattern: str) -> list[tuple[str, bytes]]:
    """Return the name and content of each file matching a path or glob, even names Spark ignores or can't parse."""
    dir_pattern, separator, name_pattern = pattern.rpartition("/")
    contents = []
    for path in glob_paths(spark, dir_pattern or separator or "."):
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        # Bypass local checksums: Hadoop can't build the checksum path for a file name containing a colon.
        read_fs = (
            filesystem.getRawFileSystem()
            if filesystem.getUri().getScheme() == "file"
            else filesystem
        )
        files = {
            entry.getPath().getName(): entry.getPath()
            for entry in read_fs.listStatus(hadoop_path)
            if entry.isFile()
        }
        if name_pattern in files:
            files = {name_pattern: files[name_pattern]}
        else:
            matcher = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")(
                name_pattern
            )
            files = {
                file_name: file_path
                for file_name, file_path in files.items()
                if matcher.matches(file_name)
            }
        for file_name, file_path in files.items():
            if not (file_name.startswith(".") and file_name.endswith(".crc")):
                with closing(read_fs.open(file_path)) as stream:
                    contents.append((file_name, bytes(stream.readAllBytes())))
    return contents


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `OSError` if the file system reports failure."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} couldn't be renamed")


def encode_folder_path(spark: SparkSession, path: str) -> str:
    """Return a directory's host and absolute path as they appear in its files' `_metadata.file_path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = urlsplit(filesystem.makeQualified(hadoop_path).toUri().toString())
    return f"{uri.netloc}{uri.path}".rstrip("/")


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a fully qualified URI that `open_filesystem` can resolve inside a task."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = urlsplit(filesystem.makeQualified(hadoop_path).toUri().toASCIIString())
    return f"{ARROW_SCHEMES.get(uri.scheme, uri.scheme)}://{uri.netloc}{uri.path}"


def open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `to_arrow_uri`."""
    return pyarrow.fs.FileSystem.from_uri(uri)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="barmill-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared scratch root. It is deleted when the application exits."""
    path = f"{get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared scratch root and delete it when the context exits."""
    path = create_scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch directory so that it survives executor loss."""
    context = df.sparkSession.sparkContext
    root = get_scratch_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()
