"""Store intermediate tables in the shared scratch directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmill.session import setting
from barmill.storage import scratch_folder, create_scratch_dir

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use small row groups and check their size from the first row to bound memory usage for very large values.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_table(
    rows: DataFrame, path: str, folders: str | None = None, **options: str
) -> None:
    """Write a new Parquet table, optionally partitioned by the column named in `folders`.

    Shuffle files are cleaned up immediately because they are never read again.
    """
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**PARQUET_OPTIONS | options).parquet(
            path, partitionBy=folders
        )


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` to Parquet and read them back. Without `folder`, files are kept until the application ends."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_dir(spark, 'table')}/{uuid.uuid4().hex}"
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield `stored` bound to a scratch directory that is deleted when the context exits."""
    with scratch_folder(spark, purpose) as folder:
        yield partial(stored, folder=folder)
