"""Compact the small files that streaming and catch-up loads leave in date partitions, without changing any row."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, input_file_name, xxhash64

from barmill.frames import collect_distinct_periods
from barmill.functions.statistics import total
from barmill.operators.joins import join_lookup
from barmill.operators.packing import shuffle_compressed
from barmill.sources.table import Table
from barmill.storage import materialize

ROWS_PER_FILE = 1_000_000
# Average rows per task. Groups are hash-partitioned, so this leaves headroom for several to share a task.
ROWS_PER_TASK = 125_000


def get_partition_stats(
    table: Table, partitions: Collection | None = None
) -> DataFrame:
    """Return the row count (`rows`) and file count (`files`) of the given partitions, or of all by default."""
    df = table.read() if partitions is None else table.read_partitions(partitions)
    file_stats = df.groupBy(table.partition_by[0], input_file_name()).count()
    return file_stats.groupBy(table.partition_by[0]).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def compact(
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    partitions: Collection | None = None,
    spare_files: int = 0,
) -> list:
    """Rewrite each fragmented partition to its target file count, and return the rewritten partition values.

    The target is `ceil(rows / rows_per_file)`, with up to `spare_files` extra files tolerated. Other partitions are
    left untouched, so a second run is a no-op. An interruption at any point neither loses nor duplicates rows.
    """
    if len(table.partition_by) != 1 or rows_per_file < 1:
        raise ValueError(
            "Compaction takes a table with one level of folders, and a positive number of rows"
        )
    repartition_fn = partial(_fill_files, table.partition_by[0], rows_per_file)
    table.settle(repartition_fn, rows_per_file)
    target_file_count = ceil(col("rows") / rows_per_file)
    fragmented = get_partition_stats(table, partitions).filter(
        col("files") > target_file_count + spare_files
    )
    if partition_values := collect_distinct_periods(fragmented, table.partition_by[0]):
        table.replace_through_draft(
            table.read_partitions(partition_values), repartition_fn, rows_per_file
        )
    return partition_values


def _fill_files(folder: str, rows_per_file: int, stored: DataFrame) -> DataFrame:
    """Shuffle each table partition's rows into groups of exactly `rows_per_file`. The last group may be smaller.

    A row's number is its index within its file plus the row count of the preceding files. This avoids sorting the
    partition, and lets a large one be written by as many tasks as it has output files.
    """
    indexed = stored.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    row_offset = F.sum("count").over(Window.partitionBy(folder).orderBy("_file")) - col(
        "count"
    )
    file_offsets = materialize(
        indexed.groupBy(folder, "_file")
        .count()
        .select("_file", row_offset.alias("_before"), "count")
    )
    file_count, row_count = file_offsets.agg(count("*"), total("count")).first()
    numbered = join_lookup(
        indexed, file_offsets.drop("count"), file_count, ["_file"], "inner"
    )
    group_id = xxhash64(folder, floor((col("_before") + col("_index")) / rows_per_file))
    return shuffle_compressed(
        numbered.select(*stored.columns, group_id.alias("_group")),
        "_group",
        row_count // ROWS_PER_TASK,
    )
