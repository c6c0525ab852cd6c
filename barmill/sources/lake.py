"""The data lake: typed bars as delivered, including duplicates, partitioned by load date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from barmill.frames import null_safe_isin
from barmill.functions.dates import folder_date
from barmill.functions.statistics import total
from barmill.operators.joins import BROADCAST_ROWS, join_lookup
from barmill.schema import (
    DATE,
    LAKE_BARS_SCHEMA,
    LAKE_FILES_SCHEMA,
    LONG,
    REJECTED_LINES_SCHEMA,
    STRING,
    columns,
)
from barmill.sources.table import get_table
from barmill.storage import materialize

CONVERTED_FILES_SCHEMA = columns(
    folder=STRING, file_id=LONG, fingerprint=LONG, month=STRING
)
# Tracks days whose existing rows were changed by a conversion, making downstream copies stale.
REVISIONS_SCHEMA = columns(load_date=DATE, revision=STRING)


class Lake:
    """The lake tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bars = get_table(spark, root, "lake_bars", LAKE_BARS_SCHEMA, "load_date")
        self.files = get_table(spark, root, "lake_files", LAKE_FILES_SCHEMA)
        self.rejected_lines = get_table(
            spark,
            root,
            "rejected_lines",
            columns(REJECTED_LINES_SCHEMA, month=STRING),
            "month",
        )
        self.converted_files = get_table(
            spark, root, "converted_files", CONVERTED_FILES_SCHEMA, "month"
        )
        self.revisions = get_table(spark, root, "lake_revisions", REVISIONS_SCHEMA)

    def bars_except(self, days: Collection[date]) -> DataFrame:
        """Read the bars for all load dates except `days`. Excluded partitions are pruned before file listing."""
        if partitions := self.bars.partition_names():
            return self.bars.read_partitions(set(partitions) - set(map(str, days)))
        return self.bars.read().filter(~null_safe_isin("load_date", days))


def count_rows_per_day(bars: DataFrame) -> DataFrame:
    """Count the rows per `load_date` as `lake_rows`."""
    return bars.groupBy("load_date").agg(count("*").alias("lake_rows"))


def with_lake_rows(days: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `lake_rows`, the number of bars in each row's `load_date` partition, or 0 if there are none."""
    days_with_counts = days.join(count_rows_per_day(bars), "load_date", "left")
    return days_with_counts.select(
        *days.columns, coalesce("lake_rows", lit(0)).alias("lake_rows")
    )


def rows_per_file(bars: DataFrame) -> DataFrame:
    """Count the rows per `load_date` and `file_id` as `row_count`."""
    return bars.groupBy("load_date", "file_id").agg(count("*").alias("row_count"))


def with_upload_times(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Add `uploaded_at`, the upload time of each bar's source file, or null if the file isn't in `files`."""
    upload_times = files.select("file_id", "uploaded_at")
    file_count = upload_times.count()
    if file_count > BROADCAST_ROWS:
        # A batch usually references only a few files, so filtering the lookup may make it small enough to broadcast.
        upload_times = materialize(
            upload_times.join(bars.select("file_id").distinct(), "file_id")
        )
        file_count = upload_times.count()
    return join_lookup(bars, upload_times, file_count, ["file_id"], "left")


def build_folder_inventory(files: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate object counts, row counts and upload times per date folder. Non-date folders are grouped under null."""
    row_counts = bars.groupBy("file_id").agg(count("*").alias("rows"))
    return (
        files.join(row_counts, "file_id", "left")
        .groupBy(folder_date(col("object_path")).alias("load_date"))
        .agg(
            count("*").alias("objects"),
            count_if(col("rows").isNull()).alias("empty_objects"),
            total("rows").alias("bar_rows"),
            coalesce(F.max("rows"), lit(0)).alias("largest_object_rows"),
            F.min("uploaded_at").alias("first_upload"),
            F.max("uploaded_at").alias("last_upload"),
        )
    )
