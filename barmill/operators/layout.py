"""Repartition rows for date-partitioned writes, avoiding skew from high-volume days and hot keys."""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    greatest,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unix_date,
    when,
    xxhash64,
)

from barmill.session import setting

# Like Spark's range partitioning, the layout is based on a sample. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.01
# Row threshold for a hot key, and the maximum number tracked. Any key beyond that limit has under 0.1% of all rows.
HOT_ROWS, HOT_KEYS = 50_000, 1000
# Average bars sorted per task. Buckets are hash-partitioned, so this leaves headroom for several times as many.
ROWS_PER_TASK = 400_000
# Below this average number of bars per file, merging small files is worth a shuffle.
SMALL_FILE_ROWS = 20_000
UNDATED = -(2**31)


def cluster_by_security(bars: DataFrame) -> DataFrame:
    """Cluster bars by security within each partition, which greatly improves shuffle compression."""
    return bars.sortWithinPartitions(F.hash("isin", "securityid"))


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of partitions needed to sort `row_count` bars in memory.

    By default, Spark coalesces partitions by compressed size, which is a fraction of the in-memory size.
    """
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(min_partitions, math.ceil(row_count / ROWS_PER_TASK))


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily scale up shuffle partitions for `row_count`. Unlike `repartition`, this keeps partial aggregation."""
    config_key = "spark.sql.shuffle.partitions"
    return setting(
        spark,
        config_key,
        max(int(spark.conf.get(config_key)), estimate_num_partitions(spark, row_count)),
    )


def repartition_by_key(
    df: DataFrame, num_partitions: int | None, *key_columns: Column | str
) -> DataFrame:
    """Repartition by key into `num_partitions`, or use the session default if no number is given."""
    return (
        df.repartition(num_partitions, *key_columns)
        if num_partitions
        else df.repartition(*key_columns)
    )


@dataclass(frozen=True)
class Layout:
    """Partitioning plan: bucket counts for days that need more than one, and hot keys too large for any bucket."""

    day: Column
    buckets: dict[int, int]
    hot_keys: list[int]
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        date_column: str,
        key: Column | None = None,
        min_split_rows: int = 0,
    ) -> "Layout":
        """Build a layout in which each day's buckets hold at most half of an average shuffle partition.

        `key` is evaluated on the sampled rows only. Days with fewer than `min_split_rows` rows are not split.
        """
        day_number = coalesce(unix_date(date_column), lit(UNDATED))
        sample = df.sample(SAMPLE_FRACTION, 0).select(
            day_number.alias("day"), lit(0 if key is None else key).alias("key")
        )
        hot_key = when(
            col("count") > HOT_ROWS * SAMPLE_FRACTION, struct("count", "key")
        )
        top_hot_keys = F.slice(
            sort_array(collect_list(hot_key), asc=False), 1, HOT_KEYS
        )
        day_stats = (
            sample.groupBy("day", "key")
            .count()
            .groupBy("day")
            .agg(F.sum("count"), top_hot_keys)
            .collect()
        )

        sample_size = sum(count for _, count, _ in day_stats)
        num_partitions = estimate_num_partitions(
            df.sparkSession, sample_size / SAMPLE_FRACTION
        )
        bucket_size = max(
            sample_size / (2 * num_partitions), min_split_rows * SAMPLE_FRACTION
        )
        buckets = {
            day: math.ceil(count / bucket_size)
            for day, count, _ in day_stats
            if count > bucket_size
        }
        hot_keys = sorted(
            (entry for _, _, entries in day_stats for entry in entries), reverse=True
        )[:HOT_KEYS]
        return cls(
            day_number,
            buckets,
            [] if key is None else [entry.key for entry in hot_keys],
            num_partitions,
        )

    def bucket(self, key: Column) -> Column:
        """Return the row's bucket number within its day, based on the hash of `key`."""
        bucket_counts = create_map(
            *[
                lit(value)
                for entry in ({UNDATED: 1} | self.buckets).items()
                for value in entry
            ]
        )
        return pmod(xxhash64(key), coalesce(bucket_counts[self.day], lit(1)))


def repartition_by_day(bars: DataFrame, date_column: str) -> DataFrame:
    """Repartition arbitrarily ordered bars so they can be written by `date_column` without another shuffle."""
    layout = Layout.of(bars, date_column)
    bucket = layout.bucket(
        struct("isin", substring("trade_time", 1, 2), spark_partition_id())
    )
    return (
        cluster_by_security(bars)
        .withColumn("bucket", bucket)
        .repartition(layout.tasks, date_column, "bucket")
        .drop("bucket")
    )


def repartition_if_fragmented(bars: DataFrame, date_column: str) -> DataFrame:
    """Apply `repartition_by_day` unless the current partitioning already produces few or large files."""
    files = (
        bars.select(
            spark_partition_id().alias("task"), struct(date_column).alias("day")
        )
        .groupBy("task", "day")
        .count()
    )
    max_files_if_sorted = count_distinct("task") + count_distinct("day")
    is_fragmented = files.agg(
        F.count("*") > greatest(max_files_if_sorted, F.sum("count") / SMALL_FILE_ROWS)
    ).first()[0]
    return repartition_by_day(bars, date_column) if is_fragmented else bars
