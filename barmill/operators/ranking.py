"""Ranks and running totals within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, struct

from barmill.storage import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit`), so even a group that
    holds a third of all rows shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add `running_<name>` (inclusive cumulative sum) and `total_<name>` (group total) for each measure.

    `order_by` must have no ties within a group. A plain window would sort each group in one task. Instead,
    the rows are range-partitioned, and each partition is summed independently and offset by the totals of the
    preceding ones. Range boundaries come from sampling, so the partitions are materialized before being reused.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": struct(*group_by), "_range": spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    range_totals = partitioned.groupBy("_group", "_range").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = range_totals.select(
        "_group",
        "_range",
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )
    running_columns = [
        (col(f"_before_{name}") + F.sum(measure).over(running_window)).alias(
            f"running_{name}"
        )
        for name, measure in measures.items()
    ]
    total_columns = [f"total_{name}" for name in measures]
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, *running_columns, *total_columns
    )


def compute_rank_ranges(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, with the range of ranks it spans in ascending order.

    Adds `occurrences`, `first_rank`, `last_rank` and `group_size`. Exact medians and mean ranks can be
    derived from these without moving a whole group to one partition.
    """
    value_counts = df.groupBy(*group_by, value_column).agg(
        count("*").alias("occurrences")
    )
    return with_running_totals(
        value_counts, group_by, [value_column], rows_seen=col("occurrences")
    ).select(
        *value_counts.columns,
        (col("running_rows_seen") - col("occurrences") + 1).alias("first_rank"),
        col("running_rows_seen").alias("last_rank"),
        col("total_rows_seen").alias("group_size"),
    )
