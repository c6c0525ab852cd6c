"""Exact column profiling. Counts are partially aggregated in each task before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, nanvl, when
from pyspark.sql.types import StructField

from barmill.frames import local_frame
from barmill.operators.ranking import with_running_totals
from barmill.schema import DOUBLE, INT, STRING, columns


def _nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    return nanvl(field.name, lit(None)) if field.dataType == DOUBLE else col(field.name)


def shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts as a single row."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count missing values per column in a single scan, without shuffling any input rows."""
    counts = df.agg(
        *[
            count_if(_nan_to_null(field).isNull()).alias(field.name)
            for field in df.schema
        ]
    )
    return counts.unpivot([], df.columns, "column_name", "null_count")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, null and distinct counts.

    Columns are aggregated separately. Column pruning means the Parquet data is still read only once overall, and this
    is cheaper than multiple distinct counts in one aggregation, which would expand every row once per column.
    """
    fields = list(enumerate(df.schema, start=1))
    frequency_dfs = [
        df.groupBy(_nan_to_null(field).alias("value"))
        .count()
        .selectExpr(
            f"{position} AS column_no", "value IS NOT NULL AS is_present", "count"
        )
        for position, field in fields
    ]
    counts = (
        reduce(DataFrame.union, frequency_dfs)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~col("is_present"), col("count"))).alias("null_count"),
            count_if("is_present").alias("distinct_count"),
        )
    )
    schema_df = local_frame(
        df.sparkSession,
        [
            (field.name, position, field.dataType.simpleString())
            for position, field in fields
        ],
        columns(column_name=STRING, column_no=INT, data_type=STRING),
    )
    return (
        schema_df.join(counts, "column_no", "left")
        .fillna(0)
        .select(*schema_df.columns, *counts.columns[1:])
    )


def value_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count each non-null value in the given string columns and rank by descending frequency per column."""
    combination_counts = df.groupBy(*column_names).count()
    counts = (
        combination_counts.unpivot(
            "count", list(column_names), "column_name", "column_value"
        )
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(F.sum("count").alias("row_count"))
    )
    ranked = with_running_totals(
        counts, ["column_name"], [desc("row_count"), "column_value"], rank=lit(1)
    )
    return ranked.select(*counts.columns, col("running_rank").alias("frequency_rank"))


def bar_times(bars: DataFrame) -> DataFrame:
    """Return the row count, day count and date range for each distinct `trade_time`, including null."""
    return (
        bars.groupBy("trade_time", "trade_date")
        .count()
        .groupBy("trade_time")
        .agg(
            F.sum("count").alias("row_count"),
            count("trade_date").alias("day_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
