"""Helpers for moving small per-day or per-month datasets in and out of DataFrames."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.functions.statistics import total

EPOCH = date(1970, 1, 1)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def collect_distinct_periods(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a day or month column, sorted with None first.

    The result size is bounded by the number of calendar periods, regardless of row count.
    """
    values = [row[0] for row in df.select(column).distinct().collect()]
    return sorted(values, key=lambda value: (value is not None, value))


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build an `isin` filter in which None matches null. Supports partition and Parquet row group pruning."""
    non_null = [value for value in values if value is not None]
    if non_null and all(type(value) is date for value in non_null):
        # A single SQL expression avoids a dozen JVM calls per date.
        predicate = expr(
            f"`{column}` IN ({', '.join(f'date_from_unix_date({(day - EPOCH).days})' for day in non_null)})"
        )
    else:
        predicate = col(column).isin(non_null)
    return predicate | col(column).isNull() if None in values else predicate


def combine_metrics(key: str, *metric_dfs: DataFrame) -> DataFrame:
    """Combine metrics from several DataFrames into one row per `key`, including null. Missing metrics are 0."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return union_df.groupBy(key).agg(
        *[total(name).alias(name) for name in union_df.columns if name != key]
    )
