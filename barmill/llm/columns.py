"""Preserve input columns through joins without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_columns` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )


def unpack_rows(packed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the struct created by `pack_rows` and keep `extra_columns`, replacing packed columns of the same name."""
    original_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed_df.select(
        *[col("row")[name].alias(name) for name in original_columns], *extra_columns
    )
