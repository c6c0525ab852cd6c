"""Conform bars written by other tools to the canonical bar schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType, StructField, TimestampType

from barmill.functions.dates import parse_clock, format_time
from barmill.schema import BAR_SCHEMA, CSV_COLUMN_NAMES

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
NANOS_PER_DAY = 1000 * MICROS_PER_DAY


class MissingColumnError(ValueError):
    """Raised when the source schema is missing a required column."""


def conform_to_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the bar columns of `df`, renamed and cast to `BAR_SCHEMA`, followed by the columns in `keep`.

    Columns are matched case-insensitively and in any order, by canonical or CSV header name. Other columns
    are dropped. A value that can't be cast fails the job instead of becoming null.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    source_fields = {
        name: fields_by_name.get(name)
        or fields_by_name.get(CSV_COLUMN_NAMES[name].lower())
        for name in BAR_SCHEMA.names
    }
    source_fields |= {name: fields_by_name.get(name.lower()) for name in keep}
    missing_columns = [name for name, field in source_fields.items() if field is None]
    if missing_columns:
        raise MissingColumnError(
            f"No column for {', '.join(missing_columns)} among {', '.join(df.columns)}"
        )
    cast_columns = [
        _cast_column(source_fields[field.name], field).alias(field.name)
        for field in BAR_SCHEMA
    ]
    return df.select(
        *cast_columns, *[col(source_fields[name].name).alias(name) for name in keep]
    )


def _cast_column(source: StructField, target: StructField) -> Column:
    value = col(source.name)
    is_integer = isinstance(source.dataType, IntegralType)
    if target.name == "trade_time":
        return (
            _time_from_micros(value)
            if is_integer
            else coalesce(parse_clock(value), value)
        )
    if source.dataType == target.dataType:
        return value
    if target.name == "trade_date" and is_integer:
        return _date_from_ticks(value, NANOS_PER_DAY)
    if target.name == "trade_date" and isinstance(source.dataType, TimestampType):
        return _date_from_ticks(unix_micros(value), MICROS_PER_DAY)
    error_message = concat(
        lit(f"{source.name} isn't a {target.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return when(
        value.isNotNull(),
        coalesce(value.try_cast(target.dataType), raise_error(error_message)),
    )


def _date_from_ticks(ticks: Column, ticks_per_day: int) -> Column:
    return date_from_unix_date(floor(ticks / ticks_per_day).cast("int"))


def _time_from_micros(micros: Column) -> Column:
    seconds = floor(micros / MICROS_PER_SECOND)
    return format_time(floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)


def read_layouts(
    spark: SparkSession, paths: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet folders, each with its own schema, and union them as bars. Duplicates are preserved."""
    return reduce(
        DataFrame.unionByName,
        [conform_to_schema(spark.read.parquet(path), keep) for path in paths],
    )
