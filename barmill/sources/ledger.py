"""The load ledger: one record per completed load of a day. Recorded days are not reloaded."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from barmill.functions.statistics import total
from barmill.schema import LEDGER_SCHEMA, UTC_TIME
from barmill.sources.lake import count_rows_per_day
from barmill.sources.table import Table


def to_utc_seconds(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` (default: now) as a UTC literal truncated to seconds. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC)
    return lit(f"{timestamp:%Y-%m-%d %H:%M:%S}").cast(UTC_TIME)


def build_ledger_records(
    days: DataFrame, finished_at: datetime | None = None
) -> DataFrame:
    """Build one ledger record per distinct `load_date`."""
    return (
        days.select("load_date")
        .distinct()
        .withColumn("last_modified_date", to_utc_seconds(finished_at))
    )


def record_days(
    ledger: Table, days: DataFrame, finished_at: datetime | None = None
) -> None:
    """Append one record per distinct `load_date` to the ledger table."""
    ledger.append(build_ledger_records(days, finished_at))


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ledger kept as a CSV file with the header `load_date,last_modified_date`."""
    return spark.read.csv(
        path, LEDGER_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def get_first_records(ledger: DataFrame) -> DataFrame:
    """Return the record count and earliest record timestamp for each `load_date`."""
    return ledger.groupBy("load_date").agg(
        count("*").alias("ledger_records"),
        F.min("last_modified_date").alias("first_recorded_at"),
    )


def _get_recorded_days(ledger: DataFrame) -> DataFrame:
    # Small enough to broadcast (at most one row per calendar day), which also avoids skew on high-volume days.
    return broadcast(ledger.select("load_date").distinct())


def filter_recorded_days(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose `load_date` is in the ledger."""
    return df.join(_get_recorded_days(ledger), "load_date", "left_semi").select(
        *df.columns
    )


def filter_pending_days(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose `load_date` is not in the ledger."""
    return df.join(_get_recorded_days(ledger), "load_date", "left_anti").select(
        *df.columns
    )


def compute_load_coverage(
    requested_days: DataFrame, ledger: DataFrame, lake_bars: DataFrame
) -> DataFrame:
    """Classify each requested, recorded or delivered day as `loaded`, `pending` or `no_files`."""
    combined = (
        requested_days.withColumn("requested", lit(True))
        .unionByName(ledger, allowMissingColumns=True)
        .unionByName(count_rows_per_day(lake_bars), allowMissingColumns=True)
    )
    daily_stats = combined.groupBy("load_date").agg(
        (count("requested") > 0).alias("requested"),
        count("last_modified_date").alias("ledger_records"),
        F.min("last_modified_date").alias("first_recorded_at"),
        total("lake_rows").alias("lake_rows"),
    )
    status = (
        when(col("ledger_records") > 0, "loaded")
        .when(col("lake_rows") > 0, "pending")
        .otherwise("no_files")
    )
    return daily_stats.withColumn("status", status)
