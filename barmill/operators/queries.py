"""Queries for bar extracts and for each transformation step from delivered bars to the daily fact table.

The per-step queries show the lineage of the fact table's values. Each query takes a session and a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.defaults import DEFAULT_MONTH
from barmill.functions.keys import KEY_NULL_PLACEHOLDERS, bar_key, key_text
from barmill.operators import daily, staging
from barmill.operators.calendar import is_traded_in_month
from barmill.operators.daily import SECURITY_DAY_KEY
from barmill.schema import STAGED_BARS_SCHEMA


def analysis_month_extract(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return the analysis columns for one month of staged bars, with calendar year and month."""
    return staging.with_calendar_parts(
        analysis_projection(spark, data_dir).filter(is_traded_in_month(month))
    )


def analysis_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier, date, time, prices and volume of all staged bars."""
    return Dataset(spark, data_dir).staged().select(*staging.ANALYSIS_COLUMNS)


def bars_with_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged bar with its daily open, close, low, high, previous close and volume."""
    dataset = Dataset(spark, data_dir)
    bars = dataset.staged().select(*KEY_NULL_PLACEHOLDERS, "startprice", "tradedvolume")
    # Compute the key after the join, since it would double the shuffle size.
    return daily.with_daily_metrics(bars, tasks=dataset.tasks).select(
        bar_key().alias("bar_key"), "*"
    )


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged bar with its daily open and close."""
    dataset = Dataset(spark, data_dir)
    bars = dataset.staged().select(*KEY_NULL_PLACEHOLDERS, "startprice", "tradedvolume")
    return daily.with_daily_metrics(
        bars, ["opening_price", "closing_price"], dataset.tasks
    )


def natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable natural key of every delivered bar."""
    return (
        Dataset(spark, data_dir)
        .lake_bars()
        .select(*KEY_NULL_PLACEHOLDERS, key_text().alias("natural_key"))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed surrogate key of every delivered bar."""
    return Dataset(spark, data_dir).raw().select(*KEY_NULL_PLACEHOLDERS, "bar_key")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of every delivered bar."""
    return staging.with_calendar_parts(
        Dataset(spark, data_dir).lake_bars().select(*KEY_NULL_PLACEHOLDERS)
    )


def staging_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows projected to the staging columns, before deduplication."""
    return Dataset(spark, data_dir).raw().select(*STAGED_BARS_SCHEMA.names)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw row retained for each key, so a staged bar can be traced to its first delivery."""
    return staging.deduplicate(
        Dataset(spark, data_dir).raw(), then=["load_date", "file_id", "numberoftrades"]
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars with a null identifier. Any such row blocks a build."""
    return staging.stage_null_identifiers(Dataset(spark, data_dir).lake_bars())


def _select_daily_measures(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return daily.aggregate_daily_measures(Dataset(spark, data_dir).staged()).select(
        *SECURITY_DAY_KEY, *names
    )


def distinct_security_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct security-days in the staged bars, which is the grain of the fact table."""
    return staging.get_staged_security_days(Dataset(spark, data_dir).lake_bars())


def daily_opening_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start price of each security's earliest bar of the day."""
    return _select_daily_measures(spark, data_dir, "opening_price")


def daily_closing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start price of each security's latest bar of the day."""
    return _select_daily_measures(spark, data_dir, "closing_price")


def daily_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's lowest start price of the day."""
    return _select_daily_measures(spark, data_dir, "min_price")


def daily_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's highest start price of the day."""
    return _select_daily_measures(spark, data_dir, "max_price")


def daily_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's daily traded volume."""
    return _select_daily_measures(spark, data_dir, "traded_volume")


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with the close of the security's previous observed day."""
    return daily.with_previous_close(daily_closing_price(spark, data_dir))


def pct_change_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close and its change as a percentage of that same close."""
    return (
        Dataset(spark, data_dir)
        .fact()
        .select(*SECURITY_DAY_KEY, "closing_price", "pct_change_closing_price")
    )
