"""Queries on delivered data and load status. Each query takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barmill.dataset import Dataset
from barmill.defaults import DEFAULT_YEAR
from barmill.frames import collect_distinct_periods
from barmill.functions.csv_lines import extract_field_text
from barmill.functions.dates import folder_date, format_month, parse_clock, parse_date
from barmill.operators.calendar import days_of_year
from barmill.sources import lake, landing, ledger, manifests


def landing_file_audit(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each landing file's line count, whether the year's conversion reads it, and any skip reason."""
    dataset = Dataset(spark, data_dir)
    return landing.audit_files(dataset.landing_files(), dataset.landing_lines(), year)


def preview_rows(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the first five parsed bars of each landing file included in the year's conversion."""
    dataset = Dataset(spark, data_dir)
    return landing.preview_files(dataset.landing_files(), dataset.landing_lines(), year)


def _count_field_values(lines_df: DataFrame, field_name: str) -> DataFrame:
    grouped = lines_df.groupBy(extract_field_text(field_name).alias("field_text"))
    return grouped.agg(count("*").alias("line_count"))


def parse_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its line count and parsed date (null if invalid)."""
    value_counts_df = _count_field_values(
        Dataset(spark, data_dir).landing_lines(), "trade_date"
    )
    return value_counts_df.withColumn("trade_date", parse_date(col("field_text")))


def parse_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw time string with its line count and parsed time (null if invalid)."""
    value_counts_df = _count_field_values(
        Dataset(spark, data_dir).landing_lines(), "trade_time"
    )
    return value_counts_df.withColumn("trade_time", parse_clock(col("field_text")))


def parquet_lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake bars pending load, from date partitions not yet recorded in the ledger."""
    dataset = Dataset(spark, data_dir)
    return dataset.lake.bars_except(
        collect_distinct_periods(dataset.ledger(), "load_date")
    )


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, empty object count, row count and upload times per lake date partition."""
    dataset = Dataset(spark, data_dir)
    return lake.build_folder_inventory(dataset.lake_files(), dataset.lake_bars())


def load_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per lake file and load date, with the date from the file path to detect misplaced rows."""
    dataset = Dataset(spark, data_dir)
    paths_df = dataset.lake_files().select(
        "file_id", "object_path", folder_date(col("object_path")).alias("path_date")
    )
    return lake.rows_per_file(dataset.lake_bars()).join(paths_df, "file_id", "left")


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake row count for each month listed in each valid manifest."""
    days_df = manifest_date_spine(spark, data_dir).filter("is_valid")
    grouped = days_df.groupBy(
        "file_name", format_month(col("load_date")).alias("load_month")
    )
    return grouped.agg(F.sum("lake_rows").alias("lake_rows"))


def manifest_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's dates with their lake row counts. An invalid manifest yields one null-date row."""
    dataset = Dataset(spark, data_dir)
    days_df = manifests.explode_manifest_days(
        manifests.parse_manifests(dataset.manifests())
    )
    return lake.with_lake_rows(days_df, dataset.lake_bars())


def date_spine(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return every calendar date in the year with its lake row count."""
    return lake.with_lake_rows(
        days_of_year(spark, year), Dataset(spark, data_dir).lake_bars()
    )


def ledger_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ledger record for each date in the lake, or nulls if the date was never loaded."""
    dataset = Dataset(spark, data_dir)
    first_records_df = ledger.get_first_records(dataset.ledger()).drop("ledger_records")
    return lake.count_rows_per_day(dataset.lake_bars()).join(
        first_records_df, "load_date", "left"
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates requested by the manifests and whether the lake has data for each."""
    dataset = Dataset(spark, data_dir)
    requested_days_df = manifests.get_requested_days(
        manifests.parse_manifests(dataset.manifests())
    )
    return lake.with_lake_rows(requested_days_df, dataset.lake_bars()).withColumn(
        "has_files", col("lake_rows") > 0
    )


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates pending backfill: requested by a manifest but missing from the ledger."""
    return ledger.filter_pending_days(
        date_coverage(spark, data_dir), Dataset(spark, data_dir).ledger()
    )


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status (loaded, pending or no files) and load time of each requested, recorded or delivered date."""
    dataset = Dataset(spark, data_dir)
    requested_days_df = manifests.get_requested_days(
        manifests.parse_manifests(dataset.manifests())
    )
    return ledger.compute_load_coverage(
        requested_days_df, dataset.ledger(), dataset.lake_bars()
    )
