"""Queries that run a job from a data directory's lake into a scratch warehouse and return its output.

The data directory is never modified. Each query takes a session and that directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barmill.dataset import Dataset
from barmill.defaults import DEFAULT_MONTH
from barmill.functions.text import folder_name
from barmill.operators.staging import stage_for_writing
from barmill.plans import build
from barmill.plans.warehouse import Warehouse
from barmill.sources.ledger import build_ledger_records


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table: open, close, low, high, change in close and volume per security."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.staging.replace(
        stage_for_writing(Dataset(spark, data_dir).lake_bars()), rebalance=False
    )
    build.build_fact(warehouse)
    return warehouse.fact.read()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged bars, quarantine those unfit for price analysis, and return the rest."""
    warehouse = Warehouse.in_scratch(spark)
    build.validate_and_store_bars(warehouse, Dataset(spark, data_dir).staged())
    return build.read_clean_bars(warehouse)


def _build_warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    warehouse.fact.replace(Dataset(spark, data_dir).fact())
    return warehouse


def month_slice(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Write the fact table by month and return one month. Price changes still use closes from earlier months."""
    return _build_warehouse_with_fact(spark, data_dir).fact_month(month)


def month_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table by month and return each partition's row count and date range."""
    folder = folder_name(col("_metadata.file_path")).alias("folder")
    fact = (
        _build_warehouse_with_fact(spark, data_dir)
        .fact.read()
        .select(folder, "trade_date")
    )
    return fact.groupBy("folder").agg(
        count("*").alias("fact_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, register it as the Spark SQL view `daily_fact`, and return that view."""
    _build_warehouse_with_fact(spark, data_dir).register_views()
    return spark.table("daily_fact")


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger records for a full load of the lake, timestamped with the latest file upload time."""
    dataset = Dataset(spark, data_dir)
    return build_ledger_records(
        dataset.lake_bars(), dataset.lake_files().agg(F.max("uploaded_at")).first()[0]
    )
