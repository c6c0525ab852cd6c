"""Master data queries over the data lake's bars. Each query takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.securities import lineage, master


def security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's latest symbol, description, type and currency, plus its listing count and date range."""
    return master.build_security_master(Dataset(spark, data_dir).lake_bars())


def listing_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each listing's ISIN, symbol and description, for point-in-time lookups."""
    return master.build_listing_history(Dataset(spark, data_dir).lake_bars())


def identifier_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ISINs that belong to the same instrument, following ISIN and listing changes transitively."""
    return lineage.resolve_lineages(Dataset(spark, data_dir).lake_bars())
