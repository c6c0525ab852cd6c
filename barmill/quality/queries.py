"""Profiling and audit queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from barmill.dataset import Dataset
from barmill.quality import audits, gaps, profile
from barmill.schema import BAR_SCHEMA


def _read_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).lake_bars().select(*BAR_SCHEMA.names)


def bar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, null and distinct counts for each column of the source bars."""
    return profile.describe_columns(_read_bar_columns(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the source bars."""
    return profile.shape(_read_bar_columns(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column. Much cheaper than the full profile."""
    return profile.count_nulls(_read_bar_columns(spark, data_dir))


def profile_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct ISINs in the source bars."""
    return _read_bar_columns(spark, data_dir).agg(
        count_distinct("isin").alias("securities")
    )


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `trade_time` values in the source bars, including null."""
    return _read_bar_columns(spark, data_dir).select("trade_time").distinct()


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the symbols, security types and currencies in the source bars by frequency."""
    return profile.value_counts(
        _read_bar_columns(spark, data_dir), ["mnemonic", "securitytype", "currency"]
    )


def frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ISINs in the source bars by frequency to show data skew."""
    ranked = profile.value_counts(_read_bar_columns(spark, data_dir), ["isin"])
    return ranked.select(
        col("column_value").alias("isin"), "row_count", "frequency_rank"
    )


def profile_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar time with its date range, which reveals trading hours and clock shifts."""
    return profile.bar_times(_read_bar_columns(spark, data_dir))


def bar_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load date that violate each validation rule or have a different trade date."""
    return audits.build_quality_scorecard(Dataset(spark, data_dir).lake_bars())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate key's raw rows as exact copies, conflicting versions or different listings."""
    return audits.classify_duplicate_keys(Dataset(spark, data_dir).raw())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and volume per trade date across the raw, staging and daily fact tables."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile(dataset.raw(), dataset.staged(), dataset.fact())


def isin_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ISIN's format and check digit, and flag variants that split a security in the fact table."""
    return audits.classify_identifiers(Dataset(spark, data_dir).lake_bars())


def cross_listing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize same-minute price spreads between each security's listings."""
    return audits.compute_listing_spreads(Dataset(spark, data_dir).lake_bars())


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's runs of market days without bars. The change in close across such a gap is stale."""
    return gaps.find_security_gaps(Dataset(spark, data_dir).clean())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps of at least ten minutes with no bars for any security."""
    return gaps.find_feed_gaps(Dataset(spark, data_dir).lake_bars())
