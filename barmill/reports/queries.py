"""Dashboard and market report queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barmill.dataset import Dataset
from barmill.defaults import DEFAULT_MONTH
from barmill.operators.staging import get_staged_security_days
from barmill.plans import queries as trial_builds
from barmill.reports import dashboard, market, sketches
from barmill.sources.table import Table
from barmill.storage import create_scratch_dir


def monthly_dashboard(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Build a month's dashboard tiles: securities traded, volume vs. close, low vs. high, and price change trend."""
    return dashboard.build_tiles(
        trial_builds.month_slice(spark, data_dir, month), month
    )


def _build_scatter_data(spark: SparkSession, data_dir: str, pair: str) -> DataFrame:
    points = dashboard.compute_scatter_points(Dataset(spark, data_dir).fact()).filter(
        col("measure_pair") == pair
    )
    x, y = dashboard.MEASURE_PAIRS[pair]
    return points.select(
        "trade_month", "isin", col("x").alias(f"mean_{x}"), col("y").alias(f"mean_{y}")
    )


def volume_vs_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily volume and mean closing price per security and month."""
    return _build_scatter_data(spark, data_dir, "volume_vs_close")


def min_vs_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily low and mean daily high per security and month."""
    return _build_scatter_data(spark, data_dir, "min_vs_max")


def monthly_unique_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct securities traded each month, with month-over-month churn."""
    return dashboard.compute_security_churn(
        get_staged_security_days(Dataset(spark, data_dir).lake_bars())
    )


def monthly_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Pearson and Spearman correlations for mean volume vs. close and mean low vs. high."""
    return dashboard.compute_measure_correlations(Dataset(spark, data_dir).fact())


def pct_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's daily mean and median change in close, advancers, decliners and advance-decline line."""
    return market.compute_market_breadth(Dataset(spark, data_dir).fact())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.find_top_movers(Dataset(spark, data_dir).fact())


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover, volume and active securities by currency, month and security type, with subtotals."""
    return market.rollup_turnover(Dataset(spark, data_dir).clean())


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all securities by monthly volume, with individual and cumulative shares of the monthly total."""
    return market.compute_volume_shares(Dataset(spark, data_dir).clean())


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index (base 100) and the daily dispersion of returns."""
    return market.compute_equal_weight_index(Dataset(spark, data_dir).candles())


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's beta, alpha and R-squared against the equal-weighted market."""
    return market.compute_betas(Dataset(spark, data_dir).candles())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct security and bar counts per day, per month and overall from stored daily sketches."""
    sketch_table = Table(
        spark,
        create_scratch_dir(spark, "daily-sketches"),
        sketches.DAILY_SKETCHES_SCHEMA,
    )
    sketch_table.append(
        sketches.build_daily_sketches(Dataset(spark, data_dir).lake_bars()),
        rebalance=False,
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_bar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of bar volume and price per month and security type."""
    return sketches.estimate_bar_quantiles(Dataset(spark, data_dir).lake_bars())


def approx_frequent_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent securities in each month's feed, with estimated row counts."""
    return sketches.find_frequent_securities(Dataset(spark, data_dir).lake_bars())
