"""Time series queries over clean bars. Each query takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.series import candles, indicators, intraday, splits, ticks


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLCV candles with VWAP and close-to-close returns."""
    return Dataset(spark, data_dir).candles()


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each security's bars into 5-, 15- and 60-minute candles."""
    return candles.build_intraday_candles(Dataset(spark, data_dir).clean())


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly candles with period-over-period returns."""
    return candles.build_calendar_candles(Dataset(spark, data_dir).candles())


def price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of all securities, with the forward-filled price and its age."""
    return intraday.compute_hourly_prices(Dataset(spark, data_dir).clean())


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the day's running volume, VWAP, high and low."""
    return intraday.with_running_day_metrics(Dataset(spark, data_dir).clean())


def trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its security's trailing 30-minute price range and a breakout flag."""
    return intraday.detect_breakouts(Dataset(spark, data_dir).clean())


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's daily realized volatility from its bar-to-bar returns."""
    return intraday.compute_daily_volatility(Dataset(spark, data_dir).clean())


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's mean share of daily volume per half hour of local time."""
    return intraday.compute_half_hour_volume_profile(Dataset(spark, data_dir).clean())


def price_spike_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely bad ticks: bars that deviate by more than 20% from the median of the ten surrounding bars."""
    dataset = Dataset(spark, data_dir)
    return ticks.detect_price_spikes(dataset.clean(), tasks=dataset.tasks)


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event each time a security's price has moved at least 2% since the previous event."""
    dataset = Dataset(spark, data_dir)
    return ticks.detect_price_moves(dataset.clean(), tasks=dataset.tasks)


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long moving averages of the close, and Bollinger Bands at two standard deviations."""
    return indicators.compute_bollinger_bands(Dataset(spark, data_dir).candles())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdowns(Dataset(spark, data_dir).candles())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a security traded at least five times its trailing median volume."""
    return indicators.find_volume_spikes(Dataset(spark, data_dir).candles())


def macd_rsi_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD trend and RSI momentum indicators over each security's full history."""
    return indicators.compute_macd_and_rsi(Dataset(spark, data_dir).candles())


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits from prices and return split-adjusted closes and volumes."""
    return splits.adjust_for_splits(Dataset(spark, data_dir).candles())
