"""Technical indicators over each security's daily candles. Windows count observed days and ignore calendar gaps."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_from_unix_date,
    row_number,
    size,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from barmill.functions.statistics import median_of
from barmill.operators.calendar import security_history_window, cumulative_window
from barmill.schema import DOUBLE, INT, STRING, columns
from barmill.series.histories import Histories, collect_histories

# Smoothing factors (alpha): the weight of the latest value in each exponential moving average.
FAST_WEIGHT = 2 / 13
SLOW_WEIGHT = 2 / 27
SIGNAL_WEIGHT = 2 / 10
RSI_WEIGHT = 1 / 14

SMOOTHED_SCHEMA = columns(
    isin=STRING,
    day=INT,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    macd_signal=DOUBLE,
    gain=DOUBLE,
    loss=DOUBLE,
)


def compute_bollinger_bands(candles: DataFrame) -> DataFrame:
    """Compute 5- and 20-day SMAs of the close, and bands two standard deviations around the 20-day SMA."""
    window = security_history_window()

    def rolling_agg(days: int, agg_expr: Column) -> Column:
        return when(
            row_number().over(window) >= days,
            agg_expr.over(window.rowsBetween(1 - days, 0)),
        )

    rolling_stats = candles.select(
        "isin",
        "trade_date",
        "close_price",
        rolling_agg(5, avg("close_price")).alias("sma_5"),
        rolling_agg(20, avg("close_price")).alias("sma_20"),
        (2 * rolling_agg(20, stddev_pop("close_price"))).alias("width"),
    )
    sma_20, width = col("sma_20"), col("width")
    return rolling_stats.withColumns(
        {"upper_band": sma_20 + width, "lower_band": sma_20 - width}
    ).drop("width")


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close_price")
    trade_date = col("trade_date")
    # The maximum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown = struct(
        (1 - close / col("peak")).alias("depth"),
        -unix_date(trade_date),
        trade_date,
        "peak",
    )
    drawdowns = candles.withColumn(
        "peak", F.max(close).over(cumulative_window(security_history_window()))
    ).withColumn("worst", F.max(drawdown).over(Window.partitionBy("isin")))
    trough_date = when(col("worst.depth") > 0, col("worst.trade_date"))
    is_at_peak = close >= col("worst.peak")
    return drawdowns.groupBy("isin").agg(
        F.max("worst.depth").alias("max_drawdown"),
        F.max(when(is_at_peak & (trade_date < trough_date), trade_date)).alias(
            "peak_date"
        ),
        F.max(trough_date).alias("trough_date"),
        F.min(when(is_at_peak & (trade_date > trough_date), trade_date)).alias(
            "recovery_date"
        ),
    )


def find_volume_spikes(
    candles: DataFrame, lookback_days: int = 20, min_ratio: float = 5
) -> DataFrame:
    """Return days with at least `min_ratio` times the security's median volume over the previous `lookback_days`."""
    volume = col("volume")
    median_volume = col("usual_volume")
    return (
        candles.withColumn(
            "recent",
            collect_list(volume).over(
                security_history_window().rowsBetween(-lookback_days, -1)
            ),
        )
        .filter(size("recent") == lookback_days)
        .select(
            "isin", "trade_date", volume, median_of(col("recent")).alias("usual_volume")
        )
        .filter((median_volume > 0) & (volume >= min_ratio * median_volume))
        .withColumn("volume_ratio", volume / median_volume)
    )


def compute_macd_and_rsi(candles: DataFrame) -> DataFrame:
    """Compute MACD (12, 26, 9) and RSI (14) of the close, smoothed recursively over each security's full history."""
    smoothed = collect_histories(candles, "close_price").mapInArrow(
        _smooth_closes, SMOOTHED_SCHEMA
    )
    return smoothed.select(
        "isin",
        date_from_unix_date("day").alias("trade_date"),
        "ema_12",
        "ema_26",
        (col("ema_12") - col("ema_26")).alias("macd"),
        "macd_signal",
        try_divide(100 * col("gain"), col("gain") + col("loss")).alias("rsi_14"),
    )


def _smooth_exponentially(
    histories: Histories, series: np.ndarray, alpha: float, first_step: int = 0
) -> np.ndarray:
    """Compute the EMA of each security's slice of a flat series, seeded with its value at index `first_step`."""
    ema = series.copy()
    for _, offsets in islice(histories.steps(), first_step + 1, None):
        ema[offsets] = alpha * series[offsets] + (1 - alpha) * ema[offsets - 1]
    return ema


def _smooth_closes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for closes in map(Histories.of, batches):
        fast_ema = _smooth_exponentially(closes, closes.values, FAST_WEIGHT)
        slow_ema = _smooth_exponentially(closes, closes.values, SLOW_WEIGHT)
        change = np.diff(closes.values, prepend=0.0)
        change[closes.starts] = 0
        gain, loss = (
            _smooth_exponentially(
                closes, np.maximum(delta, 0), RSI_WEIGHT, first_step=1
            )
            for delta in (change, -change)
        )
        signal = _smooth_exponentially(closes, fast_ema - slow_ema, SIGNAL_WEIGHT)
        isins = closes.isins.take(closes.owners)
        yield pa.record_batch(
            [isins, closes.days, fast_ema, slow_ema, signal, gain, loss],
            SMOOTHED_SCHEMA.names,
        )
