"""Resample clean bars into OHLCV candles at intervals from minutes to months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from barmill.functions.dates import bar_minute, timestamp_at
from barmill.functions.prices import relative_change
from barmill.functions.reuse import built_once
from barmill.operators.calendar import security_history_window

# An absolute daily return above this is treated as a split or a bad tick and excluded from statistics.
MAX_USABLE_RETURN = 0.25


@built_once
def _candle_agg_exprs() -> list[Column]:
    # Ordering by the numeric minute rather than the time string keeps this a hash aggregate.
    return [
        min_by("startprice", "minute").alias("open_price"),
        F.max("maxprice").alias("high_price"),
        F.min("minprice").alias("low_price"),
        max_by("endprice", "minute").alias("close_price"),
        F.sum("tradedvolume").alias("volume"),
        count("*").alias("bars"),
    ]


def with_minute(clean_bars: DataFrame) -> DataFrame:
    """Add `minute`, each bar's minutes since midnight."""
    return clean_bars.withColumn("minute", bar_minute())


def build_daily_candles(clean_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one candle per security and day, with its VWAP and close-to-close return.

    `extra_aggs` are additional aggregates over the day's bars, computed without another scan or shuffle.
    """
    vwap = try_divide(
        F.sum(col("endprice") * col("tradedvolume")), F.sum("tradedvolume")
    )
    daily_return = col("daily_return")
    return (
        with_minute(clean_bars)
        .groupBy("isin", "trade_date")
        .agg(*_candle_agg_exprs(), vwap.alias("vwap"), *extra_aggs)
        .withColumn(
            "previous_close", lag("close_price").over(security_history_window())
        )
        .withColumn(
            "daily_return", relative_change(col("close_price"), col("previous_close"))
        )
        .withColumn(
            "usable_return",
            when(F.abs(daily_return) <= MAX_USABLE_RETURN, daily_return),
        )
    )


def build_intraday_candles(
    clean_bars: DataFrame, widths: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Build candles for each bucket width in minutes, aligned to midnight. Empty buckets are omitted."""
    minute = col("minute")
    # Shuffle once, before exploding the bars by width. A security has at most 1,440 bars per day.
    partitioned_bars = with_minute(clean_bars).repartition("isin", "trade_date")
    buckets = partitioned_bars.withColumn(
        "width_minutes", explode(lit(list(widths)))
    ).groupBy(
        "isin",
        "trade_date",
        "width_minutes",
        (minute - minute % col("width_minutes")).alias("first_minute"),
    )
    candles = buckets.agg(*_candle_agg_exprs())
    bucket_start = timestamp_at(col("trade_date"), col("first_minute"))
    return candles.select(
        "isin",
        "width_minutes",
        bucket_start.alias("bucket_start"),
        *candles.columns[4:]
    )


def build_calendar_candles(
    candles: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily candles to weeks, months, quarters or years, with the period-over-period return."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    # Repartition by security so the aggregation and the lag window share one shuffle.
    period_candles = (
        candles.repartition("isin")
        .select("*", inline(array(*periods)))
        .groupBy("isin", "grain", "period_start")
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("trading_days"),
        )
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("isin", "grain").orderBy("period_start")
    )
    return period_candles.withColumn(
        "period_return", relative_change(col("close_price"), previous_close)
    )
