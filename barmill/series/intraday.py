"""Intraday metrics over clean bars. Each security has at most 1,440 clean bars per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    sequence,
    sqrt,
    substring,
    try_divide,
    when,
)

from barmill.functions.dates import bar_minute, epoch_minute, timestamp_at
from barmill.operators.calendar import (
    market_calendar,
    security_day_window,
    cumulative_window,
)
from barmill.series.candles import with_minute
from barmill.storage import materialize

EXCHANGE_ZONE = "Europe/Berlin"


def with_running_day_metrics(clean_bars: DataFrame) -> DataFrame:
    """Return each bar with the day's running volume, VWAP, high and low, including the current bar."""
    window = cumulative_window(security_day_window())
    running_volume = F.sum("tradedvolume").over(window)
    return clean_bars.select(
        "isin",
        "trade_date",
        "trade_time",
        "endprice",
        running_volume.alias("running_volume"),
        try_divide(
            F.sum(col("endprice") * col("tradedvolume")).over(window), running_volume
        ).alias("running_vwap"),
        F.max("maxprice").over(window).alias("running_high"),
        F.min("minprice").over(window).alias("running_low"),
    )


def detect_breakouts(clean_bars: DataFrame, lookback_minutes: int = 30) -> DataFrame:
    """Return each bar with the price range of the preceding `lookback_minutes`, flagging closes outside that range."""
    lookback_window = security_day_window("minute").rangeBetween(-lookback_minutes, -1)
    ranges = with_minute(clean_bars).select(
        "isin",
        "trade_date",
        "trade_time",
        "endprice",
        count("*").over(lookback_window).alias("prior_bars"),
        coalesce(F.sum("tradedvolume").over(lookback_window), lit(0)).alias(
            "prior_volume"
        ),
        F.max("maxprice").over(lookback_window).alias("prior_high"),
        F.min("minprice").over(lookback_window).alias("prior_low"),
    )
    price = col("endprice")
    breakout = (
        when(price > col("prior_high"), "up")
        .when(price < col("prior_low"), "down")
        .otherwise("none")
    )
    return ranges.withColumn("breakout", breakout).drop("endprice")


def with_bar_returns(clean_bars: DataFrame) -> DataFrame:
    """Add `bar_return`, the log return since the previous bar; null for the first bar of the day."""
    return clean_bars.withColumn(
        "bar_return", log(col("endprice") / lag("endprice").over(security_day_window()))
    )


def compute_daily_volatility(clean_bars: DataFrame) -> DataFrame:
    """Compute realized volatility, downside volatility and the largest absolute bar return per security and day."""
    bar_return = col("bar_return")
    return (
        with_bar_returns(clean_bars)
        .groupBy("isin", "trade_date")
        .agg(
            count(bar_return).alias("return_count"),
            sqrt(F.sum(bar_return * bar_return)).alias("realized_vol"),
            sqrt(F.sum(bar_return * bar_return * (bar_return < 0).cast("int"))).alias(
                "downside_vol"
            ),
            F.max(F.abs(bar_return)).alias("largest_move"),
        )
    )


def compute_half_hour_volume_profile(
    clean_bars: DataFrame, timezone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Compute the mean share of each security's daily volume traded in each half hour of local time.

    Bar timestamps are in UTC, where trading hours shift with daylight saving time. The UTC offset of `timezone`
    must be a multiple of 30 minutes. Days with no volume are excluded.
    """
    slots = clean_bars.groupBy(
        "isin", "trade_date", floor(bar_minute() / 30).alias("slot")
    ).agg(count("*").alias("bars"), F.sum("tradedvolume").alias("volume"))
    # At most 48 rows remain per security and day; all later steps share one shuffle by security.
    day_window = Window.partitionBy("isin", "trade_date")
    active_day_slots = (
        slots.repartition("isin")
        .withColumns(
            {
                "day_volume": F.sum("volume").over(day_window),
                "first_slot": F.min("slot").over(day_window),
            }
        )
        .filter(col("day_volume") > 0)
        .withColumn(
            "days",
            count_if(col("slot") == col("first_slot")).over(Window.partitionBy("isin")),
        )
    )
    local_ts = convert_timezone(
        lit("UTC"), lit(timezone), timestamp_at(col("trade_date"), col("slot") * 30)
    )
    return active_day_slots.groupBy(
        "isin", substring(local_ts.cast("string"), -8, 5).alias("local_slot")
    ).agg(
        F.sum("bars").alias("bars"),
        F.sum("volume").alias("volume"),
        F.sum(col("volume") / col("day_volume") / col("days")).alias("mean_share"),
    )


def compute_hourly_prices(
    clean_bars: DataFrame, first_hour: int = 8, last_hour: int = 17
) -> DataFrame:
    """Return the last price before each full hour, and its age, for every market day in a security's date range.

    Equivalent to an as-of join, but implemented as a forward fill: number the hours of all market days
    sequentially, keep the last bar before each hour, and carry its price forward until the next such bar.
    """
    hours_per_day = last_hour - first_hour + 1
    # Offset from `first_hour`; a value of `hours_per_day` means the first hour of the next market day.
    next_hour = least(
        greatest(floor(col("minute") / 60) + 1 - first_hour, lit(0)), lit(hours_per_day)
    )
    last_bars = materialize(
        with_minute(clean_bars)
        .groupBy("isin", "trade_date", next_hour.alias("next_hour"))
        .agg(
            F.max("minute").alias("minute"),
            max_by("endprice", "minute").alias("endprice"),
        )
    )
    calendar = market_calendar(last_bars).select("day_no", "trade_date")

    window = Window.partitionBy("isin").orderBy("day_no", "next_hour")
    day_start = col("day_no") * hours_per_day
    known_from = col("known_from")
    fill_ranges = (
        last_bars.join(calendar, "trade_date")
        .withColumn("known_from", day_start + col("next_hour"))
        .select(
            "isin",
            "endprice",
            "known_from",
            epoch_minute(col("trade_date"), col("minute")).alias("priced_at"),
            when(lag(known_from).over(window).isNull(), day_start)
            .otherwise(known_from)
            .alias("first"),
            (
                coalesce(lead(known_from).over(window), day_start + hours_per_day) - 1
            ).alias("last"),
        )
    )
    hour_index = col("point")
    hourly_grid = (
        fill_ranges.filter(col("first") <= col("last"))
        .withColumn("point", explode(sequence("first", "last")))
        .withColumn("day_no", floor(hour_index / hours_per_day))
        .join(calendar, "day_no")
    )
    minute = (first_hour + hour_index % hours_per_day) * 60
    has_price = hour_index >= known_from
    return hourly_grid.select(
        "isin",
        timestamp_at(col("trade_date"), minute).alias("snapshot_at"),
        when(has_price, col("endprice")).alias("price"),
        when(
            has_price, epoch_minute(col("trade_date"), minute) - col("priced_at")
        ).alias("age_minutes"),
    )
