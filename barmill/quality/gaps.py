"""Gap detection: missing trading days per security and intraday outages of the whole feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag

from barmill.functions.dates import is_stamped, minute_of_day
from barmill.operators.calendar import market_calendar, security_history_window
from barmill.storage import materialize


def find_security_gaps(clean_bars: DataFrame) -> DataFrame:
    """Find consecutive market days without bars between two observed days of each security.

    A market day is any day on which at least one security traded, so no weekend or holiday calendar is needed.
    """
    security_days = materialize(clean_bars.select("isin", "trade_date").distinct())
    security_window = security_history_window()
    intervals = security_days.join(market_calendar(security_days), "trade_date").select(
        "isin",
        lag("trade_date").over(security_window).alias("last_seen"),
        col("trade_date").alias("next_seen"),
        lag("next_market_day").over(security_window).alias("gap_start"),
        col("previous_market_day").alias("gap_end"),
        (col("day_no") - lag("day_no").over(security_window) - 1).alias("missing_days"),
    )
    return intervals.filter(col("missing_days") > 0)


def find_feed_gaps(bars: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find intraday gaps of at least `min_minutes` with no bars for any security."""
    active_minutes = (
        bars.filter(is_stamped()).select("trade_date", "trade_time").distinct()
    )
    intervals = active_minutes.select(
        "trade_date",
        lag("trade_time")
        .over(Window.partitionBy("trade_date").orderBy("trade_time"))
        .alias("last_active"),
        col("trade_time").alias("next_active"),
    )
    gap_minutes = (
        minute_of_day(col("next_active")) - minute_of_day(col("last_active")) - 1
    )
    return intervals.withColumn("silent_minutes", gap_minutes).filter(
        col("silent_minutes") >= min_minutes
    )
