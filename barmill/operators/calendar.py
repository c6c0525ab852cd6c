"""Time-ordered window specs and calendar helpers.

These windows are safe at any scale because their partition sizes are bounded by the calendar, not by data volume.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, explode, last_day, lit, sequence

from barmill.frames import collect_distinct_periods, local_frame
from barmill.schema import DATE, LONG, columns

MARKET_CALENDAR_SCHEMA = columns(
    day_no=LONG, trade_date=DATE, previous_market_day=DATE, next_market_day=DATE
)


def security_history_window() -> WindowSpec:
    """Return a per-security window ordered by date, nulls first. Expects one row per security and day."""
    return Window.partitionBy("isin").orderBy("trade_date")


def security_day_window(order_by: Column | str = "trade_time") -> WindowSpec:
    """Return a window per security and day, in time order by default. A partition holds at most 1,440 clean bars."""
    return Window.partitionBy("isin", "trade_date").orderBy(order_by)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def market_history_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for data already aggregated to one row per day."""
    return Window.orderBy("trade_date")


def market_calendar(df: DataFrame) -> DataFrame:
    """Return the trade dates in `df` with a zero-based index and previous/next dates. One row per day, so broadcast."""
    days = collect_distinct_periods(
        df.filter(col("trade_date").isNotNull()), "trade_date"
    )
    calendar_rows = zip(range(len(days)), days, [None, *days], [*days[1:], None])
    return broadcast(
        local_frame(df.sparkSession, calendar_rows, MARKET_CALENDAR_SCHEMA)
    )


def days_of_year(spark: SparkSession, year: int) -> DataFrame:
    """Return one `load_date` row for each calendar day of `year`."""
    days = sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    return spark.range(1).select(explode(days).alias("load_date"))


def month_of(day: date) -> str:
    """Format a date as `yyyy-MM`."""
    return day.isoformat()[:7]


def month_start(month: str) -> date:
    """Return the first day of a `yyyy-MM` month. Raises `ValueError` for any other format."""
    return datetime.strptime(month, "%Y-%m").date()


def is_traded_in_month(month: str) -> Column:
    """Check whether `trade_date` falls in `month`, using a range filter to allow predicate pushdown."""
    first_day = lit(month_start(month))
    return col("trade_date").between(first_day, last_day(first_day))
