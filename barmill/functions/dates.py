"""Date, month and time-of-day expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    flatten,
    floor,
    last_day,
    lit,
    lpad,
    sequence,
    substring,
    substring_index,
    transform,
    unix_date,
    when,
)

from barmill.functions.reuse import built_once
from barmill.functions.text import folder_name, matches

MINUTES_PER_DAY = 24 * 60

YEAR_PATTERN = r"(?!0000)\d{4}"
DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
MONTH_PATTERN = rf"{YEAR_PATTERN}-(?:0?[1-9]|1[0-2])"
HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
BAR_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:00"


def parse_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format; null if invalid."""
    return when(matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse `yyyy-MM` or `yyyy-M` as the first day of that month; null if invalid."""
    return when(matches(text, MONTH_PATTERN), text.try_cast("date"))


def parse_clock(text: Column) -> Column:
    """Normalize a source time such as `8:05` to the storage format `08:05:00`; null if invalid."""
    hour = substring_index(text, ":", 1)
    minute = substring_index(text, ":", -1)
    return when(matches(text, HOUR_MINUTE_PATTERN), format_time(hour, minute))


def format_time(hour: Column, minute: Column, second: Column | int = 0) -> Column:
    """Format an hour, minute and second as `HH:mm:ss`."""
    hh, mm, ss = (
        lpad(lit(part).cast("string"), 2, "0") for part in (hour, minute, second)
    )
    return concat(hh, lit(":"), mm, lit(":"), ss)


def folder_date(path: Column) -> Column:
    """Parse the name of a file's parent directory as a date; null if it isn't one."""
    return parse_date(folder_name(path))


def format_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(date.cast("string"), 1, 7)


def days_of_months(month_starts: Column) -> Column:
    """Expand an array of month start dates into all dates in those months."""
    return flatten(
        transform(month_starts, lambda start: sequence(start, last_day(start)))
    )


def is_bar_time(time: Column) -> Column:
    """Check that a stored time is a valid minute boundary, `HH:mm:00`. Never null."""
    return time.isNotNull() & matches(time, BAR_TIME_PATTERN)


@built_once
def is_stamped() -> Column:
    """Check that a bar has a valid timestamp: a non-null date and a time that passes `is_bar_time`."""
    return col("trade_date").isNotNull() & is_bar_time(col("trade_time"))


def minute_of_day(time: Column) -> Column:
    """Convert a time that passes `is_bar_time` to minutes since midnight."""
    return substring(time, 1, 2).try_cast("int") * 60 + substring(time, 4, 2).try_cast(
        "int"
    )


def format_minute_of_day(minute: Column) -> Column:
    """Format minutes since midnight as `HH:mm:00`. Inverse of `minute_of_day`."""
    return format_time(floor(minute / 60), minute % 60)


def epoch_minute(date: Column, minute: Column) -> Column:
    """Convert a date and minute of day to minutes since the Unix epoch."""
    return unix_date(date).cast("long") * MINUTES_PER_DAY + minute


def epoch_second(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since the Unix epoch, rounding down."""
    minute = F.hour(timestamp) * 60 + F.minute(timestamp)
    return epoch_minute(timestamp.cast("date"), minute) * 60 + F.second(timestamp)


def timestamp_at(date: Column, minute: Column) -> Column:
    """Return the `timestamp_ntz` that is `minute` minutes after the start of `date`."""
    return date.cast("timestamp_ntz") + expr("INTERVAL 1 MINUTE") * minute


@built_once
def bar_minute() -> Column:
    """Return the `minute_of_day` of a bar that passes `is_stamped`."""
    return minute_of_day(col("trade_time"))


def bar_timestamp() -> Column:
    """Return the start timestamp of a bar that passes `is_stamped`."""
    return timestamp_at(col("trade_date"), bar_minute())
