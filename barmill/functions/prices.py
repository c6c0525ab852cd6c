"""Price expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def is_price(value: Column) -> Column:
    """Check that a value is non-null, finite and positive. Never null."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def relative_change(value: Column, base: Column) -> Column:
    """Compute `value / base - 1`; null if the base is null or zero."""
    return try_divide(value, base) - 1


def pct_change_of_close(close: Column, previous_close: Column) -> Column:
    """Compute the change in close as a percentage of the *current* close, rounded to two decimals.

    From 102 to 120 this gives 15.00, not 17.65. The result is 0 if there is no previous close, and null if
    the current close is null or zero.
    """
    return _round_to_two_decimals(
        100 * (1 - try_divide(coalesce(previous_close, close), close))
    )


def pct_change_on_previous(close: Column, previous_close: Column) -> Column:
    """Compute the percentage change from the previous close, rounded to two decimals; 0 if there is no previous close."""
    return _round_to_two_decimals(
        100 * relative_change(close, coalesce(previous_close, close))
    )


def _round_to_two_decimals(value: Column) -> Column:
    # Scale first to round the binary value, as SQL warehouses do; F.round(x, 2) would round its decimal string.
    return F.round(100 * value) / 100
