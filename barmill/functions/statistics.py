"""Aggregates that are well defined for constant, empty and partially null data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    get,
    lit,
    shiftright,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Check that a group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def steady_mean(value: Column | str) -> Column:
    """Compute the mean. A constant group returns its exact value, so rounding error can't mask that it is constant."""
    return when(has_multiple_values(value), avg(value)).otherwise(
        F.min(value).cast("double")
    )


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant across those pairs."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def median_of(values: Column) -> Column:
    """Compute the exact median of a short array without nulls; null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2
