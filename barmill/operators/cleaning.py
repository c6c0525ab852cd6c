"""Validation rules that a bar must pass to be used for price analysis."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, when

from barmill.functions.dates import is_stamped
from barmill.functions.identifiers import has_isin_format
from barmill.functions.prices import is_price
from barmill.functions.reuse import built_once
from barmill.schema import PRICE_COLUMNS


@built_once
def rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is never null. The range check applies only when all prices are valid."""
    has_valid_prices = reduce(
        operator.and_, [is_price(col(name)) for name in PRICE_COLUMNS]
    )
    low = col("minprice")
    high = col("maxprice")
    volume = col("tradedvolume")
    return {
        "isin": has_isin_format(col("isin")),
        "stamp": is_stamped(),
        "price": has_valid_prices,
        "range": ~has_valid_prices
        | (col("startprice").between(low, high) & col("endprice").between(low, high)),
        "volume": volume.isNotNull() & (volume >= 0),
    }


@built_once
def is_clean() -> Column:
    """Check whether a bar passes all validation rules."""
    return reduce(operator.and_, rules().values())


def filter_clean_bars(staged: DataFrame) -> DataFrame:
    """Return the staged bars that pass all validation rules: at most one per security, date and minute."""
    return staged.filter(is_clean())


def with_rule_violations(staged: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of the rules that each bar violates, or null for a clean bar."""
    # Unlike `array_compact`, `array_remove` keeps the projection in whole-stage codegen.
    violations = array_remove(
        array(
            *[
                when(predicate, "").otherwise(name)
                for name, predicate in rules().items()
            ]
        ),
        "",
    )
    return staged.withColumn("broken_rules", when(~is_clean(), violations))
