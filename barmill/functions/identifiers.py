"""Validate and normalize International Securities Identification Numbers (ISINs, ISO 6166)."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    conv,
    lit,
    nullif,
    reverse,
    split,
    transform,
    translate,
    trim,
    when,
)

from barmill.functions.text import matches

ISIN_PATTERN = "[A-Z]{2}[A-Z0-9]{9}[0-9]"


def has_isin_format(isin: Column) -> Column:
    """Check for the ISIN format: two uppercase letters, nine uppercase letters or digits, and a digit. Never null."""
    return isin.isNotNull() & matches(isin, ISIN_PATTERN)


def normalize_isin(isin: Column) -> Column:
    """Trim spaces and convert ASCII letters to uppercase; null if the result is empty."""
    return nullif(
        translate(trim(isin), string.ascii_lowercase, string.ascii_uppercase), lit("")
    )


def has_check_digit(isin: Column) -> Column:
    """Validate the Luhn checksum of a well-formed ISIN, with letters mapped to 10-35."""
    digits = array_join(transform(split(isin, ""), lambda char: conv(char, 36, 10)), "")

    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.try_cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), apply_luhn_weight)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
