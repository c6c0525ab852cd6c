"""Bar key expressions. A bar is identified by security and minute, ignoring listing, currency and letter case."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    pmod,
    sha1,
    shiftleft,
    substring_index,
    unix_date,
    xxhash64,
)

from barmill.functions.reuse import built_once

# Key columns, in order, mapped to their null placeholders.
KEY_NULL_PLACEHOLDERS = {"isin": "", "trade_date": "nat", "trade_time": "none"}
KEY_SEPARATOR = "_"


@built_once
def key_part(name: str) -> Column:
    """Normalize a key column to a lowercase string, replacing null with its placeholder."""
    return lower(coalesce(col(name).cast("string"), lit(KEY_NULL_PLACEHOLDERS[name])))


@built_once
def key_text() -> Column:
    """The readable key, such as `de000test001_2022-02-28_08:00:00`."""
    return concat_ws(KEY_SEPARATOR, *map(key_part, KEY_NULL_PLACEHOLDERS))


@built_once
def bar_key() -> Column:
    """Return the stored surrogate key: the SHA-1 of `key_text` as 40 hex digits."""
    return sha1(key_text())


@built_once
def key_hash() -> Column:
    """Return a fast 64-bit hash of the key. Collisions are possible, so never rely on it alone for equality."""
    return xxhash64(key_text())


@built_once
def security_day_order() -> Column:
    """Return a numeric sort key that orders by day. It is equal for equal keys and across a security's day."""
    day = coalesce(unix_date("trade_date"), lit(0)).cast("long")
    # Key parts may contain the separator, so equal keys only guarantee equal first and last segments.
    security_hash = pmod(
        xxhash64(substring_index(key_part("isin"), KEY_SEPARATOR, 1)), 2**28
    )
    return shiftleft(day, 28).bitwiseOR(security_hash)


@built_once
def key_order() -> Column:
    """Return a 64-bit sort key that orders bars by day, then by security. It is equal for equal keys.

    Spark can compare only an 8-byte sort prefix without fetching the rows. Sorting by this value first resolves
    nearly every comparison on the prefix, and produces an order that compresses and aggregates well.
    """
    time_hash = pmod(
        xxhash64(substring_index(key_part("trade_time"), KEY_SEPARATOR, -1)), 2**16
    )
    return shiftleft(security_day_order(), 16).bitwiseOR(time_hash)
