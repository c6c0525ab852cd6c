"""String and path expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches a regular expression; null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def file_name(path: Column) -> Column:
    """Return the last segment of a slash-separated path."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the name of a file's parent directory; null if the path has none."""
    return when(
        path.contains("/"), substring_index(substring_index(path, "/", -2), "/", 1)
    )


def file_id(path: Column) -> Column:
    """Hash the parent directory and file name of a URI, so the ID is stable if ancestor directories move."""
    return xxhash64(substring_index(path, "/", -2))


def decode_uri(text: Column) -> Column:
    """Decode a percent-encoded path reported by Spark, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def encode_uri(text: Column) -> Column:
    """Apply the minimal percent-encoding needed to round-trip through `decode_uri`."""
    return replace(text, lit("%"), lit("%25"))
