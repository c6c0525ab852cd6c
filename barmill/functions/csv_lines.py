"""Validate and parse raw CSV lines in the `line_text` column.

Spark's CSV parser is lenient: it reads `50,50` or `1e3` as numbers, and doesn't report which field of a
line is invalid. Lines are therefore validated against the patterns below, and only valid ones are parsed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    when,
)

from barmill.functions.dates import (
    HOUR_MINUTE_PATTERN,
    YEAR_PATTERN,
    parse_clock,
    parse_date,
)
from barmill.functions.reuse import built_once
from barmill.functions.text import matches
from barmill.schema import BAR_SCHEMA, CSV_COLUMN_NAMES, PRICE_COLUMNS

WRONG_FIELD_COUNT = "field_count"


@dataclass(frozen=True)
class FieldType:
    """Validation rule for a typed field: text must be empty, match `pattern` or pass the `also_fits` fallback."""

    pattern: str
    also_fits: Callable[[Column], Column] = lambda text: lit(False)

    def fits(self, text: Column) -> Column:
        return matches(text, f"{self.pattern}|") | self.also_fits(text)


INTEGER_FIELD = FieldType(
    r"-?\d{1,18}+",
    lambda text: matches(text, r"-?\d+") & text.try_cast("long").isNotNull(),
)
NUMBER_FIELD = FieldType(r"-?\d++(?:\.\d++)?+|NaN")
TIME_FIELD = FieldType(HOUR_MINUTE_PATTERN)
# The pattern covers every date except 29 February, which needs a leap year check.
DATE_FIELD = FieldType(
    rf"{YEAR_PATTERN}-(?!02-29|02-3|(?:04|06|09|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])",
    lambda text: parse_date(text).isNotNull(),
)
TYPED_FIELDS = {
    "securityid": INTEGER_FIELD,
    "trade_date": DATE_FIELD,
    "trade_time": TIME_FIELD,
    **dict.fromkeys(PRICE_COLUMNS, NUMBER_FIELD),
    "tradedvolume": INTEGER_FIELD,
    "numberoftrades": INTEGER_FIELD,
}

# Quoted (inner quotes doubled), unquoted or empty. Possessive quantifiers avoid backtracking on long values.
ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
ANY_RECORD_PATTERN = ",".join([f"({ANY_FIELD_PATTERN})"] * len(BAR_SCHEMA))


def _fast_path_field_pattern(name: str) -> str:
    if name not in TYPED_FIELDS:
        return f"(?:{ANY_FIELD_PATTERN})"
    pattern = TYPED_FIELDS[name].pattern
    return f'(?:{pattern}|"(?:{pattern}|)"|)'


FAST_PATH_RECORD_PATTERN = ",".join(map(_fast_path_field_pattern, BAR_SCHEMA.names))


def extract_field_text(name: str) -> Column:
    """Extract a typed field's text without its quotes; empty if the line has the wrong number of fields."""
    raw_field = regexp_extract(
        "line_text", rf"\A{ANY_RECORD_PATTERN}\z", BAR_SCHEMA.names.index(name) + 1
    )
    return regexp_replace(raw_field, r'(?s)\A"(.*)"\z', "$1")


def matches_fast_path() -> Column:
    """Check a line against a single regex that matches nearly all valid lines and no invalid ones."""
    return matches(col("line_text"), FAST_PATH_RECORD_PATTERN)


@built_once
def refusal_reason() -> Column:
    """Return the rejection reason: `field_count` or the header name of the first invalid field; null if valid."""
    reason = when(~matches(col("line_text"), ANY_RECORD_PATTERN), WRONG_FIELD_COUNT)
    for name, field_type in TYPED_FIELDS.items():
        reason = reason.when(
            ~field_type.fits(extract_field_text(name)), CSV_COLUMN_NAMES[name]
        )
    return reason


def is_valid_line() -> Column:
    """Check that a line has 14 correctly typed fields. Per-field checks run only if the fast path fails."""
    return matches_fast_path() | refusal_reason().isNull()


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Replace `line_text`, which must pass `is_valid_line`, with the typed bar columns.

    Empty fields and NaN prices become null. Other text is preserved, since `NA` can be a valid symbol.
    """
    other_columns = [name for name in lines_df.columns if name != "line_text"]
    record = from_csv(
        "line_text", BAR_SCHEMA.simpleString(), {"escape": '"', "mode": "FAILFAST"}
    )
    parsed_df = lines_df.select(*other_columns, record.alias("record")).select(
        *other_columns, "record.*"
    )
    prices = {name: nanvl(name, lit(None)) for name in PRICE_COLUMNS}
    return parsed_df.withColumns(
        {"trade_time": parse_clock(col("trade_time")), **prices}
    )
