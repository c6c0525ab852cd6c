"""Explicit schemas for bars and related tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return `schema` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


BAR_SCHEMA = columns(
    isin=STRING,
    mnemonic=STRING,
    securitydesc=STRING,
    securitytype=STRING,
    currency=STRING,
    securityid=LONG,
    trade_date=DATE,
    trade_time=STRING,
    startprice=DOUBLE,
    maxprice=DOUBLE,
    minprice=DOUBLE,
    endprice=DOUBLE,
    tradedvolume=LONG,
    numberoftrades=LONG,
)
PRICE_COLUMNS = ("startprice", "maxprice", "minprice", "endprice")

# Header row of every CSV file from the exchange: the source column names, in BAR_SCHEMA order.
CSV_HEADER = (
    "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,"
    "StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"
)
CSV_COLUMN_NAMES = dict(zip(BAR_SCHEMA.names, CSV_HEADER.split(",")))

LANDING_FILES_SCHEMA = columns(
    file_id=LONG,
    folder=STRING,
    file_name=STRING,
    header_line=STRING,
    arrived_at=UTC_TIME,
)
LANDING_LINES_SCHEMA = columns(line_id=LONG, file_id=LONG, line_text=STRING)
REJECTED_LINES_SCHEMA = columns(
    folder=STRING, file_name=STRING, line_text=STRING, reason=STRING, occurrences=LONG
)

LAKE_BARS_SCHEMA = columns(BAR_SCHEMA, load_date=DATE, file_id=LONG)
LAKE_FILES_SCHEMA = columns(file_id=LONG, object_path=STRING, uploaded_at=UTC_TIME)

RAW_BARS_SCHEMA = columns(columns(bar_key=STRING), LAKE_BARS_SCHEMA)
STAGED_BARS_SCHEMA = drop_fields(
    RAW_BARS_SCHEMA, "numberoftrades", "load_date", "file_id"
)
DAILY_FACT_SCHEMA = columns(
    isin=STRING,
    trade_date=DATE,
    opening_price=DOUBLE,
    closing_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    pct_change_closing_price=DOUBLE,
    traded_volume=LONG,
    trade_month=STRING,
)

LEDGER_SCHEMA = columns(load_date=DATE, last_modified_date=UTC_TIME)
MANIFEST_FILES_SCHEMA = columns(file_name=STRING, json_text=STRING)
LOAD_REQUESTS_SCHEMA = columns(request_id=LONG, date_arg=STRING, file_arg=STRING)
