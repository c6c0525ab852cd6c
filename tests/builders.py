"""Builders for small test datasets. All securities, names and prices are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.schema import CSV_HEADER, LAKE_BARS_SCHEMA, PRICE_COLUMNS
from barmill.series.candles import build_daily_candles

ALPHA = "DE000TEST001"
BETA = "DE000TEST002"
GAMMA = "IE000TEST003"

# Covers an exact duplicate, out-of-order rows, a month boundary, a date gap, zero volume and a quoted comma.
EXAMPLE_LINES = """\
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-02-28,16:29,102,103,101,103,30,3
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-02-28,08:00,100,101,99,100.5,10,2
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-02-28,12:00,104,109,103,105,20,4
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-02-28,12:00,104,109,103,105,20,4
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-02-28,13:00,98,99,90,97,5,4
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-03-01,08:00,110,111,109,110.5,5,4
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-03-01,16:29,120,122,119,121,15,4
DE000TEST001,AAA,ALPHA AG,Common stock,EUR,1,2022-03-04,09:00,96,97,95,95,8,3
DE000TEST002,BBB,"BETA, INC.",Common stock,EUR,2,2022-03-01,09:00,50,51,49,51,100,5
DE000TEST002,BBB,"BETA, INC.",Common stock,EUR,2,2022-03-02,09:00,50,50,50,50,0,1
DE000TEST002,BBB,"BETA, INC.",Common stock,EUR,2,2022-03-02,10:00,40,42,39,41,60,4
IE000TEST003,,GAMMA FUND,ETF,USD,3,2022-03-02,09:30,10,10,10,10,7,1""".splitlines()

# Expected daily fact rows for EXAMPLE_LINES, calculated by hand.
EXAMPLE_FACT = [
    (ALPHA, date(2022, 2, 28), 100, 102, 98, 104, 0, 65, "2022-02"),
    (ALPHA, date(2022, 3, 1), 110, 120, 110, 120, 15, 20, "2022-03"),
    (ALPHA, date(2022, 3, 4), 96, 96, 96, 96, -25, 8, "2022-03"),
    (BETA, date(2022, 3, 1), 50, 50, 50, 50, 0, 100, "2022-03"),
    (BETA, date(2022, 3, 2), 50, 40, 40, 50, -25, 60, "2022-03"),
    (GAMMA, date(2022, 3, 2), 10, 10, 10, 10, 0, 7, "2022-03"),
]


def day(value: str | date | None) -> date | None:
    """Parse an `MM-dd` string as a date in 2022. Dates and None are returned unchanged."""
    return date.fromisoformat(f"2022-{value}") if isinstance(value, str) else value


def isin(number: int) -> str:
    return f"XS{number:010}"


def bar(
    security=ALPHA,
    on="03-01",
    at="09:00:00",
    price=100.0,
    volume=10,
    folder=None,
    **overrides,
) -> dict:
    """Build a lake row with equal OHLC prices. The load date is `folder`, defaulting to the trade date."""
    return {
        "isin": security,
        "mnemonic": "AAA",
        "securitydesc": "ALPHA AG",
        "securitytype": "Common stock",
        "currency": "EUR",
        "securityid": 1,
        "trade_date": day(on),
        "trade_time": at,
        **dict.fromkeys(PRICE_COLUMNS, price),
        "tradedvolume": volume,
        "numberoftrades": 1,
        "load_date": day(folder or on or "03-01"),
        "file_id": 1,
        **overrides,
    }


def make_arrow_table(
    records: Iterable[Mapping], schema: StructType = LAKE_BARS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    records: Iterable[Mapping],
    schema: StructType = LAKE_BARS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet(
    path: Path | str,
    records: Iterable[Mapping],
    schema: StructType = LAKE_BARS_SCHEMA,
    **options,
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path, **options)


def make_daily_bars(
    security: str,
    closes: Sequence,
    volumes: Sequence | None = None,
    first: str = "01-03",
) -> list[dict]:
    """Build one bar per calendar day starting at `first`, skipping days whose close is None."""
    volumes = [100] * len(closes) if volumes is None else volumes
    return [
        bar(
            security,
            day(first) + timedelta(offset),
            price=float(close),
            volume=int(volume),
        )
        for offset, (close, volume) in enumerate(zip(closes, volumes))
        if close is not None
    ]


def candles(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    return build_daily_candles(make_df(spark, bars))


def write_csv(path: Path, lines: Iterable[str], header: str = CSV_HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")


def write_example_landing(landing_dir: Path) -> str:
    """Write EXAMPLE_LINES as one CSV file per trade date and return the landing directory."""
    for trade_date in {line.split(",")[-8] for line in EXAMPLE_LINES}:
        write_csv(
            landing_dir / trade_date / "bars.csv",
            [line for line in EXAMPLE_LINES if f",{trade_date}," in line],
        )
    return str(landing_dir)


def write_manifest(path: Path, *months: str) -> str:
    path.write_text(json.dumps({"load_date": months}, indent=2))
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(path: str) -> set[str]:
    """List Parquet files under `path`. Each write uses new names, so an unchanged set means nothing was rewritten."""
    return {
        str(file.relative_to(path))
        for file in Path(path).rglob("*.parquet")
        if file.is_file()
    }
