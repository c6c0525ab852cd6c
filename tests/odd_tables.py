"""Build a data directory of synthetic bars and related tables covering all known data quality issues."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from barmill import schema
from tests.builders import EXAMPLE_LINES, bar, isin, write_parquet

# Covers a year boundary, a month without bars, and the US and European daylight saving time transitions.
DAYS = [date(2021, 12, 27) + timedelta(n) for n in range(5)] + [
    date(2022, 2, 20) + timedelta(n) for n in range(50)
]
TIMES = [
    "00:00",
    "00:20",
    "02:30",
    "07:59",
    "08:00",
    "08:01",
    "08:30",
    "08:31",
    "09:02",
    "16:59",
    "17:00",
    "23:50",
]

EDGE_CASE_VALUES = {
    "isin": [
        None,
        "",
        " ",
        "xs0000000001",
        " XS0000000002 ",
        "XS00000",
        "XS0000000003\n",
        "US0378331005",
        "é_nat",
    ],
    "mnemonic": [None, "", "NA", "aaa"],
    "securitydesc": [None, 'A "B", C', "～", "\U0001f4c8", "x" * 5000],
    "securitytype": [None, "", "etf"],
    "currency": [None, "eur", "USD"],
    "securityid": [None, -1, 2**62],
    "trade_date": [None],
    "trade_time": [
        None,
        "",
        "none",
        "NONE",
        "8:00:00",
        "08:00:30",
        "24:00:00",
        "08:00:00\n",
    ],
    **dict.fromkeys(
        schema.PRICE_COLUMNS,
        [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0, 1e4],
    ),
    "tradedvolume": [None, 0, -7, 2**40],
    "numberoftrades": [None, -1],
}

VALID_LINE = "DE000TEST001,NA, A ,ETF,EUR,7,2022-03-01,8:5,1.5,2,-1,NaN,3,4"
EDGE_CASE_LINES = [
    VALID_LINE,
    "",
    "   ",
    "," * 13,
    ",".join(['""'] * 14),
    ",".join(f'"{field}"' for field in VALID_LINE.split(",")),
    schema.CSV_HEADER,
    VALID_LINE + ",",
    VALID_LINE[:30],
    "#" + VALID_LINE,
    *[
        VALID_LINE.replace(" A ", text)
        for text in ['"""A"", B"', '""""', '5" disk', '"open', '"a"b', "a\\", "Żółć"]
    ],
    *[
        VALID_LINE.replace("2022-03-01", text)
        for text in ["2020-02-29", "2022-02-29", "2022-04-31", "2022-3-1"]
    ],
    *[
        VALID_LINE.replace("8:5", text)
        for text in ["23:59", "24:00", "08:60", "08:05:00", " 8:5"]
    ],
    *[
        VALID_LINE.replace("1.5", text)
        for text in ['"1,5"', "1e3", "Inf", "nan", "1.5d", "007.50"]
    ],
    *[
        VALID_LINE.replace(",3,", f",{text},")
        for text in [2**63 - 1, 2**63, -(2**63), "3.0", "0" * 25 + "3"]
    ],
]

MANIFESTS = {
    "good.json": '{\n "load_date": ["2022-3", "2022-03", "2020-02"],\n "note": {"load_date": 1}\n}\n',
    "with space+plus.json": '{"load_date": ["2021-12"]}',
    "empty_list.json": '{"load_date": []}',
    "zero_bytes.json": "",
    "array.json": '[{"load_date": ["2022-04"]}]',
    "two_objects.json": '{"load_date": ["2022-04"]} {"load_date": []}',
    "comma_between.json": '{"load_date": ["2022-04"]}, {"load_date": []}',
    "trailing_text.json": '{"load_date": ["2022-04"]} x',
    "broken_later.json": '{"load_date": ["2022-04"], "note": oops}',
    "single_quotes.json": "{'load_date': ['2022-04']}",
    "capitals.json": '{"LOAD_DATE": ["2022-04"]}',
    "number.json": '{"load_date": [202204]}',
    "nested.json": '{"load_date": [["2022-04"]]}',
    "padded.json": '{"load_date": ["2022-04 "]}',
    "line_break.json": '{"load_date": ["2022-04\\n"]}',
    "null_entry.json": '{"load_date": ["2022-04", null]}',
    "month_zero.json": '{"load_date": ["2022-00"]}',
    "text.json": '{"load_date": "2022-04"}',
}
VALID_MANIFESTS = ["empty_list.json", "good.json", "with space+plus.json"]


def make_edge_case_bars() -> list[dict]:
    rng = random.Random(7)
    bars = []
    for security_number in range(1, 15):
        price = rng.uniform(5, 200)
        for day_index, day in enumerate(DAYS):
            if rng.random() < (0.9 if security_number == 14 else 0.1):
                continue
            for trade_time in sorted(rng.sample(TIMES, rng.randint(1, 5))):
                # Security 13 has a constant price. Securities 1 to 6 form a chain: 1 to 5 later reuse the next securityid.
                price = (
                    10.1
                    if security_number == 13
                    else round(price * math.exp(rng.gauss(0, 0.02)), 2)
                )
                bar_price = price * (
                    10 if rng.random() < 0.005 and security_number != 13 else 1
                )
                bars.append(
                    bar(
                        isin(security_number),
                        day,
                        f"{trade_time}:00",
                        bar_price,
                        int(rng.lognormvariate(3, 1.5)),
                        maxprice=bar_price + 0.25,
                        securitytype="ETF" if security_number % 2 else "Common stock",
                        securityid=security_number
                        + (security_number < 6 and day_index > 20),
                        file_id=day_index - 10,
                    )
                )
    for original in rng.sample(bars, 700):
        duplicate = dict(original)
        for column in rng.sample(sorted(EDGE_CASE_VALUES), rng.randint(0, 3)):
            duplicate[column] = rng.choice(EDGE_CASE_VALUES[column])
        if duplicate["isin"] is None:
            duplicate |= {"load_date": DAYS[-1], "file_id": 70}
        elif rng.random() < 0.3:
            duplicate |= {
                "load_date": rng.choice([*DAYS, date(2022, 4, 22)]),
                "file_id": rng.randint(50, 65),
            }
        bars.append(duplicate)
    rng.shuffle(bars)
    return bars


def _make_lake_files() -> list[tuple]:
    files = [
        (
            day_index - 10,
            f"lake/{day}/part {day_index}+%.parquet",
            datetime.combine(day + timedelta(1), time(8, 0, 0, 500)),
        )
        for day_index, day in enumerate(DAYS)
    ]
    paths = [
        "top.parquet",
        "2022-03-01",
        "lake/2022-02-30/a.parquet",
        "lake/2022-03-01/old/a.parquet",
        "lake/x/b",
    ]
    late_files = [
        (50 + n, path, datetime(2022, 3, 13 + n, 2, 30)) for n, path in enumerate(paths)
    ]
    return [
        *files,
        *late_files,
        (80, "lake/2022-03-01/empty.parquet", datetime(2022, 3, 2)),
    ]


def _make_landing_files() -> list[tuple]:
    standard_header = schema.CSV_HEADER
    files = [
        ("2022-03-01", "a.csv", standard_header),
        ("2022-03-01", "b (1)+50% [é].csv", standard_header),
        ("2022-02-28", "a.csv", standard_header),
        ("2021-12-31", "a.csv", standard_header),
        ("2022-02-30", "a.csv", standard_header),
        ("2022-03-01/2022-03-02", "a.csv", standard_header),
        ("2022-03-01/kind=x.csv", "a.csv", standard_header),
        ("2022-03-02", "a.CSV", standard_header),
        ("2022-03-02", "a.csv.tmp", standard_header),
        ("2022-03-02", "lower.csv", standard_header.lower()),
        ("2022-03-02", "blank_first.csv", ""),
        ("2022-03-02", "headless.csv", VALID_LINE),
        ("2022-03-03", "header_only.csv", standard_header),
        ("2022-03-04", "zero.csv", None),
    ]
    return [
        (file_id, *file, datetime(2022, 3, 20) - timedelta(file_id))
        for file_id, file in enumerate(files)
    ]


def _make_landing_lines() -> list[tuple]:
    rng = random.Random(3)
    lines = [
        (file_id, line)
        for file_id in [*range(12), 99]
        for line in rng.sample(
            EDGE_CASE_LINES * 2 + EXAMPLE_LINES, len(EDGE_CASE_LINES) * 2
        )
    ]
    return [(3 * index, *line) for index, line in enumerate(lines)][::-1]


def _make_requests() -> list[tuple]:
    date_requests = [
        (text, None)
        for text in [
            None,
            "2022-03-30",
            "2022-03-30",
            "2022-3-30",
            "2022-01-15",
            "",
            "2022-03-31 ",
        ]
    ]
    manifest_requests = [
        (None, name)
        for name in ["null", "None", "", "none", "absent.json", *MANIFESTS, "good.json"]
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(
            [*date_requests, ("bad", "good.json"), *manifest_requests]
        )
    ][::-1]


def write_edge_case_tables(folder: Path, *, with_rows: bool = True) -> str:
    """Write all tables to `folder` and return its path. If `with_rows` is false, write only their schemas."""
    ledger_dates = [*DAYS[:30:2], DAYS[10], date(2021, 1, 1)]
    tables = {
        "lake_files": (schema.LAKE_FILES_SCHEMA, _make_lake_files()),
        "landing_files": (schema.LANDING_FILES_SCHEMA, _make_landing_files()),
        "landing_lines": (schema.LANDING_LINES_SCHEMA, _make_landing_lines()),
        "load_ledger": (
            schema.LEDGER_SCHEMA,
            [
                (day, datetime.combine(day + timedelta(2), time(6)))
                for day in ledger_dates
            ],
        ),
        "backfill_manifests": (schema.MANIFEST_FILES_SCHEMA, MANIFESTS.items()),
        "load_requests": (schema.LOAD_REQUESTS_SCHEMA, _make_requests()),
    }
    write_parquet(
        folder / "lake_bars.parquet", make_edge_case_bars() if with_rows else []
    )
    for name, (table_schema, rows) in tables.items():
        records = [dict(zip(table_schema.names, row)) for row in rows]
        write_parquet(
            folder / f"{name}.parquet", records if with_rows else [], table_schema
        )
    return str(folder)
