"""Judging and parsing of CSV lines. The lines are made up, and many are corrupted on purpose."""

import csv
import io
from calendar import monthrange

from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.frames import local_frame
from barmill.functions.csv_lines import (
    is_valid_line,
    matches_fast_path,
    parse_valid_lines,
    refusal_reason,
)
from barmill.schema import BAR_SCHEMA, CSV_HEADER, STRING, columns
from tests.odd_tables import VALID_LINE, EDGE_CASE_LINES


def make_lines_df(spark, lines):
    return local_frame(spark, [(line,) for line in lines], columns(line_text=STRING))


def make_csv_line(**overrides: str) -> str:
    return ",".join(
        (dict(zip(BAR_SCHEMA.names, VALID_LINE.split(","))) | overrides).values()
    )


def test_rejection_reason_reports_first_invalid_field(spark):
    expected = {
        VALID_LINE: None,
        "," * 13: None,
        make_csv_line(securitydesc='"a,b"', tradedvolume=str(2**63 - 1)): None,
        make_csv_line(securitydesc='"' + '""x' * 20_000 + '"'): None,
        "   ": "field_count",
        VALID_LINE + ",": "field_count",
        make_csv_line(securitydesc='"never closed'): "field_count",
        CSV_HEADER: "SecurityID",
        make_csv_line(trade_date="2022-02-29", trade_time="25:00"): "Date",
        make_csv_line(trade_time="08:05:00", endprice="#ERR"): "Time",
        make_csv_line(startprice='"50,50"'): "StartPrice",
        make_csv_line(maxprice="1e3"): "MaxPrice",
        make_csv_line(minprice=" 1"): "MinPrice",
        make_csv_line(endprice="Inf"): "EndPrice",
        make_csv_line(tradedvolume=str(2**63)): "TradedVolume",
        make_csv_line(numberoftrades="2.5"): "NumberOfTrades",
    }
    assert (
        dict(
            make_lines_df(spark, expected)
            .select("line_text", refusal_reason())
            .collect()
        )
        == expected
    )


def test_fast_path_never_accepts_invalid_lines(spark):
    assert (
        make_lines_df(spark, EDGE_CASE_LINES)
        .filter(matches_fast_path() & refusal_reason().isNotNull())
        .isEmpty()
    )


def test_accepts_only_valid_calendar_dates(spark):
    expected = {
        make_csv_line(trade_date=f"{year}-{month:02}-{day:02}"): 1 <= month <= 12
        and 1 <= day <= monthrange(year, month)[1]
        for year in (1900, 2000, 2020, 2022)
        for month in range(14)
        for day in range(33)
    }
    assert (
        dict(
            make_lines_df(spark, expected)
            .select("line_text", is_valid_line())
            .collect()
        )
        == expected
    )


TEXTS = st.none() | st.text(" ,\"\\#\tNAé;'\U0001f4c8", min_size=1, max_size=6)
INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)
PRICES = st.none() | st.integers(-(10**9), 10**9).map(
    lambda thousandths: thousandths / 1000
)
TIMES = st.none() | st.times().map(lambda time: f"{time:%H:%M}:00")
BARS = st.tuples(
    *[TEXTS] * 5,
    INTEGERS,
    st.none() | st.dates(),
    TIMES,
    *[PRICES] * 4,
    INTEGERS,
    INTEGERS,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(BARS, min_size=20, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_bars_round_trip_through_csv(spark, bars, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        (*bar[:7], bar[7] and bar[7][:5], *bar[8:]) for bar in bars
    )
    lines = make_lines_df(spark, buffer.getvalue().splitlines())
    assert [
        tuple(row.values())
        for row in parse_valid_lines(lines.filter(is_valid_line()))
        .toArrow()
        .to_pylist()
    ] == bars
