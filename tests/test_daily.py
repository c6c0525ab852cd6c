"""Tests for building the daily fact table and updating it incrementally."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.frames import local_frame
from barmill.functions.csv_lines import parse_valid_lines
from barmill.operators.daily import (
    CONVENTIONAL_RULES,
    MEASURES,
    update_fact,
    compute_daily_fact,
    with_daily_metrics,
)
from barmill.operators.footprint import Footprint
from barmill.operators.staging import stage_delivered
from barmill.reports.dashboard import build_tiles
from barmill.schema import DAILY_FACT_SCHEMA, STRING, columns
from tests.builders import (
    ALPHA,
    BETA,
    GAMMA,
    EXAMPLE_FACT,
    EXAMPLE_LINES,
    bar,
    day,
    make_df,
    rows,
)
from tests.compare import assert_same_rows


def build_daily_fact(spark, bars):
    return compute_daily_fact(stage_delivered(make_df(spark, bars)))


def test_daily_fact_matches_worked_example(spark):
    bars_df = parse_valid_lines(
        local_frame(
            spark, [(line,) for line in EXAMPLE_LINES], columns(line_text=STRING)
        )
    )
    assert rows(compute_daily_fact(stage_delivered(bars_df))) == EXAMPLE_FACT


def test_dashboard_tiles_match_worked_example(spark):
    march_df = local_frame(spark, EXAMPLE_FACT[1:], DAILY_FACT_SCHEMA)
    assert [
        tile
        for tile in rows(build_tiles(march_df, "2022-03"))
        if not tile[0].endswith("_r")
    ] == [
        ("change_trend", "2022-03-01", None, 7.5),
        ("change_trend", "2022-03-02", None, -12.5),
        ("change_trend", "2022-03-04", None, -25),
        ("min_vs_max", ALPHA, 103, 108),
        ("min_vs_max", BETA, 45, 50),
        ("min_vs_max", GAMMA, 10, 10),
        ("unique_securities", "2022-03", None, 3),
        ("volume_vs_close", ALPHA, 14, 108),
        ("volume_vs_close", BETA, 80, 45),
        ("volume_vs_close", GAMMA, 7, 10),
    ]


def test_conventional_rules_use_ohlc_prices_and_previous_close(spark):
    bars = [
        bar(price=102.0),
        bar(on="03-02", price=110.0, endprice=120.0, minprice=105.0, maxprice=125.0),
    ]
    assert rows(
        compute_daily_fact(make_df(spark, bars), CONVENTIONAL_RULES), *MEASURES
    )[1] == (110, 120, 105, 125, 17.65, 10)


def test_trade_times_sort_lexicographically_with_nulls_first(spark):
    bars = [
        bar(at="08:00:00", price=1.0),
        bar(at=None, price=2.0),
        bar(at="9:00:00", price=3.0),
        bar(at="16:00:00", price=4.0),
        bar(on="03-02", at="08:00:30", price=5.0),
        bar(on="03-02", at="08:00:00", price=6.0),
        bar(on="03-02", at="08:01:00", price=7.0),
    ]
    assert rows(build_daily_fact(spark, bars), "opening_price", "closing_price") == [
        (2, 3),
        (6, 7),
    ]


def test_pct_change_is_null_for_null_close_and_zero_on_next_day(spark):
    bars = [
        bar(price=5.0),
        bar(at="10:00:00", price=None),
        bar(on="03-02", price=8.0),
        bar(on="03-03", price=0.0),
    ]
    assert rows(
        build_daily_fact(spark, bars),
        "trade_date",
        "closing_price",
        "pct_change_closing_price",
    ) == [
        (day("03-01"), None, None),
        (day("03-02"), 8, 0),
        (day("03-03"), 0, None),
    ]


def test_null_keys_have_null_measures_but_undated_bar_sets_previous_close(spark):
    bars = [bar(None), bar(on=None, price=75.0), bar(price=100.0)]
    null_measures = (None,) * len(MEASURES)
    assert rows(build_daily_fact(spark, bars)) == [
        (None, day("03-01"), *null_measures, "2022-03"),
        (ALPHA, None, *null_measures, None),
        (ALPHA, day("03-01"), 100, 100, 100, 100, 25, 10, "2022-03"),
    ]
    enriched_df = with_daily_metrics(stage_delivered(make_df(spark, bars)))
    assert rows(enriched_df, "isin", "closing_price", "prev_closing_price") == [
        (None, None, None),
        (ALPHA, None, None),
        (ALPHA, 100, 75),
    ]


BARS = st.builds(
    bar,
    security=st.sampled_from([ALPHA, ALPHA.lower(), BETA, None]),
    on=st.sampled_from([None, date(2021, 12, 31), "02-28", "03-01", "03-04", "06-01"]),
    at=st.sampled_from([None, "08:00:00", "16:00:00"]),
    price=st.sampled_from([None, 0.0, 1.0, 2.0, 3.0]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(BARS, min_size=15, max_size=30),
    st.lists(BARS, min_size=1, max_size=3),
    st.integers(0, 3),
)
def test_incremental_update_matches_full_rebuild(
    spark, existing_bars, late_bars, max_sparse_keys
):
    staged_df = stage_delivered(make_df(spark, existing_bars + late_bars))
    footprint = Footprint.of_bars(make_df(spark, late_bars), max_sparse_keys)
    assert_same_rows(
        update_fact(
            build_daily_fact(spark, existing_bars),
            footprint.inside(staged_df),
            footprint,
        ),
        compute_daily_fact(staged_df),
    )


def test_footprint_covers_dense_days_in_full_and_sparse_days_by_key(spark):
    footprint = Footprint.of_bars(
        make_df(spark, [bar(ALPHA.lower()), bar(on="03-02"), bar(BETA, "03-02")]), 2
    )
    stored_df = make_df(
        spark,
        [bar(), bar(GAMMA), bar(GAMMA, "03-02"), bar(GAMMA, None), bar(on="03-03")],
    )
    assert rows(footprint.inside(stored_df), "isin", "trade_date") == [
        (ALPHA, day("03-01")),
        (GAMMA, None),
        (GAMMA, day("03-02")),
    ]
    assert rows(footprint.outside(stored_df), "isin", "trade_date") == [
        (ALPHA, day("03-03")),
        (GAMMA, day("03-01")),
    ]
