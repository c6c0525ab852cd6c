"""Tests for market reports using synthetic bars and hand-calculated results."""

from math import sqrt

import numpy as np

from tests.builders import ALPHA, BETA, GAMMA, bar, make_daily_bars, day, isin


def test_trend_counts_first_day_as_unchanged_and_accumulates_net_advances(answer):
    bars = (
        make_daily_bars(ALPHA, [80, 100, 50])
        + make_daily_bars(BETA, [90, 100, 80])
        + make_daily_bars(GAMMA, [None, 5, 0])
    )
    assert answer("pct_change_trend", bars) == [
        (day("01-03"), 0, 0, 0, 0, 2, 0),
        (day("01-04"), 10, 10, 2, 0, 1, 2),
        (day("01-05"), -62.5, -62.5, 0, 2, 0, 0),
    ]


def test_top_movers_breaks_tie_at_rank_ten_by_lowest_isin(answer):
    bars = [
        row
        for i in range(11)
        for row in make_daily_bars(isin(i), [50 if i == 10 else 90, 100])
    ]
    bars += make_daily_bars(ALPHA, [100, 80]) + make_daily_bars(BETA, [7, 7])
    assert answer("top_movers", bars) == [
        (day("01-04"), "gainer", 1, isin(10), 100, 50, 100),
        *[(day("01-04"), "gainer", 2 + i, isin(i), 100, 10, 100) for i in range(9)],
        (day("01-04"), "loser", 1, ALPHA, 80, -25, 100),
    ]


def test_turnover_rollup_separates_currencies_and_keeps_null_type_group(answer):
    bars = [
        bar(on="02-01", currency="eur", price=2.0),
        bar(securitytype=None),
        bar(BETA, currency=None, price=3.0),
    ]
    assert answer("turnover_rollup", bars) == [
        ("month", None, "2022-03", None, 1, 1, 10, 30),
        ("month", "EUR", "2022-02", None, 1, 1, 10, 20),
        ("month", "EUR", "2022-03", None, 1, 1, 10, 1000),
        ("month_type", None, "2022-03", "Common stock", 1, 1, 10, 30),
        ("month_type", "EUR", "2022-02", "Common stock", 1, 1, 10, 20),
        ("month_type", "EUR", "2022-03", None, 1, 1, 10, 1000),
        ("total", None, None, None, 1, 1, 10, 30),
        ("total", "EUR", None, None, 1, 2, 20, 1020),
        ("type", None, None, "Common stock", 1, 1, 10, 30),
        ("type", "EUR", None, None, 1, 1, 10, 1000),
        ("type", "EUR", None, "Common stock", 1, 1, 10, 20),
    ]


def test_tied_volumes_get_distinct_ranks_and_zero_volume_month_has_null_shares(answer):
    bars = [
        bar(volume=20),
        bar(BETA, volume=20),
        bar(GAMMA, volume=60),
        bar(on="04-01", volume=0),
    ]
    assert answer("volume_concentration", bars) == [
        ("2022-03", ALPHA, 20, 2, 0.2, 0.8),
        ("2022-03", BETA, 20, 3, 0.2, 1),
        ("2022-03", GAMMA, 60, 1, 0.6, 0.6),
        ("2022-04", ALPHA, 0, 1, None, None),
    ]


def test_market_index_compounds_valid_returns_and_applies_gap_return_when_trading_resumes(
    answer,
):
    bars = make_daily_bars(ALPHA, [100, 125, 100, 200]) + make_daily_bars(
        BETA, [100, None, 100]
    )
    assert answer("market_index", bars) == [
        (day("01-03"), 0, 0, None, 100),
        (day("01-04"), 1, 0.25, None, 125),
        (day("01-05"), 2, -0.1, sqrt(0.02), 112.5),
        (day("01-06"), 0, 0, None, 112.5),
    ]


def test_beta_is_two_for_sole_mover_in_pair_and_zero_for_constant_price(answer):
    closes = 100 * np.cumprod([1, *[1.1, 0.8] * 5])
    bars = (
        make_daily_bars(ALPHA, closes)
        + make_daily_bars(BETA, [5] * 11)
        + make_daily_bars(GAMMA, closes[:10], first="02-01")
    )
    assert answer("market_beta", bars) == [(ALPHA, 10, 2, 0, 1), (BETA, 10, 0, 0, None)]


def test_correlations_average_tied_ranks_and_require_two_points_with_nonzero_variance(
    answer,
):
    bars = [
        bar(isin(i), price=price, volume=volume)
        for i, (price, volume) in enumerate([(1, 1), (2, 1), (6, 4)])
    ]
    bars += [bar(on="04-01"), bar(BETA, "04-01", price=1.0), bar(on="05-02")]
    assert answer("monthly_measure_correlations", bars) == [
        ("2022-03", "min_vs_max", 3, 1, 1),
        ("2022-03", "volume_vs_close", 3, 9 / sqrt(14 * 6), 1.5 / sqrt(2 * 1.5)),
        ("2022-04", "min_vs_max", 2, 1, 1),
        ("2022-04", "volume_vs_close", 2, None, None),
        ("2022-05", "min_vs_max", 1, None, None),
        ("2022-05", "volume_vs_close", 1, None, None),
    ]


def test_all_securities_count_as_new_and_none_as_dropped_after_empty_month(answer):
    bars = [
        bar(on="01-03"),
        bar(BETA, "01-31"),
        bar(BETA, "02-01"),
        bar(GAMMA, "02-01", volume=0),
        bar(None, "03-01"),
    ]
    bars += [bar(GAMMA, "04-01"), bar(ALPHA.lower(), "04-01")]
    assert answer("monthly_unique_securities", bars) == [
        ("2022-01", 2, 2, 2, 0),
        ("2022-02", 2, 1, 1, 1),
        ("2022-04", 2, 1, 2, 0),
    ]
