"""Tests for time series queries using synthetic bars and hand-calculated results."""

from datetime import datetime
from math import hypot, log

from tests.builders import ALPHA, BETA, GAMMA, bar, make_daily_bars, day


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2022, 3, 1, hour, minute)


def test_resampling_starts_new_bucket_on_the_hour_for_every_interval(answer):
    bars = [
        bar(at="09:54:00", price=10.0, volume=1),
        bar(at="10:00:00", price=30.0, volume=4),
    ]
    bars.append(
        bar(
            at="09:59:00",
            volume=2,
            startprice=20.0,
            maxprice=25.0,
            minprice=5.0,
            endprice=21.0,
        )
    )
    assert answer("resample_bars", bars) == [
        (ALPHA, 5, make_timestamp(9, 50), 10, 10, 10, 10, 1, 1),
        (ALPHA, 5, make_timestamp(9, 55), 20, 25, 5, 21, 2, 1),
        (ALPHA, 5, make_timestamp(10), 30, 30, 30, 30, 4, 1),
        (ALPHA, 15, make_timestamp(9, 45), 10, 25, 5, 21, 3, 2),
        (ALPHA, 15, make_timestamp(10), 30, 30, 30, 30, 4, 1),
        (ALPHA, 60, make_timestamp(9), 10, 25, 5, 21, 3, 2),
        (ALPHA, 60, make_timestamp(10), 30, 30, 30, 30, 4, 1),
    ]


def test_weekly_candles_end_on_sunday_and_returns_skip_empty_periods(answer):
    bars = [
        bar(on="01-30", price=10.0),
        bar(on="01-31", price=20.0),
        bar(on="03-01", price=15.0),
    ]
    assert answer("period_candles", bars) == [
        (ALPHA, "month", day("01-01"), 10, 20, 10, 20, 20, 2, None),
        (ALPHA, "month", day("03-01"), 15, 15, 15, 15, 10, 1, -0.25),
        (ALPHA, "week", day("01-24"), 10, 10, 10, 10, 10, 1, None),
        (ALPHA, "week", day("01-31"), 20, 20, 20, 20, 10, 1, 1),
        (ALPHA, "week", day("02-28"), 15, 15, 15, 15, 10, 1, -0.25),
    ]


def test_snapshots_use_strictly_earlier_bars_and_forward_fill_inactive_days(answer):
    bars = [
        bar(price=10.0),
        bar(on="03-04", at="16:59:00", price=20.0),
        bar(BETA, "03-02", "17:00:00"),
    ]
    assert answer("price_snapshots", bars) == [
        *[(ALPHA, make_timestamp(hour), None, None) for hour in (8, 9)],
        *[(ALPHA, make_timestamp(hour), 10, 60 * (hour - 9)) for hour in range(10, 18)],
        *[
            (ALPHA, datetime(2022, 3, 2, hour), 10, 60 * (24 + hour - 9))
            for hour in range(8, 18)
        ],
        *[
            (ALPHA, datetime(2022, 3, 4, hour), 10, 60 * (72 + hour - 9))
            for hour in range(8, 17)
        ],
        (ALPHA, datetime(2022, 3, 4, 17), 20, 1),
        *[(BETA, datetime(2022, 3, 2, hour), None, None) for hour in range(8, 18)],
    ]


def test_running_vwap_is_null_until_volume_is_positive_and_resets_daily(answer):
    bars = [bar(price=50.0, volume=0), bar(at="09:01:00", price=10.0, volume=1)]
    bars += [
        bar(at="09:02:00", price=30.0, volume=3),
        bar(on="03-02", price=7.0, volume=2),
    ]
    assert answer("running_vwap", bars) == [
        (ALPHA, day("03-01"), "09:00:00", 50, 0, None, 50, 50),
        (ALPHA, day("03-01"), "09:01:00", 10, 1, 10, 50, 10),
        (ALPHA, day("03-01"), "09:02:00", 30, 4, 25, 50, 10),
        (ALPHA, day("03-02"), "09:00:00", 7, 2, 7, 7, 7),
    ]


def test_trailing_range_uses_inclusive_thirty_minute_lookback(answer):
    prices = {
        "09:00:00": 10.0,
        "09:30:00": 12.0,
        "09:31:00": 11.0,
        "10:00:00": 12.0,
        "10:31:00": 99.0,
    }
    assert [
        row[2:]
        for row in answer(
            "trailing_range",
            [bar(at=time, price=price) for time, price in prices.items()],
        )
    ] == [
        ("09:00:00", 0, 0, None, None, "none"),
        ("09:30:00", 1, 10, 10, 10, "up"),
        ("09:31:00", 1, 10, 12, 12, "down"),
        ("10:00:00", 2, 20, 12, 11, "none"),
        ("10:31:00", 0, 0, None, None, "none"),
    ]


def test_realized_volatility_excludes_overnight_returns(answer):
    bars = [
        bar(),
        bar(at="09:01:00", price=300.0),
        bar(at="15:00:00", price=150.0),
        bar(on="03-02", price=1.0),
    ]
    bars += [bar(on="03-03"), bar(on="03-03", at="10:00:00", price=200.0)]
    assert answer("realized_volatility", bars) == [
        (ALPHA, day("03-01"), 2, hypot(log(3), log(2)), log(2), log(3)),
        (ALPHA, day("03-02"), 0, None, None, None),
        (ALPHA, day("03-03"), 1, log(2), 0, log(2)),
    ]


def test_volume_profile_uses_local_time_across_dst_start(answer):
    bars = [
        bar(on="03-27", at="00:59:00", volume=1),
        bar(on="03-27", at="01:00:00", volume=3),
    ]
    bars += [bar(on="03-26", at="02:29:00", volume=100), bar(on="03-28", volume=0)]
    assert answer("intraday_volume_profile", bars) == [
        (ALPHA, "01:30", 1, 1, 0.125),
        (ALPHA, "03:00", 2, 103, 0.875),
    ]


def test_moving_averages_and_bands_are_null_until_window_is_full(answer):
    result = [
        row[3:]
        for row in answer(
            "moving_average_bands",
            make_daily_bars(ALPHA, [9] * 10 + [None] + [11] * 20),
        )
    ]
    assert result[3:5] == [(None, None, None, None), (9, None, None, None)]
    assert result[18:20] == [(11, None, None, None), (11, 10, 12, 8)]
    assert result[29:] == [(11, 11, 11, 11)]


def test_max_drawdown_uses_latest_peak_and_earliest_trough(answer):
    bars = (
        make_daily_bars(ALPHA, [100, 100, 50, 50, 100, 50])
        + make_daily_bars(BETA, [1, 1, 2])
        + make_daily_bars(GAMMA, [8, 6, 7])
    )
    assert answer("max_drawdown", bars) == [
        (ALPHA, 0.5, day("01-04"), day("01-05"), day("01-07")),
        (BETA, 0, None, None, None),
        (GAMMA, 0.25, day("01-03"), day("01-04"), None),
    ]


def test_volume_spike_requires_five_times_median_of_previous_twenty_days(answer):
    bars = make_daily_bars(ALPHA, [1] * 22, [10] * 10 + [30] * 9 + [9999, 100, 149])
    bars += make_daily_bars(BETA, [1] * 21, [0] * 20 + [500])
    assert answer("volume_spikes", bars) == [(ALPHA, day("01-23"), 100, 20, 5)]


def test_price_move_reference_price_persists_across_days_without_events(answer):
    prices = [
        ("03-01", 100.0),
        ("03-01", 101.0),
        ("03-02", 99.0),
        ("03-03", 102.0),
        ("03-03", 101.0),
        ("03-03", 50.0),
    ]
    bars = [
        bar(on=date, at=f"09:0{minute}:00", price=price)
        for minute, (date, price) in enumerate(prices)
    ]
    assert answer("price_move_events", [*bars, bar(BETA, price=1.0)]) == [
        (ALPHA, 1, day("03-03"), "09:03:00", 100, 102, "up"),
        (ALPHA, 2, day("03-03"), "09:05:00", 102, 50, "down"),
    ]
