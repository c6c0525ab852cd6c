"""Test time series queries that have no SQL equivalent against Python reference loops and injected events."""

import numpy as np
import pyarrow as pa
import pytest

from barmill.series import queries
from barmill.series.splits import adjust_for_splits
from barmill.series.ticks import detect_price_moves, detect_price_spikes
from tests.builders import bar, candles, make_daily_bars, day, make_df, isin, rows
from tests.compare import assert_same_rows, run_reference_sql


def reference_price_moves(bars):
    for security, history in bars.sort_values(["trade_date", "trade_time"]).groupby(
        "isin"
    ):
        anchor_price = history.endprice.iloc[0]
        event_no = 0
        for row in history.itertuples():
            if abs(row.endprice / anchor_price - 1) >= 0.02:
                event_no += 1
                direction = "up" if row.endprice > anchor_price else "down"
                yield security, event_no, row.trade_date, row.trade_time, anchor_price, row.endprice, direction
                anchor_price = row.endprice


def test_price_moves_match_reference_across_arrow_batches(spark, data_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    expected = sorted(reference_price_moves(run_reference_sql(data_dir, "clean_bars")))
    assert rows(queries.price_move_events(spark, data_dir)) == expected


def test_cumulative_drift_and_large_jump_each_emit_one_price_move(spark):
    prices = {
        "09:00:00": 100.0,
        "09:01:00": 101.5,
        "09:02:00": 103.0,
        "09:03:00": 101.5,
    }
    bars = [
        *[bar(at=time, price=price) for time, price in prices.items()],
        bar(on="03-07", price=50.0),
    ]
    assert rows(
        detect_price_moves(make_df(spark, bars)),
        "event_no",
        "anchor_price",
        "endprice",
        "direction",
    ) == [
        (1, 100, 103, "up"),
        (2, 103, 50, "down"),
    ]


def test_detects_price_spikes_at_day_boundaries_and_mid_session(spark):
    rng = np.random.default_rng(2)
    prices_by_day = [
        rng.normal(mean, 0.5, size)
        for mean, size in [(100, 40), (200, 1), (100, 2), (60, 35), (100, 50)]
    ]
    prices_by_day[4][25] = 10
    bars = [
        bar(on=f"03-0{day_of_month}", at=f"09:{minute:02}:00", price=price)
        for day_of_month, prices in enumerate(prices_by_day, start=1)
        for minute, price in enumerate(prices)
    ]
    prices = [row["endprice"] for row in bars]
    medians = [
        np.median(prices[max(0, n - 5) : n] + prices[n + 1 : n + 6])
        for n in range(len(bars))
    ]
    expected = [
        (row["trade_date"], row["trade_time"], median)
        for row, median in zip(bars, medians)
        if abs(row["endprice"] / median - 1) > 0.2
    ]
    assert len(expected) > 3
    assert (
        rows(
            detect_price_spikes(make_df(spark, bars)),
            "trade_date",
            "trade_time",
            "neighbour_median",
        )
        == expected
    )


def compute_ema(values, alpha):
    ema = list(values[:1])
    for value in values[1:]:
        ema.append(alpha * value + (1 - alpha) * ema[-1])
    return np.array(ema)


def reference_indicators(daily):
    for security, history in daily.sort_values("trade_date").groupby("isin"):
        closes = history.close_price.to_numpy()
        fast = compute_ema(closes, 2 / 13)
        slow = compute_ema(closes, 2 / 27)
        changes = np.diff(closes)
        gains, losses = compute_ema(changes.clip(0), 1 / 14), compute_ema(
            (-changes).clip(0), 1 / 14
        )
        rsi = [
            None,
            *[
                100 * gain / (gain + loss) if gain + loss else None
                for gain, loss in zip(gains, losses)
            ],
        ]
        for values in zip(
            history.trade_date,
            fast,
            slow,
            fast - slow,
            compute_ema(fast - slow, 0.2),
            rsi,
        ):
            yield security, *values


def test_macd_and_rsi_match_reference(spark, data_dir):
    column_names = [
        "isin",
        "trade_date",
        "ema_12",
        "ema_26",
        "macd",
        "macd_signal",
        "rsi_14",
    ]
    expected = pa.table(
        list(zip(*reference_indicators(run_reference_sql(data_dir, "daily_ohlcv")))),
        column_names,
    )
    assert_same_rows(queries.macd_rsi_indicators(spark, data_dir), expected)


@pytest.fixture(scope="module")
def adjusted(spark):
    """Return 40 split-adjusted days for six securities with injected price and volume level shifts."""
    rng = np.random.default_rng(5)
    scenarios = {
        "split": [(20, 1 / 2, 2)],
        "two_splits": [(12, 1 / 3, 3), (28, 5, 1 / 5)],
        "bad_tick": [(20, 10, 1), (21, 1 / 10, 1)],
        "crash": [(20, 1 / 4, 1)],
        "odd_ratio": [(20, 1 / 1.74, 1.74)],
        "too_recent": [(39, 1 / 2, 2)],
    }
    bars = make_daily_bars(isin(1), [7])
    for name, level_shifts in scenarios.items():
        closes = 100 * np.exp(rng.normal(0, 0.01, 40).cumsum())
        volumes = rng.lognormal(8, 0.2, 40)
        for start, price_factor, volume_factor in level_shifts:
            closes[start:] *= price_factor
            volumes[start:] *= volume_factor
        volumes[5] = 0
        bars += make_daily_bars(name, closes, volumes)
    return (
        adjust_for_splits(candles(spark, bars))
        .toArrow()
        .to_pandas()
        .sort_values("trade_date")
    )


def test_distinguishes_splits_from_bad_ticks_and_crashes(adjusted):
    splits = adjusted.dropna(subset="split_ratio")
    assert list(zip(splits["isin"], splits.trade_date, splits.split_ratio)) == [
        ("two_splits", day("01-15"), 3),
        ("split", day("01-23"), 2),
        ("two_splits", day("01-31"), 0.2),
    ]


def test_adjusted_closes_are_continuous_and_end_at_unadjusted_close(adjusted):
    history = adjusted[adjusted["isin"] == "two_splits"]
    assert history.adjustment_factor.unique() == pytest.approx([0.6, 0.2, 1])
    assert history.adjusted_return.abs().max() < 0.05
    np.testing.assert_allclose(
        history.adjusted_return, history.adjusted_close.pct_change(), atol=1e-12
    )
    np.testing.assert_allclose(
        history.adjusted_close * history.adjusted_volume,
        history.close_price * history.volume,
    )
