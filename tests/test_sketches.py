"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand

from barmill.reports import queries, sketches
from tests.builders import day, rows
from tests.compare import run_reference_sql


@pytest.fixture(scope="module")
def dated_bars(data_dir):
    bars = run_reference_sql(data_dir, "raw_bars").dropna(subset="trade_date")
    dates = bars.trade_date.astype(str)
    return bars.assign(
        day=dates,
        month=dates.str[:7],
        total="all",
        securitytype=bars.securitytype.fillna("missing"),
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir, dated_bars):
    expected = [
        (
            grain,
            label,
            len(bars),
            *[
                pytest.approx(bars[name].nunique(), rel=0.05)
                for name in ("isin", "bar_key")
            ],
        )
        for grain in ("day", "month", "total")
        for label, bars in dated_bars.groupby(grain)
    ]
    assert rows(queries.approx_distinct_counts(spark, data_dir)) == expected


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir, dated_bars):
    estimates = (
        queries.approx_bar_quantiles(spark, data_dir)
        .fillna("missing")
        .toArrow()
        .to_pandas()
    )
    groups = dict(
        list(
            estimates.sort_values("percentile_no").groupby(
                ["trade_month", "securitytype", "measure_name"]
            )
        )
    )
    for (month, security_type), bars in dated_bars.groupby(["month", "securitytype"]):
        for measure in ("tradedvolume", "startprice"):
            values = np.sort(bars[measure].dropna())
            if len(values):
                actual = groups.pop((month, security_type, measure))
                probabilities = actual.percentile_no / 100
                assert list(actual.percentile_no) == [1, 25, 50, 75, 99]
                assert set(actual.value_count) == {len(values)}
                assert (
                    actual.estimate.is_monotonic_increasing
                    and actual.estimate.isin(values).all()
                )
                assert all(
                    values.searchsorted(actual.estimate, "left")
                    <= (probabilities + 0.002) * len(values) + 1
                )
                assert all(
                    values.searchsorted(actual.estimate, "right")
                    >= (probabilities - 0.002) * len(values) - 1
                )
    assert not groups


def assert_frequent_securities(actual_df, exact_counts):
    """Check estimates against `exact_counts`, a Series indexed by month and ISIN."""
    estimates = {
        (month, security): (total, estimate)
        for month, security, total, estimate in rows(actual_df)
    }
    monthly_totals = exact_counts.groupby("month").sum().to_dict()
    for key, count in exact_counts.items():
        total = monthly_totals[key[0]]
        if key in estimates:
            assert count >= 0.0025 * total
            assert estimates.pop(key) == (
                total,
                pytest.approx(count, abs=0.0025 * total),
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_finds_all_frequent_securities(spark, data_dir, dated_bars):
    actual_df = queries.approx_frequent_securities(spark, data_dir)
    assert_frequent_securities(actual_df, dated_bars.groupby(["month", "isin"]).size())


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return one day of bars with a few frequent securities and a long tail far exceeding sketch capacity."""
    security_id = floor(F.pow(1_000_000, rand(seed=1)))
    return spark.range(200_000, numPartitions=7).select(
        security_id.cast("string").alias("isin"),
        lit(day("03-01")).alias("trade_date"),
        col("id").cast("string").alias("trade_time"),
    )


def test_finds_frequent_securities_in_long_tail_distribution(long_tail):
    exact_counts = (
        long_tail.toArrow()
        .to_pandas()
        .assign(month="2022-03")
        .groupby(["month", "isin"])
        .size()
    )
    assert len(exact_counts) > 5 * sketches.MAX_TRACKED_SECURITIES
    assert_frequent_securities(
        sketches.find_frequent_securities(long_tail), exact_counts
    )


def test_merges_sketches_from_overlapping_batches(long_tail):
    sketches_df = sketches.build_daily_sketches(long_tail).union(
        sketches.build_daily_sketches(long_tail.limit(50_000))
    )
    num_securities = long_tail.select("isin").distinct().count()
    expected = (
        "total",
        "all",
        250_000,
        pytest.approx(num_securities, rel=0.05),
        pytest.approx(200_000, rel=0.05),
    )
    assert rows(sketches.estimate_distinct_counts(sketches_df))[-1] == expected
