"""Unit tests for column expressions using hand-picked inputs."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from barmill.frames import local_frame
from barmill.functions import dates, identifiers, keys, prices, statistics
from barmill.schema import DOUBLE, STRING, UTC_TIME, columns
from tests.builders import bar, make_df


def apply(spark, column_fn, inputs, *data_types):
    """Evaluate a column function over the input tuples and return the results in order."""
    df = local_frame(
        spark,
        inputs,
        columns(**{f"c{i}": data_type for i, data_type in enumerate(data_types)}),
    )
    return df.select(column_fn(*map(col, df.columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, expected: dict, data_type=STRING):
    assert (
        dict(
            zip(
                expected,
                apply(spark, column_fn, [(value,) for value in expected], data_type),
            )
        )
        == expected
    )


def test_bar_keys_match_known_digests(spark):
    bars = [
        bar(on="02-28", at="08:00:00"),
        bar(None, "02-28", "08:00:00"),
        bar(on=None, at="08:00:00"),
        bar(on="02-28", at=None),
    ]
    assert make_df(spark, bars).select(keys.key_text(), keys.bar_key()).collect() == [
        (
            "de000test001_2022-02-28_08:00:00",
            "5878bafe4c36660704c1bbd48863ab683f8ef3d6",
        ),
        ("_2022-02-28_08:00:00", "6fbbde64d5ee086bb15f17d1f0133b253463273a"),
        ("de000test001_nat_08:00:00", "bca6aec7a67dc17f2687d511e84ce9f998ed11f3"),
        ("de000test001_2022-02-28_none", "b9c4bf2e50510314a91a7d85258b3f719af17d99"),
    ]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        None,
        "",
        "2022-02-29",
        "2022-4-5",
        "20220405",
        " 2022-04-05",
        "2022-04-05\n",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        dates.parse_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_month_accepts_single_digit_month(spark):
    invalid_months = ["2022-13", "2022-0", "2022", "2022-04-05"]
    assert_maps(
        spark,
        dates.parse_month,
        {"2022-3": date(2022, 3, 1), **dict.fromkeys(invalid_months)},
    )


def test_parse_clock_zero_pads_and_appends_seconds(spark):
    invalid_times = ["24:00", "08:60", "08:05:00", "805", None]
    assert_maps(
        spark,
        dates.parse_clock,
        {"8:5": "08:05:00", "23:59": "23:59:00", **dict.fromkeys(invalid_times)},
    )


def test_folder_date_uses_immediate_parent_directory(spark):
    undated_paths = ["2022-03-01", "2022-03-01/old/a", "scratch/2022-03-01"]
    assert_maps(
        spark,
        dates.folder_date,
        {"2022-03-01/a": date(2022, 3, 1), **dict.fromkeys(undated_paths)},
    )


def test_epoch_second_rounds_down_and_ignores_dst(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        datetime(2022, 3, 13, 2, 30, 1): 1_647_138_601,
    }
    assert_maps(spark, dates.epoch_second, expected, UTC_TIME)


def test_isin_check_digits_match_published_examples(spark):
    expected = {
        "US0378331005": True,
        "AU0000XVGZA3": True,
        "US0378331006": False,
        "AU0000XVGZA4": False,
    }
    assert_maps(spark, identifiers.has_check_digit, expected)


def test_is_price_requires_finite_positive_value(spark):
    invalid_prices = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
    assert_maps(
        spark,
        prices.is_price,
        {0.001: True, **dict.fromkeys(invalid_prices, False)},
        DOUBLE,
    )


def test_pct_change_is_relative_to_current_close(spark):
    close_pairs = [
        (120.0, 102.0),
        (96.0, 120.0),
        (3.0, 2.0),
        (5.0, None),
        (0.0, 5.0),
        (None, 5.0),
    ]
    assert apply(spark, prices.pct_change_of_close, close_pairs, DOUBLE, DOUBLE) == [
        15,
        -25,
        33.33,
        0,
        None,
        None,
    ]


def test_pct_change_rounds_half_away_from_zero(spark):
    assert apply(
        spark, prices.pct_change_of_close, [(32.0, 31.0), (32.0, 33.0)], DOUBLE, DOUBLE
    ) == [3.13, -3.13]


def test_median_of_an_array(spark):
    arrays = [([],), ([4.0],), ([9.0, 1.0],), ([9.0, 1.0, 2.0],)]
    assert apply(spark, statistics.median_of, arrays, ArrayType(DOUBLE)) == [
        None,
        4,
        5,
        2,
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (None, 9.0)], pytest.approx(-1)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (7.0, None)], None),
        ([(1.0, 1.0)], None),
        ([], None),
    ],
)
def test_pearson_skips_incomplete_pairs_and_is_null_for_zero_variance(
    spark, points, expected
):
    assert apply(spark, statistics.pearson, points, DOUBLE, DOUBLE) == [expected]


def test_steady_mean_is_exact_for_identical_values(spark):
    assert apply(spark, statistics.steady_mean, [(0.1,)] * 3, DOUBLE) == [0.1]
