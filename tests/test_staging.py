"""Test key generation, deduplication and validation."""

import math

from barmill.operators.cleaning import filter_clean_bars
from barmill.operators.staging import (
    stage_raw,
    stage_delivered,
    stage_for_writing,
    to_raw,
    filter_null_identifiers,
)
from barmill.plans.build import (
    read_quarantined_bars,
    read_clean_bars,
    validate_and_store_bars,
)
from barmill.plans.warehouse import Warehouse
from tests.builders import ALPHA, bar, make_df, rows
from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_bars


def test_deduplication_keeps_entire_row_with_lowest_start_price(spark):
    duplicates = [
        bar(price=11.0, volume=1),
        bar(price=10.0, volume=2, currency="USD"),
        bar(price=math.nan, volume=3),
    ]
    assert rows(
        stage_delivered(make_df(spark, duplicates)),
        "startprice",
        "tradedvolume",
        "currency",
    ) == [(10, 2, "USD")]


def test_infinite_price_is_treated_as_missing(spark):
    assert rows(
        stage_delivered(make_df(spark, [bar(price=-math.inf), bar(price=3.0)])),
        "startprice",
    ) == [(3,)]


def test_deduplication_breaks_ties_on_remaining_columns_with_nulls_last(spark):
    duplicates = [
        bar(mnemonic=None, volume=1),
        bar(mnemonic="b", volume=2),
        bar(mnemonic="B", volume=3),
    ]
    assert rows(
        stage_delivered(make_df(spark, duplicates)), "mnemonic", "tradedvolume"
    ) == [("B", 3)]


def test_deduplication_key_ignores_case_but_not_whitespace(spark):
    isin_variants = [bar(price=2.0), bar(ALPHA.lower(), price=1.0), bar(f" {ALPHA}")]
    assert rows(stage_delivered(make_df(spark, isin_variants)), "isin") == [
        (f" {ALPHA}",),
        (ALPHA.lower(),),
    ]


def test_deduplicates_per_listing_with_extra_key_column(spark):
    bars_df = make_df(
        spark, [bar(price=2.0), bar(price=3.0), bar(price=4.0, securityid=2)]
    )
    assert rows(
        stage_delivered(bars_df, apart=["securityid"]), "securityid", "startprice"
    ) == [(1, 2), (2, 4)]


def test_null_identifier_is_flagged_only_if_retained_after_deduplication(spark):
    bars = [bar(None, price=2.0), bar("", price=1.0), bar(None, at="10:00:00")]
    assert rows(
        filter_null_identifiers(stage_delivered(make_df(spark, bars))), "trade_time"
    ) == [("10:00:00",)]


def test_staging_is_deterministic_and_idempotent_across_entry_points(spark):
    bars = make_edge_case_bars()
    staged_df = stage_delivered(make_df(spark, bars))
    assert_same_rows(
        stage_raw(to_raw(make_df(spark, bars[::-1] * 2).repartition(5))), staged_df
    )
    assert_same_rows(stage_raw(staged_df), staged_df)


def test_validation_stores_clean_bars_and_quarantines_invalid_bars_with_reasons(
    spark, tmp_path
):
    bars = [
        bar(at="09:00:00", volume=0, mnemonic=None),
        bar(ALPHA.lower(), at="09:01:00", volume=-1),
        bar(at="09:02:30"),
        bar(at="09:03:00", minprice=0.0, maxprice=1.0),
        bar(at="09:04:00", endprice=101.0),
    ]
    staged_df = stage_delivered(make_df(spark, bars))
    warehouse = Warehouse(spark, str(tmp_path))
    validate_and_store_bars(warehouse, staged_df)
    assert_same_rows(read_clean_bars(warehouse), filter_clean_bars(staged_df))
    assert rows(read_quarantined_bars(warehouse), "trade_time", "broken_rules") == [
        ("09:01:00", ["isin", "volume"]),
        ("09:02:30", ["stamp"]),
        ("09:03:00", ["price"]),
        ("09:04:00", ["range"]),
    ]


def test_rejected_row_is_not_replaced_by_valid_duplicate(spark):
    assert filter_clean_bars(
        stage_delivered(make_df(spark, [bar(price=-1.0), bar(price=5.0)]))
    ).isEmpty()


def test_rows_with_same_concatenated_key_are_deduplicated(spark):
    bars_df = make_df(
        spark, [bar("a_nat", None, "x"), bar("a", None, "nat_x", price=1.0)]
    )
    for staged_df in (
        stage_raw(to_raw(bars_df)),
        stage_delivered(bars_df),
        stage_for_writing(bars_df),
    ):
        assert rows(staged_df, "isin") == [("a",)]
