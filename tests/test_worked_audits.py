"""Tests for audits, profiles, master data and inventories using synthetic rows and hand-calculated results."""

from datetime import datetime
from math import inf, nan

from barmill.schema import CSV_HEADER
from tests.builders import ALPHA, BETA, GAMMA, EXAMPLE_LINES, bar, day, isin


def test_scorecard_counts_multiple_violations_per_row_but_skips_range_check_for_invalid_prices(
    answer,
):
    bars = [
        bar(),
        bar(),
        bar(on="02-28", folder="03-01"),
        bar(ALPHA.lower(), at="09:00:30", volume=-1),
    ]
    bars += [bar(endprice=inf), bar(endprice=101.0), bar(None, None, volume=None)]
    assert answer("bar_quality_scorecard", bars) == [
        (day("03-01"), 7, 2, 2, 1, 1, 2, 3, 1)
    ]


def test_reconciliation_separates_duplicate_volume_from_dropped_volume(answer):
    bars = [
        bar(),
        bar(price=101.0, volume=7),
        bar(at="10:00:00", volume=-2),
        bar(None, volume=5),
        bar(on=None),
    ]
    assert answer("layer_reconciliation", bars) == [
        (None, 1, 1, 1, 10, 10, 0, 0, 10),
        (day("03-01"), 4, 3, 2, 20, 13, 8, 7, 5),
    ]


def test_isin_audit_assigns_first_matching_status(answer):
    # XS expands to 3328, whose Luhn digits sum to 21, so the check digit after nine zeros is 9.
    raw_isins = [
        None,
        "  ",
        " xs0000000009",
        "XS000000000",
        "XS0000000008",
        "XS0000000009",
        "XS0000000009",
    ]
    assert answer("isin_validity_audit", [bar(raw_isin) for raw_isin in raw_isins]) == [
        (None, None, "missing", 1),
        ("  ", None, "missing", 1),
        (" xs0000000009", "XS0000000009", "variant", 1),
        ("XS000000000", "XS000000000", "malformed", 1),
        ("XS0000000008", "XS0000000008", "bad_check_digit", 1),
        ("XS0000000009", "XS0000000009", "valid", 2),
    ]


def test_spread_uses_lowest_price_per_listing_within_currency(answer):
    bars = [
        bar(),
        bar(price=500.0),
        bar(ALPHA.lower(), price=101.0, securityid=2),
        bar(currency="USD", securityid=3),
    ]
    bars += [
        bar(at="10:00:00", securityid=listing_id, currency="eur")
        for listing_id in (1, 2, 3)
    ] + [bar(at="11:00:00")]
    assert answer("cross_listing_spread", bars) == [
        (ALPHA, "EUR", day("03-01"), 2, 3, 50, 100)
    ]


def test_missing_trading_days_counts_only_days_other_securities_traded(answer):
    bars = [bar(on=date) for date in ("03-01", "03-10", "03-14")] + [
        bar(BETA, "03-03"),
        bar(BETA, "03-07"),
    ]
    assert answer("missing_trading_days", [*bars, bar(GAMMA, "03-11", price=0.0)]) == [
        (ALPHA, day("03-01"), day("03-10"), day("03-03"), day("03-07"), 2)
    ]


def test_outage_requires_ten_minute_intraday_gap(answer):
    bars = [
        bar(),
        bar(None, at="09:10:00"),
        bar(at="09:15:30"),
        bar(at="09:21:00"),
        bar(on="03-02", at="15:00:00"),
    ]
    assert answer("feed_outages", bars) == [(day("03-01"), "09:10:00", "09:21:00", 10)]


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(answer):
    result = answer(
        "bar_profile",
        [
            bar(startprice=0.0),
            bar("", startprice=-0.0),
            bar(None, None, startprice=nan),
        ],
    )
    assert len(result) == 14
    assert [
        row
        for row in result
        if row[0] in ("isin", "startprice", "trade_date", "numberoftrades")
    ] == [
        ("isin", 1, "string", 3, 1, 2),
        ("numberoftrades", 14, "bigint", 3, 0, 1),
        ("startprice", 9, "double", 3, 1, 1),
        ("trade_date", 7, "date", 3, 1, 1),
    ]


def test_value_counts_break_ties_by_code_point(answer):
    bars = [
        bar(mnemonic=symbol, securitytype=None)
        for symbol in ("a", "NA", "", "z", "z", None)
    ]
    assert answer("profile_value_counts", bars) == [
        ("currency", "EUR", 6, 1),
        ("mnemonic", "", 1, 2),
        ("mnemonic", "NA", 1, 3),
        ("mnemonic", "a", 1, 4),
        ("mnemonic", "z", 2, 1),
    ]


def test_time_profile_includes_null_times_and_excludes_null_dates_from_day_count(
    answer,
):
    assert answer(
        "profile_bar_times",
        [bar(), bar(), bar(on="03-09"), bar(on=None), bar(on=None, at=None)],
    ) == [
        (None, 1, 0, None, None),
        ("09:00:00", 4, 2, day("03-01"), day("03-09")),
    ]


def test_security_master_uses_latest_non_null_value_per_attribute(answer):
    bars = [
        bar(f" {ALPHA.lower()}"),
        bar(on=None, securitydesc="UNDATED", securityid=None),
        bar(" "),
    ]
    bars += [
        bar(on="03-02", mnemonic=symbol, securitydesc=None, securityid=2)
        for symbol in ("NEW", "MID")
    ]
    assert answer("security_master", bars) == [
        (
            ALPHA,
            "MID",
            "ALPHA AG",
            "Common stock",
            "EUR",
            2,
            2,
            4,
            day("03-01"),
            day("03-02"),
        )
    ]


def test_attribute_history_creates_new_version_when_value_reverts(answer):
    symbols_by_date = {
        "03-01": ["A", None],
        "03-07": ["A"],
        "03-08": ["A", "B", "B"],
        "03-09": ["B", "A"],
    }
    assert answer(
        "listing_attribute_history",
        [
            bar(on=date, mnemonic=s)
            for date in symbols_by_date
            for s in symbols_by_date[date]
        ],
    ) == [
        (1, 1, ALPHA, "A", "ALPHA AG", day("03-01"), day("03-08")),
        (1, 2, ALPHA, "B", "ALPHA AG", day("03-08"), day("03-09")),
        (1, 3, ALPHA, "A", "ALPHA AG", day("03-09"), None),
    ]


def test_lineage_follows_transitive_links_and_ignores_null_listing_ids(answer):
    bars = [bar(isin(1)), bar(isin(2), "03-05"), bar(isin(2).lower(), securityid=2)]
    bars += [
        bar(isin(3), "03-05", securityid=2),
        bar(isin(3), securityid=None),
        bar(isin(4), securityid=None),
    ]
    assert answer("identifier_lineage", [*bars, bar("short")]) == [
        *[(isin(number), isin(1), 3, 2, isin(2)) for number in (1, 2, 3)],
        (isin(4), isin(4), 1, 0, isin(4)),
    ]


def test_inventory_groups_files_by_parent_directory_date(answer):
    early_ts = datetime(2022, 3, 1)
    late_ts = datetime(2022, 3, 9)
    files = [
        (1, "x/2022-03-02/a", late_ts),
        (2, "x/2022-03-02/b", early_ts),
        (3, "2022-03-02/x/c", late_ts),
    ]
    assert answer(
        "lake_file_inventory", [bar(), bar(), bar(file_id=9)], lake_files=files
    ) == [
        (None, 1, 1, 0, 0, late_ts, late_ts),
        (day("03-02"), 2, 1, 2, 2, early_ts, late_ts),
    ]


def test_load_coverage_marks_ledger_dates_as_loaded_even_without_rows(answer):
    ledger = [
        (day("02-01"), datetime(2022, 2, 3)),
        (day("02-01"), datetime(2022, 2, 2)),
    ]
    manifests = [
        ("a.json", '{"load_date": ["2022-2"]}'),
        ("bad.json", '{"load_date": ["2022-03", null]}'),
    ]
    assert answer(
        "load_coverage",
        [bar(), bar()],
        load_ledger=ledger,
        backfill_manifests=manifests,
    ) == [
        (day("02-01"), True, 2, datetime(2022, 2, 2), 0, "loaded"),
        *[
            (day(f"02-{day_of_month:02}"), True, 0, None, 0, "no_files")
            for day_of_month in range(2, 29)
        ],
        (day("03-01"), False, 0, None, 2, "pending"),
    ]


def test_landing_file_audit_assigns_first_matching_status(answer):
    files = [
        (1, "2022-03-01/old", "a.txt", None),
        (2, "2021-12-31", "a.txt", None),
        (3, "2022-03-01", "a.CSV", None),
        (4, "2022-03-01", "b.csv", None),
        (5, "2022-03-01", "c.csv", CSV_HEADER + " "),
        (6, "2022-03-01", "d.csv", CSV_HEADER),
        (7, "2022-03-01", "_e.csv", CSV_HEADER),
    ]
    lines = [(1, 5, "x"), (2, 6, ""), (3, 7, " "), (4, 7, " "), (5, 8, "x")]
    result = answer("landing_file_audit", [], landing_files=files, landing_lines=lines)
    assert [row[4:] for row in result] == [
        ("not_dated", 0, 0),
        ("other_year", 0, 0),
        ("not_csv", 0, 0),
        ("zero_bytes", 0, 0),
        ("bad_header", 1, 0),
        ("no_rows", 0, 1),
        ("read", 2, 0),
    ]


def test_preview_skips_malformed_lines_and_returns_first_five_rows(answer):
    raw_lines = ["", "made-up bad line", *EXAMPLE_LINES]
    files = [
        (1, "2022-03-01", "a.csv", CSV_HEADER),
        (2, "2021-03-01", "a.csv", CSV_HEADER),
    ]
    lines = [
        (10 * i + file_id, file_id, text)
        for i, text in enumerate(raw_lines)
        for file_id in (1, 2)
    ][::-1]
    result = answer(
        "preview_rows",
        [],
        "file_id",
        "row_no",
        "trade_time",
        landing_files=files,
        landing_lines=lines,
    )
    assert result == [
        (1, 1, "16:29:00"),
        (1, 2, "08:00:00"),
        (1, 3, "12:00:00"),
        (1, 4, "12:00:00"),
        (1, 5, "13:00:00"),
    ]
