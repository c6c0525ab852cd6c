"""Tests for merging late-arriving bars and corrections, backfilling late files, and rolling back failed daily loads."""

from datetime import datetime

import pytest

from barmill.frames import local_frame
from barmill.plans import merge, repair
from barmill.plans.build import refresh
from barmill.plans.warehouse import Warehouse
from barmill.schema import LAKE_FILES_SCHEMA, LEDGER_SCHEMA
from barmill.sources.lake import Lake
from tests.builders import (
    ALPHA,
    BETA,
    GAMMA,
    EXAMPLE_LINES,
    bar,
    list_data_files,
    day,
    make_df,
    rows,
    write_csv,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def make_upload_listing(spark, upload_day_by_file_id: dict[int, int]):
    """Build a file listing in which each file was uploaded on the given day of March 2022."""
    records = [
        (file_id, f"part-{file_id}", datetime(2022, 3, upload_day))
        for file_id, upload_day in upload_day_by_file_id.items()
    ]
    return local_frame(spark, records, LAKE_FILES_SCHEMA)


def test_late_bars_update_next_observed_day_and_rewrite_only_affected_months(
    spark, warehouse
):
    merge.merge_bars(
        warehouse,
        make_df(
            spark,
            [bar(on="01-10"), bar(BETA, "03-10"), bar(on="06-10"), bar(on="07-10")],
        ),
    )
    unaffected_files = {
        name
        for name in list_data_files(warehouse.fact.path)
        if "2022-01" in name or "2022-07" in name
    }

    late_df = make_df(
        spark,
        [
            bar(on="02-10", price=80.0),
            bar(BETA.lower(), "03-10", price=1.0),
            bar(on="07-10"),
        ],
    )
    changes_df = merge.merge_bars(warehouse, late_df)
    assert rows(
        changes_df,
        "isin",
        "trade_date",
        "change_type",
        "pct_change_closing_price",
        "old_pct_change",
    ) == [
        (ALPHA, day("02-10"), "inserted", -25, None),
        (ALPHA, day("06-10"), "updated", 20, 0),
        (BETA, day("03-10"), "deleted", None, 0),
        (BETA.lower(), day("03-10"), "inserted", 0, None),
    ]
    assert rows(
        warehouse.fact.read(), "isin", "trade_month", "pct_change_closing_price"
    ) == [
        (ALPHA, "2022-01", 0),
        (ALPHA, "2022-02", -25),
        (ALPHA, "2022-06", 20),
        (ALPHA, "2022-07", 0),
        (BETA.lower(), "2022-03", 0),
    ]
    files_after_merge = list_data_files(warehouse.fact.path)
    assert unaffected_files < files_after_merge

    assert merge.merge_bars(warehouse, late_df).isEmpty()
    assert list_data_files(warehouse.fact.path) == files_after_merge


def test_corrections_keep_latest_upload_regardless_of_merge_order(spark, warehouse):
    files_df = make_upload_listing(spark, {1: 5, 2: 9, 3: 2})
    first_batch = [
        bar(),
        bar(BETA),
        bar(GAMMA),
        bar(on="02-01"),
        bar(on=None, file_id=99),
    ]
    merge.merge_corrections(warehouse, make_df(spark, first_batch), files_df)

    second_batch = [
        bar(price=120.0, file_id=2),
        bar(price=110.0, file_id=2),
        bar(BETA, price=1.0, file_id=3),
        bar(GAMMA, price=1.0, file_id=99),
        bar(on=None, file_id=3),
        bar(on="03-02", file_id=3),
    ]
    current_df = merge.read_current_bars(
        warehouse,
        merge.merge_corrections(warehouse, make_df(spark, second_batch), files_df),
    )
    merged_rows = rows(
        current_df, "isin", "trade_date", "startprice", "file_id", "merge_action"
    )
    assert merged_rows == [
        (ALPHA, None, 100, 3, "updated"),
        (ALPHA, day("02-01"), 100, 1, "kept"),
        (ALPHA, day("03-01"), 110, 2, "updated"),
        (ALPHA, day("03-02"), 100, 3, "inserted"),
        (BETA, day("03-01"), 100, 1, "kept"),
        (GAMMA, day("03-01"), 100, 1, "kept"),
    ]

    rerun_df = merge.read_current_bars(
        warehouse,
        merge.merge_corrections(warehouse, make_df(spark, second_batch), files_df),
    )
    assert rows(
        rerun_df, "isin", "trade_date", "startprice", "file_id", "merge_action"
    ) == [(*row[:-1], "kept") for row in merged_rows]


def test_corrected_file_with_same_name_and_size_is_reloaded_exactly_once(
    tmp_path, lake, warehouse
):
    def sync():
        return repair.sync_landing(
            f"{tmp_path}/in", lake, warehouse, f"{tmp_path}/march.json"
        )

    (tmp_path / "march.json").write_text('{"load_date": ["2022-03"]}')
    corrected_lines = [EXAMPLE_LINES[5], EXAMPLE_LINES[8]]
    # Simulate two typos: an invalid time that gets the line rejected, and a wrong ISIN that adds a spurious security.
    bad_lines = [
        corrected_lines[0].replace("08:00", "88:00"),
        corrected_lines[1].replace("T002", "T009"),
    ]
    write_csv(tmp_path / "in/2022-03-01/a.csv", bad_lines)
    write_csv(tmp_path / "in/2022-03-04/a.csv", [EXAMPLE_LINES[7]])
    assert sync()[0].changed_files == {"2022-03-01": 1, "2022-03-04": 1}
    unaffected_files = {
        name for name in list_data_files(str(tmp_path)) if "=2022-03-04" in name
    }

    write_csv(tmp_path / "in/2022-03-01/a.csv", corrected_lines)
    assert sync()[0].changed_files == {"2022-03-01": 1, "2022-03-04": 0}
    assert rows(warehouse.fact.read(), "isin", "traded_volume") == [
        (ALPHA, 5),
        (ALPHA, 8),
        (BETA, 100),
    ]
    tables = lake.rejected_lines, lake.bars, warehouse.raw, warehouse.ledger
    assert [table.read().count() for table in tables] == [0, 3, 3, 2]
    files_after_sync = list_data_files(str(tmp_path))
    assert unaffected_files < files_after_sync
    assert sync()[1] is None and list_data_files(str(tmp_path)) == files_after_sync
