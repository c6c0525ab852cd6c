"""From landing files to the lake. The files are made up, and some are corrupted on purpose."""

import pytest

from barmill.frames import local_frame
from barmill.plans.convert import BadDeliveryError, ConversionResult, convert_landing
from barmill.schema import CSV_HEADER, LANDING_FILES_SCHEMA, LANDING_LINES_SCHEMA
from barmill.sources.lake import Lake
from barmill.sources.landing import audit_files, read_lines, parse_delivery
from barmill.sources.listing import list_files, read_by_ranges
from tests.builders import EXAMPLE_LINES, list_data_files, day, rows, write_csv

GOOD, OTHER = EXAMPLE_LINES[:2]
INVALID_LINE = GOOD.replace("16:29", "25:00")
SWAPPED_HEADER = CSV_HEADER.replace("MaxPrice,MinPrice", "MinPrice,MaxPrice")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing é+% area"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/data")


def test_reads_only_csv_files_with_standard_header_in_target_year_date_folders(
    landing, lake
):
    write_csv(
        landing / "2022-03-01/a (1)+.csv",
        [GOOD, "", GOOD, INVALID_LINE, " ", CSV_HEADER, INVALID_LINE],
    )
    write_csv(landing / "2022-03-02/header_only.csv", [])
    write_csv(landing / "2022-03-03/swapped.csv", [GOOD], SWAPPED_HEADER)
    (landing / "2022-03-03/zero.csv").touch()
    write_csv(landing / "2022-03-01/a.CSV", [OTHER, INVALID_LINE])
    for ignored_folder in [
        "2021-12-31",
        "2022-02-30",
        "in",
        "2022-03-01/old",
        "2022-03-01/2022-03-02",
        "2022-03-01/a=b",
    ]:
        write_csv(landing / ignored_folder / "a.csv", [OTHER, INVALID_LINE])

    assert convert_landing(str(landing), lake) == ConversionResult(
        ["2022-03-01", "2022-03-02"], 2, 1, 2, 4
    )
    assert (
        rows(lake.bars.read(), "load_date", "trade_time", "startprice")
        == [(day("03-01"), "16:29:00", 102)] * 2
    )
    assert rows(
        lake.rejected_lines.read(), "file_name", "line_text", "reason", "occurrences"
    ) == [
        ("a (1)+.csv", " ", "field_count", 1),
        ("a (1)+.csv", INVALID_LINE, "Time", 2),
        ("a (1)+.csv", CSV_HEADER, "SecurityID", 1),
    ]
    assert (
        rows(lake.bars.read().join(lake.files.read(), "file_id"), "object_path")
        == [("2022-03-01/a (1)+.csv",)] * 2
    )


def test_rerun_overwrites_only_redelivered_partitions(tmp_path, landing, lake):
    write_csv(landing / "2022-03-01/a.csv", [GOOD, INVALID_LINE])
    write_csv(landing / "2022-03-02/a.csv", [GOOD, INVALID_LINE])
    write_csv(landing / "2022-04-01/a.csv", [GOOD, INVALID_LINE])
    convert_landing(str(landing), lake)
    untouched_files = list_data_files(f"{lake.bars.path}/load_date=2022-03-02")
    original_listing = rows(lake.files.read())

    write_csv(tmp_path / "resent/2022-03-01/a.csv", [OTHER])
    write_csv(tmp_path / "resent/2022-04-01/a.csv", [])
    convert_landing(f"{tmp_path}/resent", lake)
    assert rows(lake.bars.read(), "load_date", "startprice") == [
        (day("03-01"), 100),
        (day("03-02"), 102),
    ]
    assert rows(lake.rejected_lines.read(), "folder") == [("2022-03-02",)]
    assert list_data_files(f"{lake.bars.path}/load_date=2022-03-02") == untouched_files
    assert rows(lake.files.read()) == original_listing


@pytest.mark.parametrize(
    ("lines", "header"), [([GOOD, INVALID_LINE], CSV_HEADER), ([GOOD], SWAPPED_HEADER)]
)
def test_strict_mode_fails_before_writing(landing, lake, lines, header):
    write_csv(landing / "2022-03-01/a.csv", lines, header)
    with pytest.raises(BadDeliveryError):
        convert_landing(str(landing), lake, strict=True)
    assert not lake.bars.exists()
    assert not lake.rejected_lines.exists()


def test_check_only_writes_rejected_lines_but_no_bars(landing, lake):
    write_csv(landing / "2021-03-01/a.csv", [GOOD, INVALID_LINE])
    convert_landing(str(landing), lake, 2021, check_only=True)
    assert rows(lake.rejected_lines.read(), "reason") == [("Time",)]
    assert not lake.bars.exists()


def test_year_without_files_produces_empty_lake(landing, lake):
    assert convert_landing(str(landing), lake) == ConversionResult([], 0, 0, 0, 0)
    assert lake.bars.read().isEmpty()


@pytest.mark.parametrize("allow_mark", [False, True])
def test_audit_and_conversion_agree_on_edge_case_file_names(
    spark, landing, lake, allow_mark
):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "bars 08:00.csv",
        "_100%+é.csv",
        "note 08:00.txt",
        "_d.CSV",
        "[x]{y}*.csv",
    ]
    headers = dict.fromkeys(names, CSV_HEADER) | dict.fromkeys(
        ["marked.csv", "_marked.csv"], f"\ufeff{CSV_HEADER}"
    )
    files, lines = [], []
    for file_id, (name, header) in enumerate(
        (headers | {"_swapped.csv": SWAPPED_HEADER}).items()
    ):
        write_csv(landing / "2022-03-01" / name, [GOOD, INVALID_LINE], header)
        files.append((file_id, "2022-03-01", name, header, None))
        lines += [(1, file_id, GOOD), (2, file_id, INVALID_LINE)]
    tables = local_frame(spark, files, LANDING_FILES_SCHEMA), local_frame(
        spark, lines, LANDING_LINES_SCHEMA
    )
    accepted_files = rows(
        audit_files(*tables, 2022, allow_mark=allow_mark).filter("status = 'read'"),
        "file_name",
    )
    assert len(accepted_files) == 6 + 2 * allow_mark

    convert_landing(str(landing), lake, allow_mark=allow_mark)
    assert rows(lake.rejected_lines.read(), "file_name") == accepted_files
    lake_paths = rows(
        lake.bars.read().join(lake.files.read(), "file_id"), "object_path"
    )
    assert lake_paths == [(f"2022-03-01/{name}",) for [name] in accepted_files]


def test_byte_range_reads_return_each_line_once(spark, landing):
    (landing / "2022-03-01").mkdir(parents=True)
    (landing / "2022-03-01/_a.csv").write_bytes(
        "head\n1234\n\n\na line across several ranges é\r\nx\ry\nend".encode()
    )
    lines = read_by_ranges(
        list_files(spark, str(landing), None, ".csv"), str(landing), range_bytes=5
    )
    later_split_lines = [
        "",
        "",
        "1234",
        "a line across several ranges é",
        "end",
        "x",
        "y",
    ]
    assert rows(lines, "in_first_split", "line_text") == [
        *[(False, line) for line in later_split_lines],
        (True, "head"),
    ]


def test_multi_split_file_uses_first_line_for_header_validation(
    spark, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_csv(landing / "2022-03-01/long.csv", [GOOD, CSV_HEADER] * 20)
    write_csv(
        landing / "2022-03-01/swapped.csv", [CSV_HEADER, OTHER] * 20, SWAPPED_HEADER
    )
    lines = read_lines(spark, str(landing))
    assert not lines.filter("NOT in_first_split").isEmpty()
    delivery = parse_delivery(lines, str(landing))
    assert rows(delivery.bars, "startprice") == [(102,)] * 20
    assert rows(delivery.rejected_lines, "file_name", "occurrences") == [
        ("long.csv", 20)
    ]


def test_parses_crlf_line_endings_and_allowed_bom(spark, landing):
    (landing / "2022-03-01").mkdir(parents=True)
    (landing / "2022-03-01/a.csv").write_bytes(
        f"{CSV_HEADER}\r\n{GOOD}\r\n{OTHER}".encode("utf-8-sig")
    )
    delivery = parse_delivery(
        read_lines(spark, str(landing)), str(landing), allow_mark=True
    )
    assert rows(delivery.bars, "numberoftrades") == [(2,), (3,)]
