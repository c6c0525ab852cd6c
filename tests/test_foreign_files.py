"""Tests for files written by external tools: legacy layouts, corrupt objects, manifests and a CSV ledger."""

from datetime import UTC, datetime, time, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from barmill.frames import local_frame
from barmill.plans.repair import catch_up
from barmill.plans.takeover import import_lake, migrate_lake_and_ledger
from barmill.plans.tolerant import load_objects, retry_skipped, read_skipped_objects
from barmill.plans.warehouse import Warehouse
from barmill.schema import BAR_SCHEMA, CSV_COLUMN_NAMES, LONG, STRING, columns
from barmill.sources.lake import Lake
from barmill.sources.layouts import MissingColumnError, conform_to_schema, read_layouts
from barmill.sources.ledger import read_ledger_csv, build_ledger_records
from barmill.sources.manifests import (
    parse_manifests,
    read_manifest_files,
    get_requested_days,
)
from barmill.sources.objects import (
    SkippedObjectsError,
    classify_read_error,
    scan_objects,
)
from tests.builders import (
    make_arrow_table,
    bar,
    day,
    make_df,
    rows,
    write_csv,
    write_manifest,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.odd_tables import MANIFESTS, VALID_MANIFESTS

BARS = make_arrow_table(
    [
        bar(on="03-13", at="02:30:00", securityid=2**53 + 1),
        dict.fromkeys(BAR_SCHEMA.names),
    ],
    BAR_SCHEMA,
)


def make_source_table(**overrides: pa.Array) -> pa.Table:
    """Return `BARS` with the CSV column names and the given column overrides."""
    return pa.table(
        {CSV_COLUMN_NAMES[name]: BARS[name] for name in BAR_SCHEMA.names} | overrides
    )


def test_all_layouts_normalize_to_same_rows(spark, tmp_path):
    midnight = [datetime(2022, 3, 13), None]
    string_table = make_source_table(
        Date=pa.array(["2022-03-13", None]), SecurityID=pa.array([str(2**53 + 1), None])
    )
    layouts = [
        BARS,
        make_source_table(
            Date=pa.array(midnight, pa.timestamp("us")),
            Time=pa.array([9_000_000_000, None]),
        ),
        make_source_table(Date=pa.array(midnight, pa.timestamp("us", "UTC"))),
        string_table.select(string_table.column_names[::-1]).rename_columns(
            [name.upper() for name in string_table.column_names[::-1]]
        ),
        make_source_table(
            Time=pa.array(["02:30", None]),
            TradedVolume=pa.array([Decimal(10), None]),
            Extra=pa.array([1, 2]),
        ),
    ]
    paths = [f"{tmp_path}/{i}.parquet" for i in range(len(layouts))]
    for layout, path in zip(layouts, paths):
        pq.write_table(layout, path)
    assert_same_rows(
        read_layouts(spark, paths), pa.concat_tables([BARS] * len(layouts))
    )


def make_pandas_style_table(unit: str = "ns", **overrides: pa.Array) -> pa.Table:
    dates = pa.array([datetime(2022, 3, 13), None], pa.timestamp(unit))
    times = pa.array([time(2, 30), None])
    return make_source_table(Date=dates, Time=times, **overrides)


def test_imports_pandas_files_with_mixed_types_and_special_file_names(spark, tmp_path):
    tables_by_file = {
        "a (1)[*].parquet": make_pandas_style_table(),
        "b.parquet": make_pandas_style_table(
            "us", TradedVolume=pa.array([10.0, None]), StartPrice=pa.array([100, None])
        ),
        "_c.parquet": make_pandas_style_table(TradedVolume=pa.array([10.0, None])),
        "d 08:00.parquet": make_pandas_style_table("us"),
    }
    (tmp_path / "old/2022-03-14").mkdir(parents=True)
    (tmp_path / "old/2022-03-15").mkdir()
    for name, table in tables_by_file.items():
        pq.write_table(table, tmp_path / "old/2022-03-14" / name)
    pq.write_table(
        make_pandas_style_table(Mnemonic=pa.nulls(2, pa.float64())),
        tmp_path / "old/2022-03-15/e.parquet",
    )

    lake = Lake(spark, str(tmp_path))
    assert import_lake(f"{tmp_path}/old", lake) == [day("03-14"), day("03-15")]
    assert_same_rows(
        lake.bars.read_partitions([day("03-14")]).select(*BAR_SCHEMA.names),
        pa.concat_tables([BARS] * 4),
    )
    assert rows(lake.bars.read_partitions([day("03-15")]), "mnemonic", "currency") == [
        (None, None),
        (None, "EUR"),
    ]
    assert rows(lake.files.read(), "object_path")[:4] == [
        (f"2022-03-14/{name}",) for name in sorted(tables_by_file)
    ]


@pytest.mark.parametrize("old_records", [0, 2])
def test_migration_loads_each_folder_once_and_preserves_ledger_history(
    spark, tmp_path, old_records
):
    for folder in ("2022-03-14", "2022-03-15"):
        (tmp_path / "old" / folder).mkdir(parents=True)
        pq.write_table(
            make_pandas_style_table(), tmp_path / "old" / folder / "a.parquet"
        )
    write_csv(
        tmp_path / "old.csv",
        ["2022-03-14,2022-03-14 20:00:00"] * old_records,
        "load_date,last_modified_date",
    )
    lake = Lake(spark, f"{tmp_path}/new")
    warehouse = Warehouse(spark, f"{tmp_path}/new")
    for _ in range(1 + old_records // 2):
        assert migrate_lake_and_ledger(
            f"{tmp_path}/old", f"{tmp_path}/old.csv", lake, warehouse
        ).passed
        for table in (warehouse.raw, warehouse.withdrawn):
            assert rows(table.read(), "load_date") == [(day("03-14"),), (day("03-15"),)]
        assert rows(warehouse.fact.read(), "trade_date", "traded_volume") == [
            (day("03-13"), 10)
        ]
        records = rows(warehouse.ledger.read())
        assert (
            records[:old_records]
            == [(day("03-14"), datetime(2022, 3, 14, 20))] * old_records
        )
        assert len(records) == 1 + max(old_records, 1)
    assert catch_up(lake, warehouse).isEmpty()


def test_conform_to_schema_raises_on_missing_column_or_invalid_cast(spark):
    bars_df = make_df(spark, [bar()])
    with pytest.raises(MissingColumnError, match="trade_time, endprice"):
        conform_to_schema(bars_df.drop("endprice", "trade_time"))
    with pytest.raises(SparkRuntimeException, match="securityid isn't a bigint: seven"):
        conform_to_schema(bars_df.withColumn("securityid", lit("seven"))).collect()


@pytest.fixture
def damaged_lake(spark, tmp_path):
    """Return the file listing of a synthetic lake with deliberately corrupt, invalid and missing objects."""
    bars = [bar(volume=volume) for volume in (1, 2, None, 4)]
    for name in ("whole +%", "cut", "bad_page"):
        write_parquet(tmp_path / name, bars, BAR_SCHEMA, row_group_size=2)
    write_parquet(tmp_path / "no_rows", [], BAR_SCHEMA)
    write_parquet(tmp_path / "unlisted", bars, BAR_SCHEMA)
    pq.write_table(
        BARS.set_column(8, "startprice", pa.array(["1", None])), tmp_path / "text_price"
    )
    pq.write_table(BARS.drop_columns("currency"), tmp_path / "no_currency")
    (tmp_path / "zero").touch()
    content = bytearray((tmp_path / "cut").read_bytes())
    (tmp_path / "cut").write_bytes(content[: len(content) // 2])
    second_row_group_offset = (
        pq.read_metadata(tmp_path / "bad_page").row_group(1).column(0).data_page_offset
    )
    content[second_row_group_offset : second_row_group_offset + 16] = b"\xff" * 16
    (tmp_path / "bad_page").write_bytes(content)

    names = [
        "whole +%",
        "no_rows",
        "gone",
        "cut",
        "bad_page",
        "text_price",
        "no_currency",
        "zero",
    ]
    return local_frame(
        spark, enumerate(names), columns(file_id=LONG, object_path=STRING)
    )


def test_scan_loads_each_object_in_full_or_reports_it_as_skipped(
    tmp_path, damaged_lake
):
    scan = scan_objects(damaged_lake, str(tmp_path))
    assert rows(scan.report, "file_id", "status", "rows_loaded", "volume_loaded") == [
        (0, "loaded", 4, 7),
        (1, "loaded", 0, 0),
        (2, "missing", 0, 0),
        *[(file_id, "unreadable", 0, 0) for file_id in range(3, 8)],
    ]
    assert rows(scan.bars, "file_id", "tradedvolume") == [
        (0, None),
        (0, 1),
        (0, 2),
        (0, 4),
    ]
    assert sorted(file.rpartition("/")[2] for file in scan.bars.inputFiles()) == [
        "no_rows",
        "whole%20+%25",
    ]


@pytest.mark.parametrize(
    "error",
    [OSError("Reading 'corrupt.parquet' timed out"), PermissionError(), MemoryError()],
)
def test_possible_infrastructure_errors_are_reraised(error):
    with pytest.raises(type(error)):
        classify_read_error(error)


def test_strict_scan_raises_on_skipped_objects(tmp_path, damaged_lake):
    with pytest.raises(SkippedObjectsError, match="6 objects"):
        scan_objects(damaged_lake, str(tmp_path), strict=True)


def test_manifest_requires_strict_json_and_valid_months(spark, tmp_path):
    for name, text in MANIFESTS.items():
        (tmp_path / name).write_text(text)
    months_by_file = dict(
        parse_manifests(read_manifest_files(spark, f"{tmp_path}/*.json")).collect()
    )
    assert {name: months is not None for name, months in months_by_file.items()} == {
        name: name in VALID_MANIFESTS for name in MANIFESTS
    }


def test_manifest_validation_ignores_file_name_and_extra_fields(spark, tmp_path):
    names = ["_q1.json", ".q2.json", "q3 08:00.json", "q[4].json"]
    for name in names:
        (tmp_path / name).write_text('{"load_date": ["2022-01"], "n": 1, "n": 2}')
    expected = [(name, [day("01-01")]) for name in sorted(names)]
    assert (
        rows(parse_manifests(read_manifest_files(spark, f"{tmp_path}/*"))) == expected
    )
    for name in names:
        assert rows(read_manifest_files(spark, f"{tmp_path}/{name}"), "file_name") == [
            (name,)
        ]


def test_requested_days_cover_only_listed_months(spark, tmp_path):
    manifest_df = read_manifest_files(
        spark, write_manifest(tmp_path / "a.json", "2022-03", "2020-02", "2022-3")
    )
    assert get_requested_days(parse_manifests(manifest_df)).count() == 31 + 29


def test_explicit_manifest_path_must_exist(spark, tmp_path):
    assert read_manifest_files(spark, f"{tmp_path}/*.json").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_manifest_files(spark, f"{tmp_path}/absent.json")


def test_reads_csv_ledger(spark, tmp_path):
    (tmp_path / "ledger.csv").write_bytes(
        b"load_date,last_modified_date\r\n2022-03-01,2022-03-13 02:30:07\r\n"
    )
    assert rows(read_ledger_csv(spark, f"{tmp_path}/ledger.csv")) == [
        (day("03-01"), datetime(2022, 3, 13, 2, 30, 7))
    ]


def test_ledger_timestamps_are_utc_and_truncated_to_seconds(spark):
    finished_at = datetime(2022, 3, 2, 1, 0, 5, 999, timezone(timedelta(hours=2)))
    assert rows(build_ledger_records(make_df(spark, [bar(), bar()]), finished_at)) == [
        (day("03-01"), datetime(2022, 3, 1, 23, 0, 5))
    ]

    started_at = datetime.now(UTC).replace(microsecond=0)
    [(timestamp,)] = rows(
        build_ledger_records(make_df(spark, [bar()])), "last_modified_date"
    )
    assert started_at <= timestamp.replace(tzinfo=UTC) <= datetime.now(UTC)
