"""Tests for date partition compaction and recovery from interrupted runs."""

import shutil
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from barmill.plans.compaction import compact
from barmill.schema import DATE, LONG, columns
from barmill.sources.table import NULL_PARTITION, Table
from tests.builders import list_data_files, day, rows, write_parquet

# Row count of each file, by partition.
FILE_SIZES_BY_PARTITION = {
    "2022-03-01": [1, 7, 3, 3, 9, 2],
    "2022-03-02": [10, 1],
    "2022-03-03": [5, 5],
    NULL_PARTITION: [1, 1],
}


@pytest.fixture
def table(spark, tmp_path):
    for partition, sizes in FILE_SIZES_BY_PARTITION.items():
        for file_index, size in enumerate(sizes):
            records = [{"value": value or None} for value in range(size)]
            write_parquet(
                tmp_path / f"table/on={partition}/{file_index}.parquet",
                records,
                columns(value=LONG),
            )
    return Table(spark, f"{tmp_path}/table", columns(value=LONG, on=DATE), ("on",))


def assert_compacted(tmp_path):
    sizes = Counter(
        (file.parent.name[3:], pq.read_metadata(file).num_rows)
        for file in tmp_path.rglob("*.parquet")
    )
    expected = {
        "2022-03-01": [10, 10, 5],
        "2022-03-02": [10, 1],
        "2022-03-03": [10],
        NULL_PARTITION: [2],
    }
    assert sizes == Counter(
        (partition, size) for partition in expected for size in expected[partition]
    )


def test_compacts_fragmented_partitions_to_minimum_file_count(
    table, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    original_rows = rows(table.read())
    assert compact(table, 10) == [None, day("03-01"), day("03-03")]
    assert rows(table.read()) == original_rows
    assert list_data_files(f"{table.path}/on=2022-03-02") == {"0.parquet", "1.parquet"}
    assert_compacted(tmp_path)

    files = list_data_files(tmp_path)
    assert compact(table, 10) == [] and list_data_files(tmp_path) == files


@pytest.mark.parametrize(
    "step", ["barmill.plans.compaction._fill_files", "barmill.storage.rename"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, tmp_path, step):
    original_rows = rows(table.read())
    with patch(step, side_effect=InterruptedError), pytest.raises(InterruptedError):
        compact(table, 10)
    # Simulate the worst case: a partition's old files are deleted before the new files are in place.
    shutil.rmtree(tmp_path / "table/on=2022-03-01")
    assert rows(table.read()) == original_rows

    compact(table, 10)
    assert rows(table.read()) == original_rows
    assert_compacted(tmp_path)
