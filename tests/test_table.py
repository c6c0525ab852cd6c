"""Tests for Parquet tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from barmill.frames import local_frame
from barmill.schema import DATE, LONG, columns
from barmill.sources.table import Table
from barmill.storage import create_scratch_dir, get_scratch_root
from tests.builders import list_data_files, day, rows

SCHEMA = columns(on=DATE, value=LONG)
FIRST = day("03-01")
SECOND = day("03-02")
THIRD = day("03-03")


@pytest.fixture
def table(spark, tmp_path):
    populated_table = Table(spark, f"{tmp_path}/with space/table", SCHEMA, ("on",))
    populated_table.append(
        local_frame(spark, [(FIRST, 1), (SECOND, 2), (None, 3)], SCHEMA)
    )
    return populated_table


def test_reading_missing_table_raises_unless_empty_result_is_allowed(spark, tmp_path):
    missing_table = Table(spark, f"{tmp_path}/absent", SCHEMA, ("on",))
    assert (
        rows(missing_table.read_or_empty())
        == rows(missing_table.read_partitions([FIRST]))
        == []
    )
    with pytest.raises(AnalysisException):
        missing_table.read()


def test_append_preserves_existing_rows_and_duplicates(spark, table):
    table.append(local_frame(spark, [(FIRST, 1)], SCHEMA))
    assert rows(table.read()) == [(None, 3), (FIRST, 1), (FIRST, 1), (SECOND, 2)]


def test_read_partitions_lists_only_requested_partitions(table):
    selected_df = table.read_partitions([FIRST, None, THIRD])
    assert rows(selected_df) == [(None, 3), (FIRST, 1)]
    assert len(selected_df.inputFiles()) == 2


def test_replace_overwrites_all_rows_and_preserves_non_data_files(spark, table):
    notes_path = Path(table.path, "_notes.txt")
    notes_path.write_text("kept")
    table.replace(local_frame(spark, [(SECOND, 20), (THIRD, 30)], SCHEMA))
    assert rows(table.read()) == [(SECOND, 20), (THIRD, 30)]
    assert notes_path.exists()


def test_replace_partitions_overwrites_or_clears_only_target_partitions(table):
    original_files = list_data_files(f"{table.path}/on={SECOND}")
    table.replace_partitions(
        table.read_partitions([FIRST]).withColumn("value", col("value") + 10),
        [FIRST, None],
    )
    assert rows(table.read()) == [(FIRST, 11), (SECOND, 2)]
    assert list_data_files(f"{table.path}/on={SECOND}") == original_files


def test_failed_replace_preserves_existing_rows(table):
    original_rows = rows(table.read())
    failing_df = table.read().withColumn(
        "value", when(col("value") < 2, 0).otherwise(raise_error("lost"))
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, rebalance=False)
    assert rows(table.read()) == original_rows


def test_unpartitioned_table_stays_consistent_when_replace_fails_at_any_step(
    spark, tmp_path
):
    unpartitioned_table = Table(spark, f"{tmp_path}/flat", SCHEMA)
    unpartitioned_table.append(local_frame(spark, [(FIRST, 1), (SECOND, 2)], SCHEMA))

    def inject_failure(df):
        return df.withColumn(
            "value", when(col("value") < 2, 0).otherwise(raise_error("lost"))
        )

    with pytest.raises(SparkRuntimeException):
        unpartitioned_table.replace(
            inject_failure(unpartitioned_table.read()), rebalance=False
        )
    assert rows(unpartitioned_table.read()) == [(FIRST, 1), (SECOND, 2)]

    with pytest.raises(SparkRuntimeException):
        unpartitioned_table.replace_through_draft(
            unpartitioned_table.read().filter("value = 2"), arrange=inject_failure
        )
    assert rows(unpartitioned_table.read()) == [(SECOND, 2)]
    unpartitioned_table.append(unpartitioned_table.read().withColumn("on", lit(THIRD)))
    assert (
        rows(unpartitioned_table.read())
        == rows(spark.read.parquet(unpartitioned_table.path))
        == [(SECOND, 2), (THIRD, 2)]
    )


def test_scratch_dirs_are_unique_and_under_scratch_root(spark):
    first_dir = create_scratch_dir(spark, "trial")
    second_dir = create_scratch_dir(spark, "trial")
    assert first_dir != second_dir
    assert first_dir.startswith(get_scratch_root(spark))


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))
