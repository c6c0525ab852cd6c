"""Tests that per-task input and shuffle payloads stay small as data volume grows."""

import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from barmill.cli import named_queries
from barmill.dataset import Dataset
from barmill.frames import empty_frame
from barmill.operators.layout import repartition_by_day, repartition_if_fragmented
from barmill.operators.packing import shuffle_compressed
from barmill.operators.staging import (
    stage_raw,
    stage_delivered,
    stage_for_writing,
    to_raw,
)
from barmill.plans.build import merge_into_staging
from barmill.plans.compaction import compact
from barmill.plans.warehouse import Warehouse
from barmill.quality.audits import find_duplicate_candidates
from barmill.schema import LAKE_FILES_SCHEMA
from barmill.sources.table import Table
from barmill.streaming.ingest import DailyFact, Deduplication
from barmill.streaming.job import stream_lake
from barmill.streaming.monitors import LateBarRouting, MarketActivity
from barmill.streaming.prices import PriceAlerts, PriceBoard
from barmill.streaming.sessions import TradingSessions
from tests.builders import (
    bar,
    candles,
    list_data_files,
    make_df,
    isin,
    rows,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_bars

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
ROWS_PER_TASK = "barmill.operators.layout.ROWS_PER_TASK"


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    """Yield a single-file lake that spans several small splits but would be read in one task under the session config."""
    monkeypatch.setattr("barmill.sources.splits.SPLIT_BYTES", 8 << 10)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    write_parquet(
        tmp_path / "lake_bars.parquet/part.parquet",
        map(bar, map(isin, range(1000))),
        row_group_size=100,
    )
    yield Dataset(spark, str(tmp_path))
    spark.conf.unset("spark.sql.files.minPartitionNum")


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\s+Input (.*)", plan)
    ]


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the query plan, from the top down."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z_]+, ", plan
        )
    ]


@pytest.fixture
def shuffles_into(monkeypatch):
    """Record `get_shuffle_columns` for the latest write to each table, keyed by table path."""
    shuffles_by_path = {}
    original_writer = Table._writer

    def spy_writer(table, df, rebalance):
        conformed_df = df.to(table.schema)
        shuffles_by_path[table.path] = get_shuffle_columns(
            conformed_df.hint("rebalance", *table.partition_by)
            if rebalance
            else conformed_df
        )
        return original_writer(table, df, rebalance)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return shuffles_by_path


def test_staging_does_not_shuffle_key_columns(spark):
    raw_df = to_raw(make_df(spark, make_edge_case_bars()))
    staged_df = stage_for_writing(raw_df)
    [shuffle_columns] = get_shuffle_columns(staged_df)
    assert not shuffle_columns & {"bar_key", "key_text", "key_order"}
    assert_same_rows(staged_df, stage_raw(raw_df))


def test_compressed_shuffle_preserves_rows_and_colocates_keys(spark):
    bars_df = make_df(spark, make_edge_case_bars())
    shuffled_df = shuffle_compressed(bars_df, "currency")
    assert get_shuffle_columns(shuffled_df) == [{"currency", "_block"}]
    assert_same_rows(shuffled_df, bars_df)
    key_partitions = rows(
        shuffled_df.selectExpr("currency", "spark_partition_id()").distinct()
    )
    assert len(key_partitions) == len(dict(key_partitions))


def test_lake_is_read_in_small_splits_without_changing_session_config(spark, data):
    original_conf = spark.conf.getAll
    bars_df = data.lake_bars()
    assert bars_df.rdd.getNumPartitions() > 2 and bars_df.count() == 1000
    assert bars_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_compaction_shuffles_compressed_rows(spark, tmp_path, shuffles_into):
    table = Warehouse(spark, str(tmp_path)).raw
    raw_df = to_raw(make_df(spark, [bar(), bar(), bar(None, None, None)]))
    table.append(raw_df.repartition(3), rebalance=False)
    assert compact(table) and len(list_data_files(table.path)) == 1
    assert shuffles_into[table.path] == [{"_group", "_block"}]
    assert_same_rows(table.read(), raw_df)


def test_deduplication_job_writes_new_keys_with_one_shuffle(
    spark, tmp_path, shuffles_into
):
    job = Deduplication(spark, str(tmp_path))
    job.write_batch(make_df(spark, [bar("a_nat", None, "x", price=2.0)]), 0)
    job.write_batch(
        make_df(spark, [bar("A", None, "nat_x", price=1.0), bar("b", price=3.0)]), 1
    )
    [shuffle_columns] = shuffles_into[job.staging.path]
    assert "bar_key" not in shuffle_columns
    assert rows(job.result(), "isin", "startprice") == [("a_nat", 2), ("b", 3)]


def test_daily_fact_job_writes_micro_batch_with_one_shuffle(
    spark, tmp_path, shuffles_into
):
    job = DailyFact(spark, str(tmp_path))
    job.write_batch(make_df(spark, [bar(price=2.0), bar(price=1.0)]), 0)
    [shuffle_columns] = shuffles_into[job.received.path]
    assert "key_text" not in shuffle_columns
    assert rows(job.result(), "closing_price", "traded_volume") == [(1, 10)]


def test_bars_are_repartitioned_by_day_before_key_generation(spark):
    bars_df = make_df(spark, make_edge_case_bars())
    raw_df = to_raw(repartition_by_day(bars_df, "trade_date"))
    [shuffle_columns] = get_shuffle_columns(raw_df)
    assert "bar_key" not in shuffle_columns
    assert_same_rows(raw_df, to_raw(bars_df))


def assert_reads_in_small_splits(job, dataset: Dataset) -> None:
    original_split_size = dataset.spark.conf.get(SPLIT_SIZE_KEY)
    job.catch_up(stream_lake(dataset.lake).filter("spark_partition_id() > 0"))
    assert not job.result().isEmpty()
    assert dataset.spark.conf.get(SPLIT_SIZE_KEY) == original_split_size


def test_routing_job_reads_backlog_in_multiple_tasks(spark, tmp_path, data):
    assert_reads_in_small_splits(
        LateBarRouting(spark, str(tmp_path), empty_frame(spark, LAKE_FILES_SCHEMA)),
        data,
    )


@pytest.mark.parametrize("make_job", [MarketActivity, PriceBoard, TradingSessions])
def test_aggregation_jobs_read_backlog_in_multiple_tasks(
    spark, tmp_path, data, make_job
):
    assert_reads_in_small_splits(make_job(spark, str(tmp_path)), data)


def test_raw_rows_are_merged_into_staging_with_one_shuffle(
    spark, tmp_path, shuffles_into
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.staging.append(
        to_raw(make_df(spark, [bar("a", price=2.0), bar("b", price=3.0)]))
    )
    merge_into_staging(warehouse, to_raw(make_df(spark, [bar("A", price=1.0)])))
    [shuffle_columns] = shuffles_into[warehouse.staging.path]
    assert "bar_key" not in shuffle_columns
    assert rows(warehouse.staging.read(), "isin", "startprice") == [("A", 1), ("b", 3)]


def test_price_alerts_job_reads_backlog_in_multiple_tasks(spark, tmp_path, data):
    candles_df = candles(
        spark, [bar(isin(999), on="02-28", price=50.0), bar(isin(999))]
    )
    assert_reads_in_small_splits(PriceAlerts(spark, str(tmp_path), candles_df), data)


def test_duplicate_detection_uses_one_shuffle_without_key_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bars = [
        bar("a"),
        bar("A"),
        bar("a", at="09:01:00"),
        bar("b"),
        bar(None, None, None),
        bar("", None, "none"),
    ]
    duplicates_df = find_duplicate_candidates(to_raw(make_df(spark, bars)))
    [shuffle_columns] = get_shuffle_columns(duplicates_df)
    assert not shuffle_columns & {"bar_key", "key_hash"}
    assert rows(duplicates_df, "isin") == [(None,), ("",), ("A",), ("a",)]


@pytest.mark.parametrize(
    "name",
    [
        "analysis_projection",
        "bars_with_daily_metrics",
        "bars_with_open_close",
        "price_move_events",
        "price_spike_bars",
    ],
)
def test_queries_scan_lake_in_small_splits(spark, data, name):
    scans = (
        named_queries()[name](spark, data.data_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    assert all(
        scans.apply(i).inputRDD().getNumPartitions() > 2 for i in range(scans.size())
    )


@pytest.fixture
def widths_when_large(spark, odd_dir, monkeypatch, configure):
    """Return a function that reports a query's shuffle partition counts when the lake needs 11 tasks.

    The function also asserts that the query returns the same rows as it does with small-lake settings.
    """

    def run_query(query_name: str) -> list[int]:
        configure(
            {
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        expected_df = named_queries()[query_name](spark, odd_dir)
        monkeypatch.setattr("barmill.dataset.FEW_BARS", 0, raising=False)
        monkeypatch.setattr(
            ROWS_PER_TASK, Dataset(spark, odd_dir).lake_bars().count() / 10.5
        )
        result_df = named_queries()[query_name](spark, odd_dir)
        partition_counts = get_shuffle_partition_counts(result_df)
        assert_same_rows(result_df, expected_df)
        return partition_counts

    return run_query


def test_staging_shuffle_partitions_scale_with_lake_size(widths_when_large):
    assert widths_when_large("analysis_projection") == [11]


def test_large_staging_shuffle_colocates_rows_by_security_and_day(spark):
    bars_df = make_df(
        spark,
        [bar(isin(i), at=f"09:0{minute}:00") for i in range(5) for minute in range(10)],
    )
    assert (
        stage_delivered(bars_df, tasks=11)
        .select("isin", spark_partition_id())
        .distinct()
        .count()
        == 5
    )


def test_skewed_day_is_deduplicated_before_large_staging_shuffle(spark):
    column_exprs = {name: lit(value) for name, value in bar().items()} | {
        "startprice": -col("id").cast("double")
    }
    bars_df = spark.range(100_000).withColumns(
        column_exprs | {"isin": least("id", lit(9)).cast("string")}
    )
    staged_df = stage_delivered(bars_df, tasks=11)
    assert get_shuffle_partition_counts(staged_df) == [11, 8]
    assert rows(staged_df, "isin", "startprice") == [
        *[(str(i), -i) for i in range(9)],
        ("9", -99_999),
    ]


@pytest.mark.parametrize(("broadcast_rows", "shuffles_of_bars"), [(10, 0), (0, 1)])
def test_alert_conditions_are_evaluated_before_grouping(
    spark,
    tmp_path,
    monkeypatch,
    configure,
    shuffles_into,
    broadcast_rows,
    shuffles_of_bars,
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("barmill.operators.joins.BROADCAST_ROWS", broadcast_rows)
    job = PriceAlerts(
        spark,
        str(tmp_path),
        candles(spark, [bar(isin(1), on="02-28", price=50.0), bar(isin(1))]),
    )
    job.write_batch(
        make_df(
            spark,
            [bar(isin(1), price=price) for price in (40.0, 50.0, 60.0, 70.0)]
            + [bar(None)],
        ),
        0,
    )
    bar_shuffles = [
        names
        for names in shuffles_into[job.alerts.path]
        if "trade_time" in names and "direction" not in names
    ]
    assert len(bar_shuffles) == shuffles_of_bars
    assert rows(job.result(), "direction", "previous_close") == [
        ("down", 50),
        ("up", 50),
    ]


def test_repartitions_before_write_only_if_days_are_fragmented(spark):
    bars_df = make_df(
        spark, [bar(isin(i), on=f"03-0{day}") for day in range(1, 7) for i in range(20)]
    )
    clustered_df, fragmented_df = (
        bars_df.repartition(4, column).localCheckpoint()
        for column in ("load_date", "isin")
    )
    for input_df, expected_shuffles in [
        (clustered_df, 0),
        (fragmented_df, 1),
        (clustered_df.limit(0), 0),
    ]:
        result_df = repartition_if_fragmented(input_df, "load_date")
        assert len(get_shuffle_columns(result_df)) == expected_shuffles
        assert_same_rows(result_df, input_df)


def test_session_merge_partitions_scale_with_session_count(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(ROWS_PER_TASK, 2)
    partition_counts = []
    original_writer = Table._writer

    def spy_writer(table, df, rebalance):
        partition_counts.append(set(get_shuffle_partition_counts(df)))
        return original_writer(table, df, rebalance)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    job = TradingSessions(spark, str(tmp_path))
    for batch_id, trade_time in enumerate(["09:00:00", "09:30:00"]):
        job.write_batch(
            make_df(spark, [bar(isin(i), at=trade_time) for i in range(10)]), batch_id
        )
    assert partition_counts == [{5}, {10}] and get_shuffle_partition_counts(
        job.result()
    ) == [5]
    assert rows(job.result(), "row_count") == [(2,)] * 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_daily_metrics_join_partitions_scale_with_lake_size(widths_when_large):
    # The two small shuffles come from `aggregate_daily_measures` and have about one row per security and day.
    assert sorted(widths_when_large("bars_with_daily_metrics")) == [
        2,
        2,
        11,
        11,
        11,
        11,
        11,
    ]


def test_open_close_join_partitions_scale_with_lake_size(widths_when_large):
    assert sorted(widths_when_large("bars_with_open_close")) == [
        2,
        2,
        11,
        11,
        11,
        11,
        11,
    ]


def test_price_move_shuffle_partitions_scale_with_lake_size(widths_when_large):
    assert widths_when_large("price_move_events") == [11, 11, 11]


def test_price_spike_shuffle_partitions_scale_with_lake_size(widths_when_large):
    assert widths_when_large("price_spike_bars") == [11, 11, 11]
