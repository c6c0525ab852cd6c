"""Test the physical plan properties that the jobs depend on at scale."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, expr, least, lit, spark_partition_id

from barmill.cli import named_queries
from barmill.dataset import Dataset
from barmill.operators import components
from barmill.operators.joins import BROADCAST_ROWS, join_lookup
from barmill.operators.staging import stage_raw, stage_for_writing, to_raw
from barmill.plans.queries import month_slice
from barmill.plans.warehouse import Warehouse
from barmill.quality.audits import classify_duplicate_keys, find_duplicate_candidates
from barmill.sources.lake import Lake, with_upload_times
from barmill.sources.ledger import record_days
from tests.builders import bar, make_df, rows


def plan_of(result) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_staging_partially_deduplicates_before_shuffle(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    for plan in map(plan_of, [dataset.staged(), stage_raw(dataset.raw())]):
        assert count_shuffles(plan) == 1
        assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange ")[2])


def test_staging_spreads_skewed_date_across_partitions_in_one_shuffle(spark, configure):
    # AQE would otherwise coalesce partitions this small.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    date_expr = "date_add(DATE'2022-03-01', CAST(if(id % 3 = 0, 0, id % 20) AS INT))"
    columns = {name: lit(value) for name, value in bar().items()}
    df = spark.range(60_000).withColumns(
        columns | {"isin": col("id").cast("string"), "trade_date": expr(date_expr)}
    )
    staged_df = stage_for_writing(to_raw(df))
    assert count_shuffles(plan_of(staged_df)) == 1
    row_counts = Counter(rows(staged_df.select("trade_date", spark_partition_id())))
    assert row_counts.total() == 60_000 and max(row_counts.values()) < 12_000


def test_hot_key_is_partially_deduplicated_before_write_shuffle(spark):
    columns = {name: lit(value) for name, value in bar().items()} | {
        "startprice": -col("id").cast("double")
    }
    df = spark.range(100_000).withColumns(
        columns | {"isin": least("id", lit(9)).cast("string")}
    )
    staged_df = stage_for_writing(df)
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(staged_df).rpartition("Exchange ")[2]
    )
    assert rows(staged_df, "isin", "startprice") == [
        *[(str(i), -i) for i in range(9)],
        ("9", -99_999),
    ]


def test_not_null_check_pushes_filter_down_to_scan(spark, sample_dir):
    plan = plan_of(named_queries()["not_null_check"](spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*IsNull\(isin\)", plan)


def test_lake_scan_reads_only_pending_partitions(spark, tmp_path):
    Lake(spark, str(tmp_path)).bars.append(make_df(spark, [bar(), bar(on="03-02")]))
    record_days(Warehouse(spark, str(tmp_path)).ledger, make_df(spark, [bar()]))
    files = named_queries()["parquet_lake_scan"](spark, str(tmp_path)).inputFiles()
    assert [file.split("/")[-2] for file in files] == ["load_date=2022-03-02"]


def test_fact_uses_single_scan_without_join_or_key_hash(spark, sample_dir):
    plan = plan_of(Dataset(spark, sample_dir).fact())
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Python|sha1|numberoftrades", plan)
    assert re.search(r"HashAggregate\(.*partial_min_by", plan)


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        (
            "monthly_unique_securities",
            {"isin", "trade_date", "trade_time", "startprice"},
        ),
        ("feed_outages", {"trade_date", "trade_time"}),
        ("isin_validity_audit", {"isin"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, name, needed):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == needed


def test_month_filter_is_pushed_down_through_deduplication(spark, sample_dir):
    plan = plan_of(
        named_queries()["analysis_month_extract"](spark, sample_dir, "2022-02")
    )
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(trade_date,2022-02-28\)", plan
    )


def test_month_slice_reads_single_fact_partition(spark, odd_dir):
    files = month_slice(spark, odd_dir, "2022-2").inputFiles()
    assert {file.split("/")[-2] for file in files} == {"trade_month=2022-02"}


@pytest.mark.parametrize("name", ["approx_bar_quantiles", "approx_frequent_securities"])
def test_only_sketches_are_shuffled_and_monthly_merge_is_salted(
    spark, sample_dir, name
):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    _, _, first_shuffle_subplan = plan.split("Exchange ")
    assert re.match(r"hashpartitioning\(.*lane", first_shuffle_subplan)
    assert re.search(
        "partial_(kll_sketch_agg|approx_top_k_accumulate)", first_shuffle_subplan
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Join|CartesianProduct|SinglePartition|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("bar_quality_scorecard", 1),
        ("isin_validity_audit", 1),
        ("running_vwap", 2),
        ("trailing_range", 2),
        ("realized_volatility", 2),
        ("resample_bars", 2),
        ("daily_ohlcv", 3),
        ("period_candles", 3),
        ("moving_average_bands", 3),
        ("max_drawdown", 3),
        ("volume_spikes", 3),
        ("split_adjusted_closes", 3),
        ("intraday_volume_profile", 3),
        ("macd_rsi_indicators", 3),
        ("garch_volatility", 3),
    ],
)
def test_single_pass_queries_stay_within_shuffle_limit(
    spark, sample_dir, name, most_shuffles
):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Join|CartesianProduct|SinglePartition|BatchEvalPython", plan)


@pytest.fixture
def hot_numbers(spark, configure):
    """Disable automatic broadcast joins and return a skewed DataFrame where a third of the rows share one `number`."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS number"
    )


def test_duplicate_audit_spreads_hot_key_across_partitions(hot_numbers):
    bars_df = hot_numbers.withColumns(
        {name: lit(value) for name, value in bar().items()}
    )
    raw_df = to_raw(
        bars_df.withColumns(
            {"isin": col("number").cast("string"), "file_id": col("id")}
        )
    )
    assert rows(classify_duplicate_keys(raw_df), "row_count", "files", "kind") == [
        (10_000, 10_000, "exact_copy")
    ]
    row_counts = Counter(
        rows(
            find_duplicate_candidates(raw_df, hot_rows=100).select(spark_partition_id())
        )
    )
    assert row_counts.total() == 10_000
    assert max(row_counts.values()) < 2_000


@pytest.mark.parametrize(
    ("step", "edge"),
    [
        (components._large_star, ["id", "number"]),
        (components._small_star, ["-number", "-id - 1"]),
    ],
    ids=["least node", "greatest node"],
)
def test_high_degree_node_triggers_skew_join(hot_numbers, step, edge):
    result_df = step(hot_numbers.selectExpr(*edge).toDF("node", "other"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_large_file_listing_is_filtered_to_batch_before_broadcast(spark, hot_numbers):
    files_df = spark.range(-1, BROADCAST_ROWS).selectExpr(
        "id AS file_id", "2 * id AS uploaded_at"
    )
    enriched_df = with_upload_times(
        hot_numbers.withColumnRenamed("number", "file_id"), files_df
    )
    assert "BroadcastHashJoin" in plan_of(enriched_df)
    assert enriched_df.filter("uploaded_at = 2 * file_id").count() == 30_000


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_numbers, how):
    files_df = spark.range(-1, 100).selectExpr("id AS number", "2 * id AS uploaded_at")
    salted_df = join_lookup(hot_numbers, files_df, BROADCAST_ROWS + 1, ["number"], how)
    assert re.search(r"hashpartitioning\(number\S+ _salt", plan_of(salted_df))
    assert rows(salted_df) == rows(hot_numbers.join(files_df, "number", how))
