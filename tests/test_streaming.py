"""Tests for streaming jobs across micro-batches, restarts and failures."""

import os
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from barmill.frames import local_frame
from barmill.schema import LAKE_BARS_SCHEMA, LAKE_FILES_SCHEMA, drop_fields
from barmill.sources.lake import Lake
from barmill.streaming.ingest import CsvIngestJob, DailyFact, Deduplication
from barmill.streaming.job import StreamJob, stream_lake
from barmill.streaming.monitors import LateBarRouting, MarketActivity
from barmill.streaming.prices import PriceAlerts, PriceBoard
from barmill.streaming.sessions import TradingSessions
from tests.builders import (
    ALPHA,
    BETA,
    EXAMPLE_LINES,
    bar,
    candles,
    list_data_files,
    day,
    make_df,
    rows,
    write_csv,
    write_parquet,
)


def crash_and_resume(job: StreamJob, stream_df) -> None:
    """Force a batch replay by failing between the write and the checkpoint commit, then restarting the job."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("planned crash")

    with patch.object(job, "write_batch", write_and_crash), pytest.raises(
        StreamingQueryException, match="planned"
    ):
        job.catch_up(stream_df)
    job.catch_up(stream_df)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that streams two batches through a job, replaying the second after a simulated crash."""
    lake = Lake(spark, str(tmp_path))

    def write_and_stream(bars, load_date):
        write_parquet(
            f"{lake.bars.path}/load_date={load_date}/part.parquet",
            bars,
            drop_fields(LAKE_BARS_SCHEMA, "load_date"),
        )
        return stream_lake(lake)

    def run_job(job: StreamJob, first_batch: list[dict], second_batch: list[dict]):
        job.catch_up(write_and_stream(first_batch, "2022-04-01"))
        crash_and_resume(job, write_and_stream(second_batch, "2022-04-02"))
        return job.result()

    return run_job


def test_ingests_each_landing_file_once_including_late_arrivals(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = CsvIngestJob(spark, str(tmp_path), str(landing_dir))
    write_csv(landing_dir / "2022-03-01/a.csv", [EXAMPLE_LINES[0]] * 2)
    job.catch_up(job.source())

    write_csv(
        landing_dir / "2022-03-01/a[1].csv", [EXAMPLE_LINES[1], "made-up bad line"]
    )
    write_csv(landing_dir / "2021-12-31/a.csv", [EXAMPLE_LINES[2]])
    os.utime(landing_dir / "2021-12-31/a.csv", (0, datetime(2021, 12, 31).timestamp()))
    write_csv(
        landing_dir / "2022-03-02/a.csv", [EXAMPLE_LINES[4]], header="not the header"
    )
    crash_and_resume(job, job.source())
    assert rows(job.result(), "startprice") == [(100,), (102,), (102,), (104,)]
    assert rows(job.rejected_lines.read(), "file_name", "reason", "occurrences") == [
        ("a[1].csv", "field_count", 1)
    ]


def test_ingests_files_spark_cannot_open_once_even_without_other_new_files(
    spark, tmp_path
):
    job = CsvIngestJob(spark, str(tmp_path), f"{tmp_path}/landing")
    for name, line in zip(
        ["a.csv", "_b.csv", "bars 08:00.csv", "note 08:00.txt"], EXAMPLE_LINES
    ):
        write_csv(tmp_path / "landing/2022-03-01" / name, [line])
    job.catch_up(job.source())
    write_csv(tmp_path / "landing/2022-03-01/.c.csv", [EXAMPLE_LINES[4]])
    crash_and_resume(job, job.source())
    assert rows(job.result(), "startprice") == [(98,), (100,), (102,), (104,)]


def test_compaction_limits_file_count_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barmill.streaming.job.SPARE_FILES", 3)
    job = Deduplication(spark, str(tmp_path))
    times = [f"09:{minute:02}:00" for minute in range(12)]
    for batch_id, time in enumerate(times):
        job.write_batch(
            make_df(
                spark,
                [bar(at=time, volume=batch_id), bar(at=times[0], volume=batch_id)],
            ),
            batch_id,
        )
        assert len(list_data_files(job.staging.path)) <= 4
    assert rows(job.result(), "tradedvolume", "trade_time") == list(enumerate(times))


def test_deduplication_keeps_each_key_from_its_earliest_batch(spark, tmp_path, feed):
    first_batch = [bar(price=5.0), bar(price=5.0), bar(None, None, None, price=5.0)]
    second_batch = [
        bar(ALPHA.lower(), price=1.0),
        bar("", None, None, price=1.0),
        bar(BETA, price=1.0),
    ]
    staged_df = feed(Deduplication(spark, str(tmp_path)), first_batch, second_batch)
    assert rows(staged_df, "isin", "startprice") == [(None, 5), (ALPHA, 5), (BETA, 1)]


def test_daily_fact_applies_corrections_and_late_arriving_days(spark, tmp_path, feed):
    second_batch = [bar(price=80.0, volume=3), bar(on="02-01", price=60.0)]
    fact_df = feed(
        DailyFact(spark, str(tmp_path)), [bar(), bar(on="04-01")], second_batch
    )
    assert rows(
        fact_df,
        "trade_month",
        "closing_price",
        "pct_change_closing_price",
        "traded_volume",
    ) == [
        ("2022-02", 60, 0, 10),
        ("2022-03", 80, 25, 3),
        ("2022-04", 100, 20, 10),
    ]


def test_activity_counts_each_row_in_three_windows_regardless_of_lateness(
    spark, tmp_path, feed
):
    first_batch = [bar(at="00:04:00", securitytype=None), bar(at="00:04:30")]
    second_batch = [bar(at="00:05:00", volume=None, securitytype=None), bar(on=None)]
    assert rows(
        feed(MarketActivity(spark, str(tmp_path)), first_batch, second_batch)
    ) == [
        (datetime(2022, 2, 28, 23, 50), None, 1, 10, 1),
        (datetime(2022, 2, 28, 23, 55), None, 2, 10, 2),
        (datetime(2022, 3, 1, 0, 0), None, 2, 10, 2),
        (datetime(2022, 3, 1, 0, 5), None, 1, 0, 1),
    ]


def test_late_bar_merges_sessions_across_month_boundary(spark, tmp_path, feed):
    first_batch = [
        bar(on="02-28", at="23:40:00"),
        bar(at="00:40:00"),
        bar(at="01:11:00", volume=None),
    ]
    second_batch = [bar(ALPHA.lower(), at="00:10:00"), bar(at="00:40:00"), bar(None)]
    assert rows(
        feed(TradingSessions(spark, str(tmp_path)), first_batch, second_batch)
    ) == [
        (ALPHA, datetime(2022, 2, 28, 23, 40), datetime(2022, 3, 1, 0, 40), 4, 40),
        (ALPHA, datetime(2022, 3, 1, 1, 11), datetime(2022, 3, 1, 1, 11), 1, 0),
    ]


def test_late_bars_update_daily_range_without_overwriting_latest_price(
    spark, tmp_path, feed
):
    first_batch = [bar(price=10.0), bar(price=11.0), bar(currency=None, price=3.0)]
    second_batch = [
        bar(at="08:00:00", price=12.0, currency="eur"),
        bar(on="02-28", price=1.0),
        bar(on="03-02", price=0.0),
    ]
    assert rows(feed(PriceBoard(spark, str(tmp_path)), first_batch, second_batch)) == [
        (ALPHA, None, day("03-01"), "09:00:00", 3, 3, 3),
        (ALPHA, "EUR", day("03-01"), "09:00:00", 10, 12, 10),
    ]


def test_aggregation_uses_requested_state_store_count_and_restores_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    lake = Lake(spark, str(tmp_path))
    job = PriceBoard(spark, str(tmp_path), state_stores=3)
    write_parquet(f"{lake.bars.path}/part.parquet", [bar()])
    query = job.start(stream_lake(lake))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_price_alerts_fire_once_per_minute_and_direction(spark, tmp_path, feed):
    job = PriceAlerts(spark, str(tmp_path), candles(spark, [bar(on="02-28"), bar()]))
    first_batch = [
        bar(price=106.0),
        bar(at="10:00:00", price=104.0),
        bar(on="02-28", price=500.0),
    ]
    second_batch = [
        bar(price=107.0),
        bar(ALPHA.lower(), price=90.0),
        bar(BETA, price=1.0),
    ]
    assert rows(feed(job, first_batch, second_batch)) == [
        (ALPHA, day("03-01"), "09:00:00", "down", 100),
        (ALPHA, day("03-01"), "09:00:00", "up", 100),
    ]


def test_each_bar_is_written_to_exactly_one_route(spark, tmp_path, feed):
    files_df = local_frame(
        spark, [(1, "part", datetime(2022, 3, 2, 9, 0, 0, 999_999))], LAKE_FILES_SCHEMA
    )
    first_batch = [bar(), bar(on="03-05"), bar(at="08:59:00")]
    second_batch = [bar(on="03-02", at="09:01:00"), bar(at=None), bar(file_id=2)]
    assert rows(
        feed(LateBarRouting(spark, str(tmp_path), files_df), first_batch, second_batch)
    ) == [
        (day("04-01"), "late", 1, 86_460),
        (day("04-01"), "timely", 2, 86_400),
        (day("04-02"), "timely", 1, -60),
        (day("04-02"), "undated", 2, None),
    ]
