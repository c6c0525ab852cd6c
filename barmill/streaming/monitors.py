"""Streaming jobs that monitor feed volume and delivery latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, window

from barmill.frames import collect_distinct_periods, null_safe_isin
from barmill.functions.dates import (
    bar_minute,
    bar_timestamp,
    epoch_minute,
    epoch_second,
    is_stamped,
)
from barmill.functions.statistics import total
from barmill.schema import DATE, LAKE_BARS_SCHEMA, LONG, STRING, UTC_TIME, columns
from barmill.sources.lake import with_upload_times
from barmill.storage import materialize
from barmill.streaming.job import StreamJob, append_idempotent, with_batch_id

ACTIVITY_SCHEMA = columns(
    window_start=UTC_TIME, securitytype=STRING, row_count=LONG, volume=LONG, trades=LONG
)
ROUTED_BARS_SCHEMA = columns(
    LAKE_BARS_SCHEMA, delay_seconds=LONG, route=STRING, batch_id=LONG
)


class MarketActivity(StreamJob):
    """Aggregate row count, volume and trades per security type over sliding windows.

    Duplicates are included because this measures the feed itself. Each batch's totals are added to the stored
    totals for the affected days, so no state store is needed.
    """

    name = "market_activity"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "15 minutes",
        step: str = "5 minutes",
    ):
        super().__init__(spark, root)
        self.length, self.step = length, step
        self.intervals = self.table(
            "intervals", columns(ACTIVITY_SCHEMA, batch_id=LONG, day=DATE), "day"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter(is_stamped()).withColumn(
            "traded_at", bar_timestamp()
        )
        window_start = window("traded_at", self.length, self.step)["start"].alias(
            "window_start"
        )
        metrics = [lit(1).cast("long"), "tradedvolume", "numberoftrades"]
        return timestamped_df.select(window_start, "securitytype", *metrics).toDF(
            *ACTIVITY_SCHEMA.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def sum_metrics(df: DataFrame) -> DataFrame:
            agg_exprs = [
                total(name).alias(name) for name in ("row_count", "volume", "trades")
            ]
            return df.groupBy("day", "window_start", "securitytype").agg(*agg_exprs)

        updates_df = materialize(
            sum_metrics(batch_df.withColumn("day", col("window_start").cast("date")))
        )
        existing_df = self.intervals.read_partitions(
            collect_distinct_periods(updates_df, "day")
        )
        # Skip days already written by a previous attempt at this batch to avoid double counting.
        committed_days = collect_distinct_periods(
            existing_df.filter(col("batch_id") >= batch_id), "day"
        )
        combined_df = (
            existing_df.drop("batch_id")
            .unionByName(updates_df)
            .filter(~null_safe_isin("day", committed_days))
        )
        self.intervals.replace_partitions(
            with_batch_id(sum_metrics(combined_df), batch_id)
        )

    def result(self) -> DataFrame:
        return self.intervals.read_or_empty().drop("batch_id", "day")


class LateBarRouting(StreamJob):
    """Route each bar to `timely`, `late` or `undated` by its delivery delay, so that late data stays visible.

    `files_df` maps each `file_id` to its upload time as of job creation. Bars without a valid timestamp or
    a matching file are routed to `undated`.
    """

    name = "late_bar_routing"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files_df: DataFrame,
        max_delay_seconds: int = 86_400,
    ):
        super().__init__(spark, root)
        self.files = files_df
        self.max_delay_seconds = max_delay_seconds
        self.routed = self.table("routed_bars", ROUTED_BARS_SCHEMA, "route", "batch_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        trade_epoch_seconds = epoch_minute(col("trade_date"), bar_minute()) * 60
        delay = col("delay_seconds")
        route = (
            when(delay.isNull(), "undated")
            .when(delay > self.max_delay_seconds, "late")
            .otherwise("timely")
        )
        routed_df = (
            with_upload_times(batch_df, self.files)
            .withColumn(
                "delay_seconds",
                when(
                    is_stamped(), epoch_second(col("uploaded_at")) - trade_epoch_seconds
                ),
            )
            .withColumn("route", route)
        )
        append_idempotent(self.routed, routed_df, batch_id, rebalance=False)

    def result(self) -> DataFrame:
        """Return the row count and maximum delay per load date and route."""
        grouped = self.routed.read_or_empty().groupBy("load_date", "route")
        return grouped.agg(
            count("*").alias("row_count"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
