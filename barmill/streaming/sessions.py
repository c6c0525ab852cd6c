"""Sessionization of trading activity per security."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    upper,
)

from barmill.frames import collect_distinct_periods, null_safe_isin
from barmill.functions.dates import bar_minute, is_stamped, format_month, timestamp_at
from barmill.functions.statistics import total
from barmill.operators.layout import scale_shuffle_partitions, estimate_num_partitions
from barmill.schema import LONG, STRING, UTC_TIME, columns
from barmill.streaming.job import StreamJob

SESSIONS_SCHEMA = columns(
    isin=STRING,
    session_start=UTC_TIME,
    session_end=UTC_TIME,
    row_count=LONG,
    volume=LONG,
)


def build_partial_sessions(bars_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate timestamped bars into one partial session per security, day and `gap_minutes` time bucket.

    Bars in the same bucket always belong to the same session, so a regular aggregation with a map-side combine
    is enough. At the default gap it produces at most 48 rows per security and day, regardless of skew.
    """
    trade_date = col("trade_date")
    return (
        bars_df.withColumn("minute", bar_minute())
        .groupBy("isin", trade_date, floor(col("minute") / gap_minutes))
        .agg(
            timestamp_at(trade_date, F.min("minute")).alias("session_start"),
            timestamp_at(trade_date, F.max("minute")).alias("session_end"),
            count("*").alias("row_count"),
            total("tradedvolume").alias("volume"),
        )
        .select(*SESSIONS_SCHEMA.names, format_month(trade_date).alias("month"))
    )


def merge_sessions(
    sessions_df: DataFrame, group_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge sessions within each group that overlap or are at most `gap_minutes` apart."""
    window_spec = Window.partitionBy(*group_cols).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        sessions_df.withColumn("is_break", is_new_session)
        .withColumn("session_no", count_if("is_break").over(window_spec))
        .groupBy(*group_cols, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("volume").alias("volume"),
        )
        .drop("session_no")
    )


class TradingSessions(StreamJob):
    """Group each security's bars into sessions that end after more than `gap_minutes` of inactivity.

    A late bar can extend a stored session or merge two. Stored sessions are split at month boundaries so that a
    batch rewrites only the affected months. `result` merges the few sessions that span a boundary.
    """

    name = "trading_sessions"

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        super().__init__(spark, root)
        self.gap_minutes = gap_minutes
        self.sessions = self.table(
            "sessions", columns(SESSIONS_SCHEMA, batch_id=LONG, month=STRING), "month"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(col("isin").isNotNull() & is_stamped())
        return valid_df.select(
            upper("isin").alias("isin"), "trade_date", "trade_time", "tradedvolume"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_per_month = dict(
            batch_df.groupBy(format_month(col("trade_date"))).count().collect()
        )
        existing_df = self.sessions.read_partitions(bars_per_month)
        # Skip months already written by a previous attempt at this batch to avoid double counting.
        committed_months = collect_distinct_periods(
            existing_df.filter(col("batch_id") >= batch_id), "month"
        )
        sessions_df = build_partial_sessions(batch_df, self.gap_minutes).unionByName(
            existing_df.drop("batch_id")
        )
        merged_df = merge_sessions(
            sessions_df.filter(~null_safe_isin("month", committed_months)),
            ["isin", "month"],
            self.gap_minutes,
        )
        with scale_shuffle_partitions(
            merged_df.sparkSession, sum(bars_per_month.values()) + existing_df.count()
        ):
            self.sessions.replace_partitions(
                merged_df.withColumn("batch_id", lit(batch_id).cast("long"))
            )

    def result(self) -> DataFrame:
        sessions_df = self.sessions.read_or_empty()
        return merge_sessions(
            sessions_df.repartition(
                estimate_num_partitions(self.spark, sessions_df.count()), "isin"
            ),
            ["isin"],
            self.gap_minutes,
        )
