"""Streaming load jobs: CSV files to raw rows, raw rows to staging, and staging to the daily fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from barmill.frames import collect_distinct_periods
from barmill.functions.dates import is_bar_time
from barmill.functions.keys import KEY_NULL_PLACEHOLDERS, KEY_SEPARATOR
from barmill.operators.footprint import Footprint
from barmill.operators.staging import UNKEYED_BARS_SCHEMA, stage_for_appending, to_raw
from barmill.plans.fact_updates import update_fact
from barmill.schema import (
    DAILY_FACT_SCHEMA,
    LONG,
    RAW_BARS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    STAGED_BARS_SCHEMA,
    STRING,
    columns,
)
from barmill.sources.landing import (
    read_listed_files,
    parse_delivery,
    stream_lines,
    list_ignored_files,
)
from barmill.storage import materialize
from barmill.streaming.job import (
    StreamJob,
    append_and_compact,
    append_idempotent,
    with_batch_id,
)


class CsvIngestJob(StreamJob):
    """Append bars from each new file in `landing` to a raw table exactly once, and quarantine malformed lines.

    Progress is tracked per file rather than per day, so late files in old directories are still ingested.
    Spark tracks the files it can open. The job tracks the files Spark ignores in a separate table.
    """

    name = "csv_ingest"

    def __init__(
        self, spark: SparkSession, root: str, landing: str, *, allow_mark: bool = False
    ):
        super().__init__(spark, root)
        self.landing = landing
        self.allow_mark = allow_mark
        self.raw = self.table(
            "raw_bars", columns(RAW_BARS_SCHEMA, batch_id=LONG), "load_date"
        )
        self.rejected_lines = self.table(
            "rejected_lines", columns(REJECTED_LINES_SCHEMA, batch_id=LONG), "batch_id"
        )
        self.taken = self.table(
            "taken_files",
            columns(folder=STRING, file_name=STRING, batch_id=LONG),
            "batch_id",
        )

    def source(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the input stream for this job."""
        return stream_lines(self.spark, self.landing, files_per_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_files_df = self.taken.read_or_empty().filter(
            col("batch_id") < batch_id
        )
        pending_files_df = materialize(
            list_ignored_files(self.spark, self.landing).join(
                processed_files_df, ["folder", "file_name"], "left_anti"
            )
        )
        delivery = parse_delivery(
            batch_df.union(read_listed_files(pending_files_df, self.landing)),
            self.landing,
            allow_mark=self.allow_mark,
        )
        if delivery.tally.bad_lines:
            append_idempotent(self.rejected_lines, delivery.rejected_lines, batch_id)
        if days := delivery.tally.days:
            raw_df = with_batch_id(to_raw(delivery.bars), batch_id)
            existing_df = self.raw.read_partitions(days)
            if existing_df.filter(col("batch_id") == batch_id).isEmpty():
                append_and_compact(self.raw, raw_df, days, rebalance=False)
            else:
                self.raw.replace_through_draft(
                    existing_df.filter(col("batch_id") < batch_id).union(raw_df)
                )
        append_idempotent(self.taken, pending_files_df, batch_id)

    def result(self) -> DataFrame:
        return self.raw.read_or_empty().drop("file_id", "batch_id")


class Deduplication(StreamJob):
    """Deduplicate bars by security and minute, staging each key from the first batch that contains it.

    The staging table serves as the deduplication state, so duplicates are detected however late they arrive,
    and a retried batch appends only rows that have not been written yet.
    """

    name = "deduplication"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.staging = self.table("staging_bars", STAGED_BARS_SCHEMA, "trade_date")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_periods(batch_df, "trade_date")
        existing_df = self.staging.read_partitions(days).filter(
            _batch_time_filter(batch_df)
        )
        append_and_compact(
            self.staging,
            stage_for_appending(batch_df, existing_df),
            days,
            rebalance=False,
        )

    def result(self) -> DataFrame:
        return self.staging.read_or_empty()


def _batch_time_filter(batch_df: DataFrame) -> Column:
    """Build a pushdown predicate on `trade_time` that selects stored bars that could share a key with the batch."""
    trade_time = col("trade_time")
    null_placeholder = KEY_NULL_PLACEHOLDERS["trade_time"]
    # A malformed time, or a key separator in an ISIN, can produce the same key as a different time string.
    is_malformed = (trade_time.isNotNull() & ~is_bar_time(trade_time)) | col(
        "isin"
    ).contains(KEY_SEPARATOR)
    min_time, max_time, has_malformed = batch_df.agg(
        F.min(trade_time), F.max(trade_time), bool_or(is_malformed)
    ).first()
    if has_malformed:
        return lit(True)
    return (
        trade_time.between(min_time, max_time)
        | trade_time.isNull()
        | trade_time.between(null_placeholder.upper(), null_placeholder)
    )


class DailyFact(StreamJob):
    """Incrementally maintain the daily fact table as duplicates, corrections and late data arrive.

    Stored bars are append-only. Each batch is deduplicated and appended, then the affected securities and days
    are deduplicated across all batches and re-aggregated. Duplicates left by a retried batch therefore
    don't affect the result.
    """

    name = "daily_fact"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.received = self.table("received_bars", UNKEYED_BARS_SCHEMA, "trade_date")
        self.fact = self.table("daily_fact", DAILY_FACT_SCHEMA, "trade_month")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        footprint = Footprint.of_bars(batch_df)
        append_and_compact(
            self.received,
            stage_for_appending(batch_df),
            footprint.days,
            rebalance=False,
        )
        affected_df = footprint.inside(self.received.read_partitions(footprint.days))
        update_fact(self.fact, stage_for_appending(affected_df), footprint)

    def result(self) -> DataFrame:
        return self.fact.read_or_empty()
