"""Query inputs, read from a data directory that contains `<table name>.parquet` for each table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barmill import schema
from barmill.operators.cleaning import filter_clean_bars
from barmill.operators.daily import compute_daily_fact
from barmill.operators.layout import estimate_num_partitions
from barmill.operators.staging import stage_delivered, to_raw
from barmill.series.candles import build_daily_candles
from barmill.sources.lake import Lake
from barmill.sources.splits import read_in_small_splits
from barmill.sources.table import get_table

# A single task can sort this many bars in memory.
FEW_BARS = 1_000_000


class Dataset:
    """Read-only access to a data directory's tables and the layers derived from them.

    DataFrames are lazy, but derived layers first count the bars (and sample a large lake) to size their shuffles.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = Lake(spark, data_dir)

    @cached_property
    def tasks(self) -> int | None:
        """Number of partitions needed to shuffle all bars, or None if the data is too small for it to matter."""
        bar_count = self.lake.bars.read().count()
        return (
            estimate_num_partitions(self.spark, bar_count)
            if bar_count > FEW_BARS
            else None
        )

    def lake_bars(self) -> DataFrame:
        """Read all delivered bars, including duplicates."""
        return read_in_small_splits(
            self.spark, lambda session: Lake(session, self.data_dir).bars.read()
        )

    def lake_files(self) -> DataFrame:
        """Read the lake's file listing, with arrival times."""
        return self.lake.files.read()

    def ledger(self) -> DataFrame:
        """Read the ledger of completed loads."""
        return get_table(
            self.spark, self.data_dir, "load_ledger", schema.LEDGER_SCHEMA
        ).read()

    def manifests(self) -> DataFrame:
        """Read the name and contents of each backfill manifest."""
        return get_table(
            self.spark,
            self.data_dir,
            "backfill_manifests",
            schema.MANIFEST_FILES_SCHEMA,
        ).read()

    def load_requests(self) -> DataFrame:
        """Read the load request queue."""
        return get_table(
            self.spark, self.data_dir, "load_requests", schema.LOAD_REQUESTS_SCHEMA
        ).read()

    def landing_files(self) -> DataFrame:
        """Read the file listing of a landing area stored as tables."""
        return get_table(
            self.spark, self.data_dir, "landing_files", schema.LANDING_FILES_SCHEMA
        ).read()

    def landing_lines(self) -> DataFrame:
        """Read the unparsed lines of the landing files."""
        return get_table(
            self.spark, self.data_dir, "landing_lines", schema.LANDING_LINES_SCHEMA
        ).read()

    def raw(self) -> DataFrame:
        """Return the delivered bars with their keys added."""
        return to_raw(self.lake_bars())

    def staged(self) -> DataFrame:
        """Return the bars deduplicated to one per security and minute."""
        return stage_delivered(self.lake_bars(), tasks=self.tasks)

    def fact(self) -> DataFrame:
        """Compute the daily fact table from the staged bars."""
        return compute_daily_fact(self.staged())

    def clean(self) -> DataFrame:
        """Return the staged bars that are valid for price analysis."""
        return filter_clean_bars(self.staged())

    def candles(self) -> DataFrame:
        """Build standard daily OHLC candles from the clean bars."""
        return build_daily_candles(self.clean())
