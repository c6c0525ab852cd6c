"""Warehouse table definitions, from the raw bars to the daily fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from barmill.operators.calendar import month_of, month_start
from barmill.schema import (
    BOOLEAN,
    DAILY_FACT_SCHEMA,
    DATE,
    LEDGER_SCHEMA,
    LONG,
    RAW_BARS_SCHEMA,
    STAGED_BARS_SCHEMA,
    STRING,
    UTC_TIME,
    columns,
)
from barmill.sources.lake import REVISIONS_SCHEMA
from barmill.sources.table import get_table
from barmill.storage import create_scratch_dir

VALIDATED_BARS_SCHEMA = columns(
    STAGED_BARS_SCHEMA, broken_rules=ArrayType(STRING), quarantined=BOOLEAN
)
CURRENT_BARS_SCHEMA = columns(
    STAGED_BARS_SCHEMA,
    file_id=LONG,
    load_date=DATE,
    uploaded_at=UTC_TIME,
    merge_id=STRING,
    merge_action=STRING,
)
# Dates with raw rows inserted or deleted since the fact table was last published.
STALE_DAYS_SCHEMA = columns(trade_date=DATE, load_date=DATE, lost_rows=BOOLEAN)
# Per-object load status for days loaded from an object listing.
OBJECT_LOADS_SCHEMA = columns(
    file_id=LONG, object_path=STRING, status=STRING, load_date=DATE
)


class Warehouse:
    """The warehouse tables under a data directory, which may be shared with the lake."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = get_table(spark, root, "raw_bars", RAW_BARS_SCHEMA, "load_date")
        self.staging = get_table(
            spark, root, "staging_bars", STAGED_BARS_SCHEMA, "trade_date"
        )
        self.fact = get_table(
            spark, root, "daily_fact", DAILY_FACT_SCHEMA, "trade_month"
        )
        self.validated = get_table(
            spark, root, "validated_bars", VALIDATED_BARS_SCHEMA, "quarantined"
        )
        self.current = get_table(
            spark, root, "current_bars", CURRENT_BARS_SCHEMA, "trade_date"
        )
        self.withdrawn = get_table(
            spark, root, "withdrawn_bars", RAW_BARS_SCHEMA, "load_date"
        )

        self.ledger = get_table(spark, root, "load_ledger", LEDGER_SCHEMA)
        self.caught_up = get_table(
            spark, root, "caught_up_files", columns(load_date=DATE, file_id=LONG)
        )
        self.stale_days = get_table(spark, root, "stale_days", STALE_DAYS_SCHEMA)
        self.reloads = get_table(spark, root, "reloaded_revisions", REVISIONS_SCHEMA)
        self.object_loads = get_table(
            spark, root, "object_loads", OBJECT_LOADS_SCHEMA, "load_date"
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory, for trial builds."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def fact_month(self, month: str) -> DataFrame:
        """Read one `yyyy-MM` month of the fact table, scanning only that partition."""
        return self.fact.read_partitions([month_of(month_start(month))])

    def register_views(self) -> None:
        """Register the current contents of `raw_bars`, `staging_bars` and `daily_fact` as temporary views."""
        for name, table in {
            "raw_bars": self.raw,
            "staging_bars": self.staging,
            "daily_fact": self.fact,
        }.items():
            table.read_or_empty().createOrReplaceTempView(name)
