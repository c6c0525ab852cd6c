"""Ingest landing CSV files into the Parquet lake."""

import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, lit, substring

from barmill.defaults import DEFAULT_YEAR
from barmill.frames import null_safe_isin, local_frame
from barmill.sources.lake import Lake
from barmill.sources.landing import (
    ACCEPTED_STATUSES,
    DeliveryStats,
    read_lines,
    parse_delivery,
)
from barmill.sources.ledger import to_utc_seconds
from barmill.sources.table import Table


class BadDeliveryError(ValueError):
    """Raised when a strict conversion finds malformed lines or an invalid header."""


@dataclass(frozen=True)
class ConversionResult(DeliveryStats):
    """Statistics from a conversion run."""

    changed_files: dict[str, int] = field(default_factory=dict, compare=False)
    """Number of new or modified files per folder, counting only files that contain data lines."""


def convert_landing(
    landing: str,
    lake: Lake,
    period: int | date = DEFAULT_YEAR,
    *,
    strict: bool = False,
    check_only: bool = False,
    allow_mark: bool = False,
) -> ConversionResult:
    """Convert a year or a day of landing folders, writing valid lines to the lake and the rest to its reject table.

    Files are identified by a content fingerprint. A day is fully overwritten if its accepted files have changed since
    its last conversion; other days are left untouched. If this changes existing rows, the day is recorded in the
    lake's revisions, which `barmill.plans.repair.reload_revised` uses to repair the warehouse.

    With `strict`, a bad line or header raises `BadDeliveryError` before anything is written. With `check_only`, only
    the reject table is written. With `allow_mark`, a header may start with a byte order mark (BOM).
    """
    delivery = parse_delivery(
        read_lines(lake.spark, landing, period), landing, allow_mark=allow_mark
    )
    stats = delivery.tally
    if strict and (stats.bad_lines or stats.files_with_bad_header):
        raise BadDeliveryError(
            f"{landing} holds {stats.bad_lines} bad lines and {stats.files_with_bad_header} wrong headers for {period}"
        )
    if check_only:
        _overwrite_days(lake.rejected_lines, delivery.rejected_lines, stats.days)
        return ConversionResult(**vars(stats))

    accepted = delivery.files.filter(col("status").isin(*ACCEPTED_STATUSES))
    converted = _read_days(
        lake.converted_files, stats.days if lake.bars.exists() else []
    )
    folder_changes = _detect_file_changes(accepted, converted).collect()
    changed_days = [row.folder for row in folder_changes if row.differs]
    if revisions := [
        (date.fromisoformat(row.folder), uuid.uuid4().hex)
        for row in folder_changes
        if row.lost_content
    ]:
        lake.revisions.append(local_frame(lake.spark, revisions, lake.revisions.schema))
    if changed_days or not lake.bars.exists():
        is_changed = null_safe_isin("folder", changed_days)
        _overwrite_days(
            lake.rejected_lines,
            delivery.rejected_lines.filter(is_changed),
            changed_days,
        )
        # Each input split belongs to one day, so writing without a shuffle yields at most one Parquet file per split.
        bars = delivery.bars.filter(
            null_safe_isin("load_date", list(map(date.fromisoformat, changed_days)))
        )
        lake.bars.replace_partitions(bars, changed_days, rebalance=False)
        register_new_files(
            lake,
            accepted.withColumn("object_path", concat_ws("/", "folder", "file_name")),
        )
        _overwrite_days(lake.converted_files, accepted.filter(is_changed), changed_days)
    return ConversionResult(
        **vars(stats),
        changed_files={
            row.folder: row.changed_files for row in folder_changes if row.has_lines
        },
    )


def _detect_file_changes(files: DataFrame, converted: DataFrame) -> DataFrame:
    """Summarize each folder's file changes since the last conversion."""
    joined = files.join(
        converted.drop("month").withColumn("is_old", lit(True)),
        converted.columns[:3],
        "full",
    )
    is_removed = col("status").isNull()
    is_new = col("is_old").isNull()
    has_lines = col("status") == "read"
    return joined.groupBy("folder").agg(
        bool_or(is_removed | is_new).alias("differs"),
        bool_or(is_removed).alias("lost_content"),
        bool_or(has_lines).alias("has_lines"),
        count_if(is_new & has_lines).alias("changed_files"),
    )


def _read_days(table: Table, days: list[str]) -> DataFrame:
    return table.read_partitions({day[:7] for day in days}).filter(
        null_safe_isin("folder", days)
    )


def _overwrite_days(table: Table, df: DataFrame, days: list[str]) -> None:
    """Overwrite the given days in a small, month-partitioned table, preserving each month's other days."""
    months = {day[:7] for day in days}
    retained = table.read_partitions(months).filter(~null_safe_isin("folder", days))
    incoming = df.withColumn("month", substring("folder", 1, 7)).to(table.schema)
    table.replace_partitions(retained.union(incoming), months)


def register_new_files(lake: Lake, files: DataFrame) -> None:
    """Record when each file first reached the lake, so that late-arriving files can be detected."""
    new_files = files.join(lake.files.read_or_empty(), "file_id", "left_anti")
    lake.files.append(new_files.withColumn("uploaded_at", to_utc_seconds()))
