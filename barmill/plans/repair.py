"""Repair jobs for cases regular loads don't handle: late or redelivered files, and days that block the build."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, lit

from barmill.defaults import DEFAULT_YEAR
from barmill.frames import collect_distinct_periods, null_safe_isin
from barmill.functions.statistics import total
from barmill.operators.joins import BROADCAST_ROWS, join_lookup
from barmill.operators.staging import to_raw, filter_null_identifiers
from barmill.plans.build import Build, mark_stale, refresh
from barmill.plans.convert import ConversionResult, convert_landing
from barmill.plans.load import backfill, replace_raw_days
from barmill.plans.warehouse import Warehouse
from barmill.sources.lake import Lake, rows_per_file
from barmill.sources.ledger import get_first_records
from barmill.storage import materialize

FILE_KEY_COLUMNS = ["load_date", "file_id"]


@dataclass(frozen=True)
class RollbackResult:
    """The quarantined load dates and the result of the subsequent build."""

    days: list[date]
    build: Build


def find_late_files(bars: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return lake files uploaded after the first ledger record for their load date, with row counts."""
    first_records = get_first_records(ledger).select(
        "load_date", col("first_recorded_at").alias("recorded_at")
    )
    return (
        rows_per_file(bars)
        .join(first_records, "load_date")
        .join(files, "file_id")
        .filter(col("uploaded_at") > col("recorded_at"))
        .select(
            *FILE_KEY_COLUMNS,
            "uploaded_at",
            "recorded_at",
            col("row_count").alias("rows_appended"),
        )
    )


def catch_up(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append late-arriving files to the raw table. Regular loads miss them by skipping days already in the ledger.

    Appended files are tracked, so the job is idempotent. The next `refresh` propagates the rows to the models.
    Returns the appended files with `new_keys`, the number of their bar keys not already in the raw table.
    """
    lake_bars = lake.bars.read()
    late_files = find_late_files(
        lake_bars, lake.files.read(), warehouse.ledger.read_or_empty()
    )
    pending_files = materialize(
        late_files.join(
            warehouse.caught_up.read_or_empty(), FILE_KEY_COLUMNS, "left_anti"
        )
    )
    file_count, row_count, load_dates = pending_files.agg(
        count("*"), total("rows_appended"), collect_set("load_date")
    ).first()
    if not file_count:
        return pending_files.withColumn("new_keys", lit(0).cast("long"))

    partition_bars = lake_bars.filter(null_safe_isin("load_date", load_dates))
    late_bars = to_raw(
        join_lookup(
            partition_bars,
            pending_files.select(*FILE_KEY_COLUMNS),
            file_count,
            FILE_KEY_COLUMNS,
            "left_semi",
        )
    )
    new_key_counts = _count_new_keys(
        late_bars, row_count, warehouse.raw.read_or_empty()
    )
    report = materialize(
        pending_files.join(new_key_counts, FILE_KEY_COLUMNS, "left").fillna(
            0, ["new_keys"]
        )
    )

    mark_stale(warehouse, arriving=late_bars)
    warehouse.raw.append(late_bars)
    warehouse.caught_up.append(pending_files)
    return report


def _count_new_keys(late_bars: DataFrame, row_count: int, raw: DataFrame) -> DataFrame:
    late_keys = late_bars.select(*FILE_KEY_COLUMNS, "bar_key")
    existing_bars = raw.filter(
        null_safe_isin("trade_date", collect_distinct_periods(late_bars, "trade_date"))
    )
    if row_count <= BROADCAST_ROWS:
        # Prefilter with a broadcast semi join to avoid shuffling unrelated raw keys.
        existing_bars = existing_bars.join(
            broadcast(late_keys.select("bar_key")), "bar_key", "left_semi"
        )
    return (
        late_keys.distinct()
        .join(existing_bars.select("bar_key").distinct(), "bar_key", "left_anti")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(count("*").alias("new_keys"))
    )


def reload_revised(lake: Lake, warehouse: Warehouse) -> list[date]:
    """Reload previously loaded days whose files were corrected and redelivered, and return those days.

    The ledger is unchanged, and the next `refresh` propagates the changes to the models. Applied revisions are
    tracked, so the job is idempotent.
    """
    pending_revisions = materialize(
        lake.revisions.read_or_empty().subtract(warehouse.reloads.read_or_empty())
    )
    if not (revised_days := collect_distinct_periods(pending_revisions, "load_date")):
        return []
    recorded_days = (
        warehouse.ledger.read_or_empty()
        .select("load_date")
        .filter(null_safe_isin("load_date", revised_days))
    )
    days = collect_distinct_periods(
        recorded_days.union(
            warehouse.raw.read_partitions(revised_days).select("load_date")
        ),
        "load_date",
    )
    if days:
        bars = lake.bars.read_partitions(days)
        replace_raw_days(warehouse, to_raw(bars), days)
        # The reload includes any late-arriving files for these days, so mark them as processed.
        warehouse.caught_up.append(
            bars.select(*FILE_KEY_COLUMNS).subtract(warehouse.caught_up.read_or_empty())
        )
    warehouse.reloads.append(pending_revisions)
    return days


def sync_landing(
    landing_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    manifest_path: str,
    period: int | date = DEFAULT_YEAR,
) -> tuple[ConversionResult, Build | None]:
    """Sync all tables with the landing files: convert and reload changes, backfill pending days, then build once.

    The build result is None if no days were pending or reloaded.
    """
    conversion = convert_landing(landing_dir, lake, period)
    reload_revised(lake, warehouse)
    build = backfill(lake, warehouse, manifest_path).build
    if build is None and not warehouse.stale_days.read_or_empty().isEmpty():
        build = refresh(warehouse)
    return conversion, build


def quarantine_days(warehouse: Warehouse, days: Collection[date]) -> None:
    """Move the raw rows for the given load dates to the quarantine table and delete their ledger records.

    The days become pending again. Raw rows are deleted last, so an interrupted run is safe to retry.
    """
    if not days:
        return
    rows = warehouse.raw.read_partitions(days)
    mark_stale(warehouse, leaving=rows)
    if warehouse.withdrawn.exists():
        rows = rows.exceptAll(warehouse.withdrawn.read_partitions(days))
    warehouse.withdrawn.append(rows)
    if warehouse.ledger.exists():
        warehouse.ledger.replace(
            warehouse.ledger.read().filter(~null_safe_isin("load_date", days))
        )
    warehouse.object_loads.empty_partitions(days)
    warehouse.raw.empty_partitions(days)


def roll_back_failed_days(warehouse: Warehouse) -> RollbackResult:
    """Quarantine every load date containing a null identifier, then build the models from the remaining data."""
    failed_days = collect_distinct_periods(
        filter_null_identifiers(warehouse.raw.read()), "load_date"
    )
    quarantine_days(warehouse, failed_days)
    return RollbackResult(failed_days, refresh(warehouse))
