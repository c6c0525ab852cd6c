"""Migrate a legacy loader's Parquet lake and CSV ledger. The source data is never modified."""

from datetime import date

from pyspark.sql.functions import col

from barmill.frames import collect_distinct_periods
from barmill.functions.dates import folder_date
from barmill.operators.joins import join_lookup
from barmill.operators.staging import to_raw
from barmill.plans.build import Build, refresh
from barmill.plans.convert import register_new_files
from barmill.plans.load import replace_raw_days
from barmill.plans.warehouse import Warehouse
from barmill.sources.lake import Lake
from barmill.sources.ledger import filter_pending_days, read_ledger_csv, record_days
from barmill.sources.objects import list_objects, scan_objects
from barmill.storage import materialize


def import_lake(source_dir: str, lake: Lake) -> list[date]:
    """Import `<source_dir>/<yyyy-MM-dd>/*.parquet` into the lake, overwriting those partitions, and return their dates.

    Each object may use any layout supported by `barmill.sources.objects`. An unreadable object raises
    `SkippedObjectsError` before anything is written.
    """
    listing = list_objects(lake.spark, source_dir).withColumn(
        "load_date", folder_date(col("object_path"))
    )
    objects = materialize(listing.filter(col("load_date").isNotNull()))
    days = collect_distinct_periods(objects, "load_date")
    bars = join_lookup(
        scan_objects(objects, source_dir, strict=True).bars,
        objects,
        objects.count(),
        ["file_id"],
        "inner",
    )
    lake.bars.replace_partitions(bars, days, rebalance=False)
    register_new_files(lake, objects)
    return days


def import_ledger(ledger_csv: str, warehouse: Warehouse) -> None:
    """Append CSV ledger records not already in the warehouse ledger, preserving timestamps and duplicates."""
    warehouse.ledger.append(
        read_ledger_csv(warehouse.spark, ledger_csv).exceptAll(
            warehouse.ledger.read_or_empty()
        )
    )


def migrate_lake_and_ledger(
    source_dir: str, ledger_csv: str, lake: Lake, warehouse: Warehouse
) -> Build:
    """Import the lake and ledger, load each day into the raw table once, recorded or not, and build the models.

    Rows with a null identifier are quarantined because they would permanently block the build. Days missing from
    the legacy ledger are recorded last. The migration is idempotent.
    """
    import_ledger(ledger_csv, warehouse)
    days = import_lake(source_dir, lake)
    raw = to_raw(lake.bars.read_partitions(days))
    warehouse.withdrawn.replace_partitions(raw.filter(col("isin").isNull()))
    replace_raw_days(warehouse, raw.filter(col("isin").isNotNull()), days)
    # Imported files postdate their legacy ledger records. Mark them as processed so they aren't treated as late.
    files = materialize(raw.select("load_date", "file_id").distinct())
    warehouse.caught_up.append(files.subtract(warehouse.caught_up.read_or_empty()))
    build = refresh(warehouse)
    if build.passed:
        record_days(
            warehouse.ledger, filter_pending_days(files, warehouse.ledger.read())
        )
    return build
