"""Load days from a listing of individual Parquet objects, optionally skipping missing or corrupt ones.

Each object's load status is stored in the warehouse, so that only the skipped objects are retried once they are
restored.
"""

from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.frames import collect_distinct_periods, null_safe_isin
from barmill.functions.dates import folder_date
from barmill.operators.joins import join_lookup
from barmill.operators.staging import to_raw
from barmill.plans.build import mark_stale, refresh
from barmill.plans.load import (
    PENDING,
    SKIPPED,
    Load,
    look_up_days,
    publish,
    replace_raw_days,
)
from barmill.plans.warehouse import Warehouse
from barmill.sources.objects import LOADED, scan_objects
from barmill.storage import materialize


def load_objects(
    listing: DataFrame,
    root: str,
    warehouse: Warehouse,
    days: Iterable[date],
    *,
    skip_bad: bool = False,
    build_models: bool = True,
) -> Load:
    """Load any of `days` not yet in the ledger from the objects in `listing` (`file_id`, `object_path`).

    An object's load date comes from its folder name. A missing, corrupt or schema-incompatible object raises
    `SkippedObjectsError` before anything is written. With `skip_bad`, the object is marked as skipped instead, and
    its day is still recorded in the ledger.
    """
    day_statuses = look_up_days(warehouse, days)
    objects = listing.withColumn("load_date", folder_date(col("object_path")))
    pending_objects = objects.filter(
        null_safe_isin(
            "load_date",
            [day for day, status in day_statuses.items() if status != SKIPPED],
        )
    )
    rows_by_day = _append_objects(
        pending_objects,
        root,
        warehouse,
        collect_distinct_periods(pending_objects, "load_date"),
        strict=not skip_bad,
    )
    load = Load(day_statuses | dict.fromkeys(rows_by_day, PENDING), rows_by_day, None)
    return publish(warehouse, load, build_models=build_models)


def read_skipped_objects(warehouse: Warehouse) -> DataFrame:
    """Return objects still marked as skipped, with their `load_date` and the skip reason in `status`."""
    return warehouse.object_loads.read_or_empty().filter(col("status") != LOADED)


def retry_skipped(root: str, warehouse: Warehouse) -> Load:
    """Retry skipped objects, append those that are now readable, and update the models and ledger."""
    skipped_objects = materialize(read_skipped_objects(warehouse))
    rows_by_day = _append_objects(
        skipped_objects,
        root,
        warehouse,
        collect_distinct_periods(skipped_objects, "load_date"),
        strict=False,
    )
    day_statuses = look_up_days(
        warehouse,
        collect_distinct_periods(warehouse.object_loads.read_or_empty(), "load_date"),
    )
    pending_days = [day for day, status in day_statuses.items() if status != SKIPPED]
    load = publish(
        warehouse,
        Load(day_statuses | dict.fromkeys(pending_days, PENDING), rows_by_day, None),
    )
    return (
        replace(load, build=refresh(warehouse))
        if day_statuses and not pending_days
        else load
    )


def _append_objects(
    objects: DataFrame,
    root: str,
    warehouse: Warehouse,
    days: Collection[date],
    *,
    strict: bool,
) -> dict[date, int]:
    """Append valid objects to the raw table, upsert every object's status, and return row counts per day."""
    if not days:
        return {}
    scan = scan_objects(objects, root, strict=strict)
    report = materialize(
        scan.report.withColumn("load_date", folder_date(col("object_path")))
    )
    valid_objects = report.filter(col("status") == LOADED).select(
        "file_id", "load_date"
    )
    valid_count = valid_objects.count()
    new_bars = to_raw(
        join_lookup(scan.bars, valid_objects, valid_count, ["file_id"], "inner")
    )

    existing_bars = warehouse.raw.read_partitions(days)
    if join_lookup(
        existing_bars, valid_objects, valid_count, valid_objects.columns, "left_semi"
    ).isEmpty():
        mark_stale(warehouse, arriving=new_bars)
        warehouse.raw.append(new_bars, rebalance=False)
    else:
        # A previous run was interrupted or blocked after appending some of these objects.
        retained_bars = join_lookup(
            existing_bars,
            valid_objects,
            valid_count,
            valid_objects.columns,
            "left_anti",
        )
        replace_raw_days(warehouse, retained_bars.unionByName(new_bars), days)

    retained_statuses = warehouse.object_loads.read_partitions(days).join(
        report, "file_id", "left_anti"
    )
    warehouse.object_loads.replace_partitions(
        retained_statuses.unionByName(report.select(*retained_statuses.columns))
    )
    return dict(report.groupBy("load_date").agg(F.sum("rows_loaded")).collect())
