"""Build staging from the raw table, run its data quality check, and build the daily fact table."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit, struct

from barmill.frames import null_safe_isin
from barmill.operators.cleaning import with_rule_violations
from barmill.operators.daily import compute_daily_fact
from barmill.operators.footprint import Footprint
from barmill.operators.staging import (
    stage_for_appending,
    stage_for_writing,
    filter_null_identifiers,
)
from barmill.plans.fact_updates import update_edges, update_fact
from barmill.plans.warehouse import Warehouse
from barmill.schema import STAGED_BARS_SCHEMA


@dataclass(frozen=True)
class Build:
    """Result of the staging check. The fact table is published only if the check passed."""

    failing_rows: int

    @property
    def passed(self) -> bool:
        return self.failing_rows == 0


def build_staging(warehouse: Warehouse) -> None:
    """Overwrite staging with one row per key of the raw table."""
    warehouse.staging.replace(stage_for_writing(warehouse.raw.read()), rebalance=False)


def build_fact(warehouse: Warehouse) -> None:
    """Overwrite the daily fact table with aggregates from staging, without running the staging check."""
    warehouse.fact.replace(compute_daily_fact(warehouse.staging.read()))


def find_failing_bars(warehouse: Warehouse) -> DataFrame:
    """Return the staged bars that block a build. Parquet null counts let the scan skip row groups without any."""
    return filter_null_identifiers(warehouse.staging.read())


def rebuild(warehouse: Warehouse) -> Build:
    """Fully rebuild and check staging, then overwrite the fact table only if the check passes."""
    build_staging(warehouse)
    result = Build(find_failing_bars(warehouse).count())
    if result.passed:
        build_fact(warehouse)
        update_edges(warehouse.fact)
        warehouse.stale_days.clear()
    else:
        mark_stale(warehouse, leaving=warehouse.raw.read())
    return result


def refresh(warehouse: Warehouse) -> Build:
    """Produce the same tables as `rebuild`, reprocessing and checking only the trade dates flagged by `mark_stale`.

    The cost of a daily load therefore scales with the affected days, not with the full history. Stale markers
    are cleared last, so days left over from a failed check or a crash are retried on the next run.
    """
    if not (warehouse.staging.exists() and warehouse.fact.exists()):
        return rebuild(warehouse)
    stale_markers = warehouse.stale_days.read_or_empty()
    # Wrap dates in structs so that collect_set keeps nulls.
    trade_dates, load_dates, has_deletes = stale_markers.agg(
        collect_set(struct("trade_date")),
        collect_set("load_date"),
        bool_or("lost_rows"),
    ).first()
    if not trade_dates:
        return Build(0)

    stale = footprint = Footprint.of_days([row.trade_date for row in trade_dates])
    is_stale = null_safe_isin("trade_date", stale.days)
    if has_deletes:
        # The row kept for a key may have been deleted, and its replacement can be in any raw partition.
        restaged = stage_for_writing(warehouse.raw.read().filter(is_stale))
        warehouse.staging.replace_partitions(restaged, stale.days, rebalance=False)
    else:
        footprint = merge_into_staging(
            warehouse, warehouse.raw.read_partitions(load_dates).filter(is_stale)
        )
    staged = warehouse.staging.read_partitions(stale.days)
    result = Build(filter_null_identifiers(staged).count())
    if result.passed:
        update_fact(warehouse.fact, footprint.inside(staged), footprint)
        warehouse.stale_days.clear()
    return result


def merge_into_staging(warehouse: Warehouse, raw: DataFrame) -> Footprint:
    """Merge and deduplicate new raw rows into staging, rewriting only their days, and return their footprint."""
    footprint = Footprint.of_bars(raw)
    existing = warehouse.staging.read_partitions(footprint.days)
    warehouse.staging.replace_partitions(
        stage_for_appending(existing.union(raw.to(STAGED_BARS_SCHEMA))), rebalance=False
    )
    return footprint


def read_staged_in_footprint(warehouse: Warehouse, footprint: Footprint) -> DataFrame:
    """Read the staging rows that fall within a footprint."""
    return footprint.inside(warehouse.staging.read_partitions(footprint.days))


def mark_stale(
    warehouse: Warehouse,
    *,
    arriving: DataFrame | None = None,
    leaving: DataFrame | None = None
) -> None:
    """Mark as stale the dates of bars about to be inserted into or deleted from the raw table."""
    stale_markers = [
        bars.select("trade_date", "load_date", lit(is_delete).alias("lost_rows"))
        for bars, is_delete in ((arriving, False), (leaving, True))
        if bars is not None
    ]
    warehouse.stale_days.append(
        reduce(DataFrame.union, stale_markers).distinct(), rebalance=False
    )


def validate_and_store_bars(warehouse: Warehouse, staged: DataFrame) -> None:
    """Write valid bars and quarantined bars (with their rule violations) to separate partitions in one pass."""
    validated = with_rule_violations(staged).withColumn(
        "quarantined", col("broken_rules").isNotNull()
    )
    warehouse.validated.replace(validated, rebalance=False)


def read_clean_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars accepted by `validate_and_store_bars`."""
    return warehouse.validated.read_partitions([False]).select(
        *STAGED_BARS_SCHEMA.names
    )


def read_quarantined_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars quarantined by `validate_and_store_bars`, including `broken_rules`."""
    return warehouse.validated.read_partitions([True]).drop("quarantined")
