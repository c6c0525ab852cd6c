"""Merge a batch of bars into existing tables, rewriting only the affected trade dates."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lead,
    lit,
    row_number,
    when,
)

from barmill.frames import collect_distinct_periods
from barmill.operators.staging import (
    DEDUP_PARTITION_COLUMNS,
    top_n_per_key,
    tie_break,
    to_raw,
)
from barmill.plans.build import merge_into_staging, read_staged_in_footprint
from barmill.plans.fact_updates import update_fact
from barmill.plans.warehouse import Warehouse
from barmill.schema import STAGED_BARS_SCHEMA
from barmill.sources.lake import with_upload_times


def merge_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Merge delivered bars directly into the staging and fact tables, and return the fact rows that changed.

    Days may arrive late and out of order; afterwards the fact table aggregates everything merged so far.
    The merge is idempotent. It bypasses the raw table and the staging check, so use it for a warehouse
    that is populated only by merges.
    """
    footprint = merge_into_staging(warehouse, to_raw(bars))
    return update_fact(
        warehouse.fact, read_staged_in_footprint(warehouse, footprint), footprint
    )


def merge_corrections(warehouse: Warehouse, bars: DataFrame, files: DataFrame) -> str:
    """Upsert lake bars into the current bars table, keeping the latest delivery for each key.

    Deliveries are ordered by their upload time in `files` (unlisted ones count as oldest), then by
    `file_id` and `load_date`, so an old file that is merged late never overwrites a correction.
    Returns the merge ID, which is stored on every inserted or updated bar.
    """
    merge_id = uuid.uuid4().hex
    newest_first = [desc_nulls_last("uploaded_at"), desc("file_id"), desc("load_date")]
    incoming = with_upload_times(to_raw(bars).drop("numberoftrades"), files)
    existing = warehouse.current.read_partitions(
        collect_distinct_periods(bars, "trade_date")
    )

    # In this order, a key's first two rows include the existing row (which has a merge_id) and the top-ranked
    # incoming row. All others are dropped before the shuffle. On a tie, the existing row is kept.
    existing_first = asc_nulls_last("merge_id")
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    candidates = top_n_per_key(
        versions, [existing_first, *newest_first, *tie_break()], 2
    )
    key_window = Window.partitionBy(*DEDUP_PARTITION_COLUMNS).orderBy(
        *newest_first, *tie_break(), existing_first
    )
    ranked = candidates.withColumns(
        {
            "place": row_number().over(key_window),
            "displaced_merge": lead("merge_id").over(key_window),
        }
    )
    action = when(col("displaced_merge").isNotNull(), "updated").otherwise("inserted")
    latest_bars = ranked.filter(col("place") == 1).withColumns(
        {
            "merge_id": coalesce("merge_id", lit(merge_id)),
            "merge_action": coalesce("merge_action", action),
        }
    )
    warehouse.current.replace_partitions(latest_bars)
    return merge_id


def read_current_bars(warehouse: Warehouse, merge_id: str) -> DataFrame:
    """Read the current bars with the latest merge's action for each: `inserted`, `updated` or `kept`."""
    action = when(col("merge_id") == merge_id, col("merge_action")).otherwise("kept")
    return warehouse.current.read().select(
        *STAGED_BARS_SCHEMA.names, "file_id", action.alias("merge_action")
    )
