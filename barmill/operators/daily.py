"""The daily fact table: one row per security and trading day.

By default, all four prices come from the bars' *start* price, and the percent change in close is relative to
*today's* close. Existing dashboards depend on both behaviours; use `CONVENTIONAL_RULES` for the standard definitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from barmill.functions.dates import (
    bar_minute,
    is_bar_time,
    format_minute_of_day,
    format_month,
)
from barmill.functions.prices import pct_change_of_close, pct_change_on_previous
from barmill.functions.reuse import built_once
from barmill.operators.calendar import security_history_window
from barmill.operators.footprint import Footprint
from barmill.operators.layout import repartition_by_key
from barmill.operators.ranking import first_per_group
from barmill.schema import DAILY_FACT_SCHEMA

SECURITY_DAY_KEY = ["isin", "trade_date"]
DAILY_PRICE_COLUMNS = ["opening_price", "closing_price", "min_price", "max_price"]
MEASURES = [*DAILY_PRICE_COLUMNS, "pct_change_closing_price", "traded_volume"]
DAILY_METRICS = [*DAILY_PRICE_COLUMNS, "prev_closing_price", "traded_volume"]


@dataclass(frozen=True)
class FactRules:
    """The source bar column for each daily price, and which close is the denominator of the percent change."""

    opening: str = "startprice"
    closing: str = "startprice"
    lowest: str = "startprice"
    highest: str = "startprice"
    change_on_previous_close: bool = False


START_PRICE_RULES = FactRules()
CONVENTIONAL_RULES = FactRules(
    closing="endprice",
    lowest="minprice",
    highest="maxprice",
    change_on_previous_close=True,
)


@built_once
def is_identified() -> Column:
    """Check whether both `isin` and `trade_date` are non-null."""
    return col("isin").isNotNull() & col("trade_date").isNotNull()


def aggregate_daily_measures(
    staged: DataFrame, rules: FactRules = START_PRICE_RULES
) -> DataFrame:
    """Aggregate bars into open, high, low, close and volume (OHLCV) per security and day.

    Times are ordered as strings, nulls first. Comparing strings would force a sort aggregate over all bars, so
    regular `HH:mm:00` times are compared as numbers in a hash aggregate. Bars with irregular times stay in
    separate groups until the final aggregation, which compares strings on about one row per security and day.
    """
    trade_time = col("trade_time")
    partial_aggs = (
        staged.withColumn(
            "minute", when(is_bar_time(trade_time), bar_minute()).otherwise(-1)
        )
        .groupBy(
            *SECURITY_DAY_KEY,
            when(col("minute") < 0, trade_time).alias("irregular_time")
        )
        .agg(*_partial_agg_exprs(rules))
    )
    # Repartition by security so the final aggregation and the previous-close window share one shuffle.
    return (
        partial_aggs.repartition("isin")
        .groupBy(*SECURITY_DAY_KEY)
        .agg(*_final_agg_exprs())
    )


@built_once
def _partial_agg_exprs(rules: FactRules) -> list[Column]:
    return [
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        min_by(rules.opening, "minute").alias("opening_price"),
        max_by(rules.closing, "minute").alias("closing_price"),
        F.min(rules.lowest).alias("min_price"),
        F.max(rules.highest).alias("max_price"),
        F.sum("tradedvolume").alias("traded_volume"),
    ]


@built_once
def _final_agg_exprs() -> list[Column]:
    def time_sort_key(minute: Column) -> Column:
        # Wrap in a struct because `min_by` and `max_by` skip rows whose ordering value is null.
        return struct(
            when(minute >= 0, format_minute_of_day(minute)).otherwise(
                col("irregular_time")
            )
        )

    return [
        min_by("opening_price", time_sort_key(col("first_minute"))).alias(
            "opening_price"
        ),
        max_by("closing_price", time_sort_key(col("last_minute"))).alias(
            "closing_price"
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("traded_volume").alias("traded_volume"),
    ]


def with_previous_close(daily_measures: DataFrame) -> DataFrame:
    """Add `prev_closing_price`, the close on the security's previous observed day, regardless of date gaps."""
    return daily_measures.withColumn(
        "prev_closing_price", lag("closing_price").over(security_history_window())
    )


def compute_daily_fact(
    staged: DataFrame, rules: FactRules = START_PRICE_RULES
) -> DataFrame:
    """Compute the daily fact table from staged bars. Measures are null for rows with a null ISIN or date."""
    return _to_fact(aggregate_daily_measures(staged, rules), rules)


def _to_fact(
    daily_measures: DataFrame, rules: FactRules = START_PRICE_RULES
) -> DataFrame:
    return with_previous_close(daily_measures).select(
        *SECURITY_DAY_KEY, *_fact_columns(rules)
    )


@built_once
def _fact_columns(rules: FactRules) -> list[Column]:
    pct_change = (
        pct_change_on_previous
        if rules.change_on_previous_close
        else pct_change_of_close
    )
    measures = {name: col(name) for name in MEASURES}
    measures["pct_change_closing_price"] = pct_change(
        col("closing_price"), col("prev_closing_price")
    )
    masked_measures = [
        when(is_identified(), measure).alias(name) for name, measure in measures.items()
    ]
    return [*masked_measures, format_month(col("trade_date")).alias("trade_month")]


def update_fact(
    fact: DataFrame, restaged: DataFrame, footprint: Footprint
) -> DataFrame:
    """Incrementally update the fact table, recomputing the rows inside `footprint` from the `restaged` bars alone.

    The percent change in close is recomputed from the daily rows, because a revised close also affects the
    security's next observed day, which may be arbitrarily far ahead.
    """
    recomputed = aggregate_daily_measures(restaged)
    return _to_fact(
        footprint.outside(fact).select(*recomputed.columns).union(recomputed)
    )


def diff_facts(
    old_fact: DataFrame, new_fact: DataFrame, ignore_condition: Column | None = None
) -> DataFrame:
    """Return the rows that differ between two fact tables, with the new measures, `old_pct_change` and `change_type`.

    `change_type` is `inserted`, `updated` or `deleted`. A delete occurs when deduplication now keeps a record that
    spells the ISIN differently. Old rows matching `ignore_condition` are treated as unchanged.
    """

    def pack_structs(fact: DataFrame, alias: str, *extra_cols: Column) -> DataFrame:
        # Struct fields compare null-safely, both in the join key and in change detection.
        join_key = struct(*SECURITY_DAY_KEY, "trade_month")
        return fact.select(
            join_key.alias("key"), struct(*MEASURES).alias(alias), *extra_cols
        )

    change_type = (
        when(col("is_settled"), None)
        .when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") != col("new"), "updated")
    )
    old_pct_change = col("old.pct_change_closing_price")
    return (
        pack_structs(
            old_fact, "old", lit(ignore_condition).cast("boolean").alias("is_settled")
        )
        .join(pack_structs(new_fact, "new"), "key", "full")
        .select(
            "key.*",
            "new.*",
            change_type.alias("change_type"),
            old_pct_change.alias("old_pct_change"),
        )
        .filter(col("change_type").isNotNull())
    )


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the inserts, updates and deletes from `diff_facts` into the fact table."""
    versions = fact.unionByName(changes, allowMissingColumns=True)
    latest = first_per_group(
        versions, SECURITY_DAY_KEY, [asc_nulls_last("change_type")]
    )
    return latest.filter(~col("change_type").eqNullSafe("deleted")).to(
        DAILY_FACT_SCHEMA
    )


def with_daily_metrics(
    staged: DataFrame,
    metrics: Sequence[str] = tuple(DAILY_METRICS),
    tasks: int | None = None,
) -> DataFrame:
    """Enrich each staged bar with its security's daily `metrics`, or nulls if its ISIN or date is null.

    The join sorts the bars in `tasks` partitions, defaulting to the session's shuffle partition count.
    """
    # Both join sides reuse this shuffle. A null-safe key stops Spark from pushing a not-null filter to just one side.
    join_key = struct(*SECURITY_DAY_KEY)
    bars = repartition_by_key(staged, tasks, join_key)
    daily_metrics = with_previous_close(aggregate_daily_measures(bars)).select(
        join_key.alias("day"), *metrics
    )
    masked_metrics = [when(is_identified(), col(name)).alias(name) for name in metrics]
    return bars.join(daily_metrics, join_key == col("day"), "left").select(
        *staged.columns, *masked_metrics
    )
