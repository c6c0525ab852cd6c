"""Build the security master and the SCD Type 2 listing history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lag,
    lead,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from barmill.operators.ranking import first_per_group
from barmill.storage import materialize

ATTRIBUTE_COLUMNS = ["mnemonic", "securitydesc", "securitytype", "currency"]
LISTING_STATE_COLUMNS = ["isin", "mnemonic", "securitydesc"]


def build_security_master(bars: DataFrame) -> DataFrame:
    """Return one row per trimmed, upper-cased ISIN with its latest non-null attributes, counts and date range."""
    daily_attributes = materialize(
        bars.withColumn("isin", upper(trim("isin")))
        .filter(col("isin") != "")
        .groupBy("isin", "trade_date", "securityid", *ATTRIBUTE_COLUMNS)
        .agg(F.max("trade_time").alias("trade_time"), count("*").alias("row_count"))
    )
    trading_stats = daily_attributes.groupBy("isin").agg(
        count_distinct("securityid").alias("listings"),
        count_distinct("trade_date").alias("trading_days"),
        F.sum("row_count").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    unpivoted = daily_attributes.unpivot(
        ["isin", "trade_date", "trade_time"], ATTRIBUTE_COLUMNS, "attribute", "value"
    )
    latest_values = first_per_group(
        unpivoted.filter(col("value").isNotNull()),
        ["isin", "attribute"],
        [desc_nulls_last("trade_date"), desc_nulls_last("trade_time"), "value"],
    )
    latest_attributes = latest_values.groupBy("isin").agg(
        *[
            F.max(when(col("attribute") == name, col("value"))).alias(name)
            for name in ATTRIBUTE_COLUMNS
        ]
    )
    return latest_attributes.join(trading_stats, "isin", "right")


def build_listing_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's ISIN, symbol and description.

    Each day uses its most frequent state, so an outlier row doesn't create a new version.
    """
    group_keys = ["securityid", "trade_date"]
    state_counts = (
        bars.dropna(subset=group_keys)
        .groupBy(*group_keys, *LISTING_STATE_COLUMNS)
        .count()
    )
    daily_states = first_per_group(
        state_counts,
        group_keys,
        [desc("count"), *map(asc_nulls_last, LISTING_STATE_COLUMNS)],
    )

    window = Window.partitionBy("securityid").orderBy("trade_date")
    state = struct(*LISTING_STATE_COLUMNS)
    changes = daily_states.withColumn(
        "is_change", ~state.eqNullSafe(lag(state).over(window))
    ).filter("is_change")
    return changes.select(
        "securityid",
        row_number().over(window).alias("version_no"),
        *LISTING_STATE_COLUMNS,
        col("trade_date").alias("valid_from"),
        lead("trade_date").over(window).alias("valid_to"),
    )
