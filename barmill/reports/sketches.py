"""Approximate statistics from fixed-size sketches. Bars are scanned once and only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from barmill.functions.dates import format_month
from barmill.functions.keys import key_hash
from barmill.functions.prices import finite_or_null
from barmill.schema import DATE, LONG, columns

DAILY_SKETCHES_SCHEMA = columns(
    trade_date=DATE, row_count=LONG, securities=BinaryType(), bar_keys=BinaryType()
)

# 2^14 HyperLogLog registers: a standard error of 0.8% for at most 16 kB per sketch.
HLL_BITS = 14
# KLL quantile sketch size: the normalized rank error is below 0.04% with 99% confidence.
KLL_SIZE = 8192
# Number of counters in the frequent-items sketch: the count error is below 0.05% of the month's rows.
MAX_TRACKED_SECURITIES = 6_000
# Salt buckets for two-stage aggregation: a month's per-task sketches are first merged per bucket, in parallel.
MERGE_BUCKETS = 256


def build_daily_sketches(bars: DataFrame) -> DataFrame:
    """Return the row count and mergeable HLL sketches of distinct securities and bar keys per trade date."""
    # Hash first, because the sketch ignores empty strings.
    isin_hash = when(col("isin").isNotNull(), xxhash64("isin"))
    return (
        bars.filter(col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(isin_hash, HLL_BITS).alias("securities"),
            hll_sketch_agg(key_hash(), HLL_BITS).alias("bar_keys"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct securities and bars per day, per month and in total, using only the daily sketches.

    A day may have several sketches, so sketches from an incremental load can be appended to the stored ones.
    """
    trade_date = col("trade_date")
    labels = {
        "day": trade_date.cast("string"),
        "month": format_month(trade_date),
        "total": lit("all"),
    }
    periods = sketches.withColumns(labels).unpivot(
        DAILY_SKETCHES_SCHEMA.names, list(labels), "grain", "period_label"
    )
    return periods.groupBy("grain", "period_label").agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("securities", "bar_keys")
        ],
    )


def _with_month_and_bucket(bars: DataFrame) -> DataFrame:
    group_keys = {
        "month": trunc("trade_date", "month"),
        "lane": spark_partition_id() % MERGE_BUCKETS,
    }
    return bars.filter(col("trade_date").isNotNull()).withColumns(group_keys)


def estimate_bar_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate bar volume and start price percentiles per month and security type. Estimates are observed values."""
    measures = {
        "tradedvolume": col("tradedvolume").cast("double"),
        "startprice": finite_or_null(col("startprice")),
    }
    salted_bars = _with_month_and_bucket(
        bars.select("trade_date", "securitytype", *measures)
    )
    merged = (
        salted_bars.groupBy("month", "securitytype", "lane")
        .agg(
            *[
                kll_sketch_agg_double(value, KLL_SIZE).alias(name)
                for name, value in measures.items()
            ]
        )
        .unpivot(["month", "securitytype"], list(measures), "measure_name", "sketch")
        .groupBy(
            format_month(col("month")).alias("trade_month"),
            "securitytype",
            "measure_name",
        )
        .agg(kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
    )

    def estimate_percentile(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_double("sketch", lit(percentile / 100))
        return struct(
            lit(percentile).alias("percentile_no"),
            "value_count",
            estimate.alias("estimate"),
        )

    estimates = inline(array(*map(estimate_percentile, percentiles)))
    return merged.filter(col("value_count") > 0).select(
        "trade_month", "securitytype", "measure_name", estimates
    )


def find_frequent_securities(bars: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the securities with at least `min_share` of a month's rows, with estimated counts.

    The threshold is 75% of `min_share` to allow for sketch error: there are no false negatives, and no
    security with less than half of `min_share` is returned.
    """
    share_threshold = 0.75 * min_share
    max_results = int(1 / share_threshold) + 1
    max_tracked = lit(max(MAX_TRACKED_SECURITIES, 16 * max_results))
    salted_bars = _with_month_and_bucket(
        bars.select("isin", "trade_date").filter(col("isin").isNotNull())
    )
    partial_sketch = call_function("approx_top_k_accumulate", col("isin"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(2 * max_results))
    return (
        salted_bars.groupBy("month", "lane")
        .agg(count("*").alias("lane_rows"), partial_sketch.alias("sketch"))
        .groupBy(format_month(col("month")).alias("trade_month"))
        .agg(F.sum("lane_rows").alias("month_rows"), top_k.alias("leaders"))
        .select(
            "trade_month",
            "month_rows",
            inline("leaders").alias("isin", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= share_threshold * col("month_rows"))
        .select("trade_month", "isin", "month_rows", "estimated_rows")
    )
