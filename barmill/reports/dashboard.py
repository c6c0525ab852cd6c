"""Dashboard metrics for a single month or across all months, computed from the daily fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
    year,
)

from barmill.functions.dates import format_month
from barmill.functions.statistics import pearson, steady_mean
from barmill.operators.daily import is_identified
from barmill.operators.ranking import compute_rank_ranges
from barmill.storage import materialize

# Maps each scatter chart to the fact measures on its x and y axes.
MEASURE_PAIRS = {
    "volume_vs_close": ("traded_volume", "closing_price"),
    "min_vs_max": ("min_price", "max_price"),
}

# Round means before ranking so that floating-point summation error doesn't break ties.
RANK_DECIMAL_PLACES = 7


def compute_scatter_points(fact: DataFrame) -> DataFrame:
    """Compute each security's monthly means, `x` and `y`, for each `measure_pair`."""
    points = [
        struct(
            lit(pair).alias("measure_pair"),
            steady_mean(x).alias("x"),
            steady_mean(y).alias("y"),
        )
        for pair, (x, y) in MEASURE_PAIRS.items()
    ]
    means = (
        fact.filter(is_identified())
        .groupBy("trade_month", "isin")
        .agg(array(*points).alias("points"))
    )
    return means.select("trade_month", "isin", inline("points"))


def build_tiles(fact_month: DataFrame, month: str) -> DataFrame:
    """Build one month's four dashboard tiles as rows of `tile`, `label`, `x` and `y`.

    `unique_securities` is a single value. `volume_vs_close` and `min_vs_max` have one point per security, plus their
    correlation under the same name with an `_r` suffix. `change_trend` has the mean change in close per day.
    """
    points = compute_scatter_points(fact_month)
    null_x = lit(None).cast("double").alias("x")

    def build_metric(tile: str, value: Column) -> Column:
        return struct(
            lit(tile).alias("tile"), lit(month).alias("label"), null_x, value.alias("y")
        )

    def get_axis_value(pair: str, axis: str) -> Column:
        return when(col("measure_pair") == pair, col(axis))

    metrics = [build_metric("unique_securities", count("*") / len(MEASURE_PAIRS))]
    metrics += [
        build_metric(
            f"{pair}_r", pearson(get_axis_value(pair, "x"), get_axis_value(pair, "y"))
        )
        for pair in MEASURE_PAIRS
    ]
    trend = (
        fact_month.filter(is_identified())
        .groupBy("trade_date")
        .agg(avg("pct_change_closing_price").alias("y"))
    )
    return (
        points.agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
        .union(points.select("measure_pair", "isin", "x", "y"))
        .union(
            trend.select(
                lit("change_trend"), col("trade_date").cast("string"), null_x, "y"
            )
        )
    )


def compute_measure_correlations(fact: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per month and measure pair."""
    group_cols = ["trade_month", "measure_pair"]
    has_xy = col("x").isNotNull() & col("y").isNotNull()
    rounded_cols = {
        f"rounded_{axis}": when(has_xy, F.round(axis, RANK_DECIMAL_PLACES))
        for axis in "xy"
    }
    points = materialize(compute_scatter_points(fact).withColumns(rounded_cols))

    axis_values = points.filter(has_xy).unpivot(
        group_cols, list(rounded_cols), "axis", "value"
    )
    ranks = compute_rank_ranges(axis_values, [*group_cols, "axis"], "value")
    mean_rank = (col("first_rank") + col("last_rank")) / 2
    for axis in rounded_cols:
        axis_ranks = ranks.filter(col("axis") == axis).select(
            *group_cols, col("value").alias(axis), mean_rank.alias(f"{axis}_rank")
        )
        points = points.join(axis_ranks, [*group_cols, axis], "left")

    return points.groupBy(*group_cols).agg(
        count_if(has_xy).alias("points"),
        pearson(col("x"), col("y")).alias("pearson"),
        pearson(col("rounded_x_rank"), col("rounded_y_rank")).alias("spearman"),
    )


def compute_security_churn(fact: DataFrame) -> DataFrame:
    """Count traded and first-seen securities per month, along with month-over-month entries and exits.

    Requires only the `isin` and `trade_date` columns.
    """
    month = col("month")
    security_window = Window.partitionBy("isin").orderBy("month")
    security_months = (
        fact.filter(is_identified())
        .select("isin", trunc("trade_date", "month").alias("month"))
        .distinct()
    )
    monthly_counts = (
        security_months.withColumn("last_traded", lag("month").over(security_window))
        .groupBy("month")
        .agg(
            count("*").alias("securities"),
            count_if(col("last_traded").isNull()).alias("first_seen"),
            count_if(col("last_traded") == add_months(month, -1)).alias("stayed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    previous_month_window = Window.orderBy(
        year(month) * 12 + F.month(month)
    ).rangeBetween(-1, -1)
    return monthly_counts.select(
        format_month(month).alias("trade_month"),
        "securities",
        "first_seen",
        (col("securities") - col("stayed")).alias("entered"),
        (
            coalesce(F.sum("securities").over(previous_month_window), lit(0))
            - col("stayed")
        ).alias("dropped"),
    )
