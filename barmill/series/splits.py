"""Detect stock splits in unadjusted prices and back-adjust the earlier history."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    log,
    product,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from barmill.functions.prices import relative_change
from barmill.functions.statistics import median_of
from barmill.operators.calendar import security_history_window

# New shares per old share in common splits. Their reciprocals are the reverse split ratios.
SPLIT_RATIOS = (1.5, 2, 2.5, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)

# Observed days on each side of a price jump used to estimate the price level and the volume per bar.
PRICE_DAYS, VOLUME_DAYS = 5, 10
# A price jump must persist for this many observed days to count as a split.
MIN_DAYS_HELD = 3
# Maximum deviation from the split ratio, in log space, for the overnight jump and the price level shift.
JUMP_TOLERANCE, LEVEL_TOLERANCE = 0.10, 0.20


def _nearest_ratio(log_drop: Column) -> Column:
    ratios = [float(ratio) for ratio in SPLIT_RATIOS] + [
        1 / ratio for ratio in SPLIT_RATIOS
    ]
    distances = transform(
        lit(ratios),
        lambda ratio: struct(F.abs(log_drop - log(ratio)), ratio.alias("ratio")),
    )
    is_large_jump = F.abs(log_drop) >= math.log(min(SPLIT_RATIOS)) - JUMP_TOLERANCE
    return when(is_large_jump, array_min(distances)["ratio"])


def with_split_ratios(candles: DataFrame) -> DataFrame:
    """Add `split_ratio`, the new shares per old share, on the first day after a split; null on other days.

    A split must pass three checks. The overnight price jump is close to a common split ratio. The median close
    shifts by the same ratio between the days before and after, which rules out bad ticks. Volume per bar moves
    in the opposite direction, which rules out crashes; for illiquid securities, this check also passes if the
    volume is too noisy to be conclusive.
    """
    window = security_history_window()
    window_before = window.rowsBetween(-VOLUME_DAYS, -1)
    window_after = window.rowsBetween(0, VOLUME_DAYS - 1)
    log_bar_volume = log(col("volume") / col("bars"))

    def squared_standard_error(frame: WindowSpec) -> Column:
        return try_divide(
            var_samp(log_bar_volume).over(frame), count(log_bar_volume).over(frame)
        )

    signals = candles.withColumns(
        {
            "drop": log(col("previous_close") / col("open_price")),
            "closes_before": collect_list("close_price").over(
                window.rowsBetween(-PRICE_DAYS, -1)
            ),
            "closes_after": collect_list("close_price").over(
                window.rowsBetween(0, PRICE_DAYS - 1)
            ),
            "size_rise": avg(log_bar_volume).over(window_after)
            - avg(log_bar_volume).over(window_before),
            "size_error": sqrt(
                squared_standard_error(window_before)
                + squared_standard_error(window_after)
            ),
        }
    ).withColumn("ratio", _nearest_ratio(col("drop")))

    log_ratio = log("ratio")
    log_median_drop = log(
        median_of(col("closes_before")) / median_of(col("closes_after"))
    )
    jump_matches = F.abs(col("drop") - log_ratio) <= JUMP_TOLERANCE
    jump_persists = (
        least(size("closes_before"), size("closes_after")) >= MIN_DAYS_HELD
    ) & (F.abs(log_median_drop - log_ratio) <= LEVEL_TOLERANCE)
    volume_matches = F.abs(col("size_rise") - log_ratio) <= greatest(
        F.abs(log_ratio) / 2, 3 * col("size_error")
    )
    is_split = jump_matches & jump_persists & coalesce(volume_matches, lit(True))
    return signals.select(
        *candles.columns, when(is_split, col("ratio")).alias("split_ratio")
    )


def adjust_for_splits(candles: DataFrame) -> DataFrame:
    """Compute each day's split-adjusted close, volume and return, on the security's latest share basis.

    `adjustment_factor` is the product of the ratios of all later splits.
    """
    future_window = (
        Window.partitionBy("isin")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("adjustment_factor")
    close = col("close_price")
    close_on_pre_split_basis = close * coalesce("split_ratio", lit(1.0))
    return (
        with_split_ratios(candles)
        .withColumn(
            "adjustment_factor",
            coalesce(product("split_ratio").over(future_window), lit(1.0)),
        )
        .select(
            "isin",
            "trade_date",
            "close_price",
            "volume",
            "split_ratio",
            factor,
            (close / factor).alias("adjusted_close"),
            (col("volume") * factor).alias("adjusted_volume"),
            relative_change(close_on_pre_split_basis, col("previous_close")).alias(
                "adjusted_return"
            ),
        )
    )
