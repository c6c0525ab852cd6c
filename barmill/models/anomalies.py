"""Compute daily anomaly scores per security to prioritize manual review."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    desc,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    median,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from barmill.functions.dates import timestamp_at
from barmill.models.moments import compute_moments, weighted_sum
from barmill.series.candles import build_daily_candles
from barmill.series.intraday import EXCHANGE_ZONE
from barmill.storage import materialize

MIN_DAYS = 10

# Minimum standard deviation for each daily feature, so that a tiny change in an otherwise constant
# feature isn't flagged as an anomaly.
MIN_SPREADS = {
    "overnight_gap": 0.002,
    "open_to_close": 0.002,
    "price_range": 0.002,
    "volume": 0.1,
    "activity": 0.2,
    "timing": 0.25,
}
PRICE_MOVE_FEATURES = ("overnight_gap", "open_to_close")
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Clip z-scores to this limit when estimating the covariance, to prevent outlier masking.
TRAINING_DEVIATION_LIMIT = 3.0
# Shrink the covariance matrix towards the identity by this fraction to keep it invertible.
SHRINKAGE = 0.1


def _feature_columns() -> dict[str, Column]:
    midday = timestamp_at(col("trade_date"), lit(12 * 60))
    zone_offset = hour(convert_timezone(lit("UTC"), lit(EXCHANGE_ZONE), midday)) - 12
    return {
        "overnight_gap": log(col("open_price") / col("previous_close")),
        "open_to_close": log(col("close_price") / col("open_price")),
        "price_range": log(col("high_price") / col("low_price")),
        "volume": log1p("volume"),
        "activity": log("bars"),
        # Volume-weighted mean trading hour, in exchange local time.
        "timing": col("volume_minute") / 60 + zone_offset,
    }


def compute_daily_deviations(clean_bars: DataFrame) -> DataFrame:
    """Compute robust z-scores of the daily features relative to each security's median.

    A security with fewer than `MIN_DAYS` days has too little history to estimate its standard deviations. It uses
    the median standard deviations of the other securities, and its price moves are measured from zero.
    """
    volume_minute = try_divide(
        F.sum(col("minute").cast("double") * col("tradedvolume")), F.sum("tradedvolume")
    )
    security_window = Window.partitionBy("isin")
    features = _feature_columns()
    is_new = col("is_new")
    baselines = {name: median(name).over(security_window) for name in features}
    baselines |= {
        name: when(is_new, 0.0).otherwise(baselines[name])
        for name in PRICE_MOVE_FEATURES
    }
    stddevs = [
        _robust_spread(name, security_window).alias(f"{name}_sd") for name in features
    ]
    daily_features = materialize(
        build_daily_candles(clean_bars, volume_minute.alias("volume_minute"))
        .withColumns(
            {**features, "is_new": count("*").over(security_window) < MIN_DAYS}
        )
        .withColumns({name: col(name) - baselines[name] for name in features})
        .select("isin", "trade_date", is_new, *features, *stddevs)
    )
    market_stddevs = (
        daily_features.filter(~is_new)
        .agg(*[percentile_approx(f"{name}_sd", 0.5).alias(name) for name in features])
        .first()
    )

    def to_z_score(name: str) -> Column:
        stddev = when(is_new, market_stddevs[name] or MIN_SPREADS[name]).otherwise(
            col(f"{name}_sd")
        )
        return coalesce(col(name) / stddev, lit(0.0)).alias(f"{name}_z")

    return daily_features.select("isin", "trade_date", *map(to_z_score, features))


def _robust_spread(name: str, security_window: WindowSpec) -> Column:
    stddevs = [
        MAD_TO_SIGMA * median(F.abs(name)).over(security_window),
        lit(MIN_SPREADS[name]),
    ]
    # Thinly traded securities usually have one bar a day and no intraday movement. A second bar isn't an anomaly.
    if name in ("open_to_close", "price_range"):
        stddevs.append(median(F.abs("daily_return")).over(security_window))
    if name == "activity":
        stddevs.append(log1p(1 / sqrt(avg("bars").over(security_window))))
    return greatest(*stddevs)


def score_days(clean_bars: DataFrame) -> DataFrame:
    """Return daily z-scores with an anomaly `score`, its `security_rank` and the most extreme feature (`main_reason`).

    The score is the Mahalanobis distance of the z-scores from `compute_daily_deviations`, scaled so that a typical
    day scores about 1. It uses the market-wide feature covariance, so a wide price range scores higher on low
    volume than on high volume.
    """
    deviations = compute_daily_deviations(clean_bars)
    z_cols = [f"{name}_z" for name in MIN_SPREADS]
    clipped = {
        name: least(
            greatest(name, lit(-TRAINING_DEVIATION_LIMIT)),
            lit(TRAINING_DEVIATION_LIMIT),
        )
        for name in z_cols
    }
    covariance = compute_moments(deviations.withColumns(clipped), z_cols).covariance
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            (1 - SHRINKAGE) * covariance + SHRINKAGE * np.eye(len(z_cols))
        )
    )
    distance = sqrt(sum(weighted_sum(z_cols, row) ** 2 for row in whitening))

    reasons = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in MIN_SPREADS
    ]
    return deviations.withColumn("score", distance / math.sqrt(len(z_cols))).select(
        "isin",
        "trade_date",
        "score",
        row_number()
        .over(Window.partitionBy("isin").orderBy(desc("score"), "trade_date"))
        .alias("security_rank"),
        greatest(*reasons)["name"].alias("main_reason"),
        *z_cols,
    )
