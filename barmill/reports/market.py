"""Market-wide reports. All avoid shuffling a whole day's or month's securities into a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping,
    lit,
    product,
    regr_slope,
    stddev_samp,
    trunc,
    try_divide,
    upper,
    when,
)

from barmill.functions.dates import format_month
from barmill.functions.statistics import (
    pearson,
    steady_mean,
    total,
    has_multiple_values,
)
from barmill.operators.calendar import market_history_window, cumulative_window
from barmill.operators.ranking import (
    top_n_per_group,
    compute_rank_ranges,
    with_running_totals,
)
from barmill.storage import materialize

INDEX_BASE = 100


def compute_market_breadth(fact: DataFrame) -> DataFrame:
    """Compute the daily mean and exact median change in close, advancers, decliners and advance-decline line."""
    change = col("change")
    occurrences = col("occurrences")
    group_size = col("group_size")
    changes = fact.select(
        "trade_date", col("pct_change_closing_price").alias("change")
    ).filter(change.isNotNull())

    def get_change_at_rank(rank: Column) -> Column:
        return F.max(when(rank.between(col("first_rank"), col("last_rank")), change))

    daily_stats = (
        compute_rank_ranges(changes, ["trade_date"], "change")
        .groupBy("trade_date")
        .agg(
            (F.sum(change * occurrences) / F.sum(occurrences)).alias("mean_change"),
            (
                (
                    get_change_at_rank(ceil(group_size / 2))
                    + get_change_at_rank(floor(group_size / 2) + 1)
                )
                / 2
            ).alias("median_change"),
            total(when(change > 0, occurrences)).alias("advancers"),
            total(when(change < 0, occurrences)).alias("decliners"),
            total(when(change == 0, occurrences)).alias("unchanged"),
        )
    )
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        cumulative_window(market_history_window())
    )
    return daily_stats.withColumn("advance_decline_line", advance_decline_line)


def find_top_movers(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` gainers and losers by percentage change in close."""
    change = col("pct_change_closing_price")
    movers = fact.filter(change != 0).withColumn(
        "side", when(change > 0, "gainer").otherwise("loser")
    )
    return top_n_per_group(
        movers, ["trade_date", "side"], [F.abs(change).desc(), "isin"], top_n
    ).select(
        "trade_date", "side", "place", "isin", "closing_price", change, "traded_volume"
    )


def rollup_turnover(clean_bars: DataFrame) -> DataFrame:
    """Roll up turnover, volume and security counts by month and type, never summing across currencies."""
    # Pre-aggregate by security so that the four grouping sets don't expand every bar.
    security_totals = clean_bars.groupBy(
        upper("currency").alias("currency"),
        trunc("trade_date", "month").alias("month"),
        "securitytype",
        "isin",
    ).agg(
        count("*").alias("bars"),
        F.sum("tradedvolume").alias("volume"),
        F.sum(col("endprice") * col("tradedvolume")).alias("turnover"),
    )
    by_month = grouping("month") == 0
    by_type = grouping("securitytype") == 0
    grain = (
        when(by_month & by_type, "month_type")
        .when(by_month, "month")
        .when(by_type, "type")
        .otherwise("total")
    )
    grouping_sets = [
        ["currency", *cols]
        for cols in (["month", "securitytype"], ["month"], ["securitytype"], [])
    ]
    metric_cols = ["bars", "volume", "turnover"]
    return (
        security_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            count_distinct("isin").alias("securities"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
        .withColumn("trade_month", format_month(col("month")))
        .select(
            "grain",
            "currency",
            "trade_month",
            "securitytype",
            "securities",
            *metric_cols,
        )
    )


def compute_volume_shares(clean_bars: DataFrame) -> DataFrame:
    """Rank all securities by monthly volume, with individual and cumulative shares of the monthly total."""
    volumes = clean_bars.groupBy(
        trunc("trade_date", "month").alias("month"), "isin"
    ).agg(F.sum("tradedvolume").alias("volume"))
    ranked = with_running_totals(
        volumes, ["month"], [desc("volume"), "isin"], rank=lit(1), volume=col("volume")
    )
    return ranked.select(
        format_month(col("month")).alias("trade_month"),
        "isin",
        "volume",
        col("running_rank").alias("volume_rank"),
        try_divide("volume", "total_volume").alias("volume_share"),
        try_divide("running_volume", "total_volume").alias("cumulative_share"),
    )


def _compute_market_returns(candles: DataFrame) -> DataFrame:
    return candles.groupBy("trade_date").agg(
        count("usable_return").alias("members"),
        coalesce(steady_mean("usable_return"), lit(0.0)).alias("market_return"),
        stddev_samp("usable_return").alias("dispersion"),
    )


def compute_equal_weight_index(candles: DataFrame) -> DataFrame:
    """Compute the daily mean and dispersion of usable returns, and compound the means into an index level."""
    growth_factor = product(1 + col("market_return")).over(
        cumulative_window(market_history_window())
    )
    return _compute_market_returns(candles).withColumn(
        "index_level", INDEX_BASE * growth_factor
    )


def compute_betas(candles: DataFrame, min_observations: int = 10) -> DataFrame:
    """Compute beta, alpha and R-squared by OLS regression of each security's usable returns on market returns."""
    security_return = col("usable_return")
    market_return = col("market_return")
    returns = materialize(
        candles.select("isin", "trade_date", security_return).filter(
            security_return.isNotNull()
        )
    )
    # Safe to broadcast: one row per trading day, regardless of the number of securities.
    daily_market_returns = broadcast(
        _compute_market_returns(returns).select("trade_date", market_return)
    )
    beta = when(
        has_multiple_values(market_return),
        when(
            has_multiple_values(security_return),
            regr_slope(security_return, market_return),
        ).otherwise(0.0),
    )
    return (
        returns.join(daily_market_returns, "trade_date")
        .groupBy("isin")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (avg(security_return) - beta * avg(market_return)).alias("alpha"),
            (pearson(security_return, market_return) ** 2).alias("r_squared"),
        )
        .filter(col("observations") >= min_observations)
    )
