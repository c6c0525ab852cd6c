"""Audits of source data quality and of the effects of deduplication and aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    regexp_replace,
    struct,
    upper,
    when,
)

from barmill.frames import combine_metrics
from barmill.functions.identifiers import (
    has_check_digit,
    has_isin_format,
    normalize_isin,
)
from barmill.functions.keys import bar_key, key_hash, key_text
from barmill.functions.prices import is_price
from barmill.operators.cleaning import is_clean, rules
from barmill.operators.layout import cluster_by_security, estimate_num_partitions
from barmill.schema import BAR_SCHEMA

BASIS_POINTS = 10_000
# Keys with more than HOT_ROWS rows are hot. At most HOT_KEYS are isolated; any other has under 0.01% of all rows.
HOT_ROWS, HOT_KEYS = 100_000, 10_000


def build_quality_scorecard(bars: DataFrame) -> DataFrame:
    """Count violations of each cleaning rule, valid rows and late rows per load date."""
    return bars.groupBy("load_date").agg(
        count("*").alias("row_count"),
        *[
            count_if(~condition).alias(f"bad_{name}")
            for name, condition in rules().items()
        ],
        count_if(is_clean()).alias("good_rows"),
        count_if(col("trade_date") != col("load_date")).alias("other_day_rows"),
    )


def find_duplicate_candidates(raw: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Return rows with duplicate keys, possibly including a few false positives from 64-bit hash collisions.

    Keys are counted after repartitioning by security and hour, which compresses well, and `bar_key` is recomputed
    after the shuffle. Hot keys are known duplicates and bypass the shuffle.
    """
    bars = raw.drop("bar_key")
    key_counts = bars.groupBy(key_hash().alias("key_hash")).count()
    hot_keys = (
        key_counts.filter(col("count") > max(hot_rows, 1))
        .orderBy(desc("count"))
        .take(HOT_KEYS)
    )
    is_hot = key_hash().isin([row.key_hash for row in hot_keys])
    security_hour_hash = F.hash(regexp_replace(key_text(), r":\d\d:00$", ""))
    num_partitions = estimate_num_partitions(raw.sparkSession, raw.count())
    repartitioned = (
        cluster_by_security(bars.filter(~is_hot))
        .withColumn("hour", security_hour_hash)
        .repartition(num_partitions, "hour")
    )
    rows_per_key = count("*").over(Window.partitionBy("key_hash", "hour"))
    duplicates = (
        repartitioned.withColumn("key_hash", key_hash())
        .withColumn("copies", rows_per_key)
        .filter(col("copies") > 1)
    )
    return (
        bars.filter(is_hot)
        .union(duplicates.select(*bars.columns))
        .select(bar_key().alias("bar_key"), "*")
    )


def classify_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Classify each duplicate key's raw rows as exact copies, different listings or conflicting versions.

    Most keys are unique, so they are filtered out first to reduce the cost of the three distinct counts.
    """
    key_stats = (
        find_duplicate_candidates(raw)
        .groupBy("bar_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*BAR_SCHEMA.names)).alias("versions"),
            count_distinct("securityid").alias("listings"),
            count_distinct("file_id").alias("files"),
            F.min("startprice").alias("low_startprice"),
            F.max("startprice").alias("high_startprice"),
        )
    )
    duplicate_type = (
        when(col("versions") == 1, "exact_copy")
        .when(col("listings") > 1, "several_listings")
        .otherwise("conflict")
    )
    return key_stats.filter(col("row_count") > 1).withColumn("kind", duplicate_type)


def reconcile(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each layer's row count and volume per trade date, with the volume differences between layers."""
    layers = {
        "raw": (raw, "tradedvolume"),
        "staging": (staged, "tradedvolume"),
        "fact": (fact, "traded_volume"),
    }
    daily_totals = [
        df.groupBy("trade_date").agg(
            count("*").alias(f"{name}_rows"), F.sum(volume_col).alias(f"{name}_volume")
        )
        for name, (df, volume_col) in layers.items()
    ]
    return (
        combine_metrics("trade_date", *daily_totals)
        .select(
            "trade_date",
            *[f"{name}_{metric}" for metric in ("rows", "volume") for name in layers],
        )
        .withColumn("duplicate_volume", col("raw_volume") - col("staging_volume"))
        .withColumn("lost_volume", col("staging_volume") - col("fact_volume"))
    )


def classify_identifiers(bars: DataFrame) -> DataFrame:
    """Classify each distinct `isin` as missing, malformed, failing its check digit, non-normalized or valid."""
    raw_isin = col("isin")
    normalized_isin = col("normal_isin")
    status = (
        when(normalized_isin.isNull(), "missing")
        .when(~has_isin_format(normalized_isin), "malformed")
        .when(~has_check_digit(normalized_isin), "bad_check_digit")
        .when(raw_isin != normalized_isin, "variant")
        .otherwise("valid")
    )
    isin_counts = bars.groupBy("isin").agg(count("*").alias("row_count"))
    return isin_counts.withColumn("normal_isin", normalize_isin(raw_isin)).select(
        "isin", "normal_isin", status.alias("status"), "row_count"
    )


def compute_listing_spreads(bars: DataFrame) -> DataFrame:
    """Summarize same-minute price spreads between a security's listings per currency and day, in basis points.

    Expects bars before deduplication, since staging keeps only one listing per minute.
    """
    group_cols = ["isin", "currency", "trade_date"]
    quotes = (
        bars.dropna(subset=[*group_cols, "trade_time", "securityid"])
        .filter(is_price(col("endprice")))
        .withColumns({"isin": upper("isin"), "currency": upper("currency")})
        .groupBy(*group_cols, "trade_time", "securityid")
        .agg(F.min("endprice").alias("price"))
    )
    spread = BASIS_POINTS * (F.max("price") - F.min("price")) / F.min("price")
    minute_spreads = quotes.groupBy(*group_cols, "trade_time").agg(
        count("*").alias("listings"), spread.alias("spread")
    )
    return (
        minute_spreads.filter(col("listings") > 1)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("shared_minutes"),
            F.max("listings").alias("max_listings"),
            avg("spread").alias("mean_spread_bps"),
            F.max("spread").alias("max_spread_bps"),
        )
    )
