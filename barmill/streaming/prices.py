"""Streaming jobs that track the latest prices and alert on large price moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    upper,
    when,
)

from barmill.frames import collect_distinct_periods, null_safe_isin
from barmill.functions.dates import is_stamped, format_month
from barmill.functions.prices import is_price, relative_change
from barmill.operators.calendar import month_of
from barmill.operators.joins import join_lookup
from barmill.operators.ranking import first_per_group
from barmill.schema import DATE, DOUBLE, INT, STRING, columns
from barmill.storage import materialize
from barmill.streaming.job import AggregatingJob, StreamJob, append_and_compact

PRICE_BOARD_SCHEMA = columns(
    isin=STRING,
    currency=STRING,
    last_date=DATE,
    last_time=STRING,
    last_price=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
)
PRICE_BOARD_BUCKETS = 8
PREVIOUS_CLOSES_SCHEMA = columns(
    isin=STRING, trade_date=DATE, previous_close=DOUBLE, month=STRING
)
ALERT_KEY_SCHEMA = columns(
    isin=STRING, trade_date=DATE, trade_time=STRING, direction=STRING
)
ALERTS_SCHEMA = columns(ALERT_KEY_SCHEMA, previous_close=DOUBLE, month=STRING)


class PriceBoard(AggregatingJob):
    """Maintain the latest price and that day's high and low per security and currency.

    Each metric is a maximum ordered by date first, so arrival order is irrelevant and late bars never overwrite
    newer prices. State is one row per security and currency. The table is partitioned into hash buckets (`page`),
    and each batch rewrites only the buckets with updated rows.
    """

    name = "price_board"
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, state_stores: int = 8):
        super().__init__(spark, root, state_stores)
        self.board = self.table("board", columns(PRICE_BOARD_SCHEMA, page=INT), "page")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        price = col("endprice")
        negated_price = (-price).alias("negated_price")
        return (
            stream_df.filter(col("isin").isNotNull() & is_stamped() & is_price(price))
            .groupBy(upper("isin").alias("isin"), upper("currency").alias("currency"))
            .agg(
                F.max(struct("trade_date", "trade_time", negated_price)).alias(
                    "latest"
                ),
                F.max(struct("trade_date", price)).alias("highest"),
                F.max(struct("trade_date", negated_price)).alias("lowest"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = {
            "last_date": col("latest.trade_date"),
            "last_time": col("latest.trade_time"),
            "last_price": -col("latest.negated_price"),
            "day_high": col("highest.endprice"),
            "day_low": -col("lowest.negated_price"),
        }
        bucket = pmod(F.hash("isin"), lit(PRICE_BOARD_BUCKETS))
        updates_df = materialize(
            batch_df.withColumns(metrics | {"page": bucket}).to(self.board.schema)
        )
        existing_df = self.board.read_partitions(
            collect_distinct_periods(updates_df, "page")
        )
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        latest_df = first_per_group(
            combined_df.repartition("page"),
            ["page", "isin", "currency"],
            [desc("is_new")],
        )
        self.board.replace_partitions(latest_df, rebalance=False)

    def result(self) -> DataFrame:
        return self.board.read_or_empty().drop("page")


class PriceAlerts(StreamJob):
    """Alert once per security, minute and direction when the move from the previous close exceeds `threshold`.

    Previous closes come from the daily candles in `candles_df` and are stored when the job is created.
    """

    name = "price_alerts"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        candles_df: DataFrame,
        threshold: float = 0.05,
    ):
        super().__init__(spark, root)
        self.closes = self.table("previous_closes", PREVIOUS_CLOSES_SCHEMA, "month")
        closes_df = candles_df.dropna(subset="previous_close")
        self.closes.replace(
            closes_df.withColumn("month", format_month(col("trade_date")))
        )
        self.threshold = threshold
        self.alerts = self.table("alerts", ALERTS_SCHEMA, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["trade_date", "trade_time"]).filter(
            is_price(col("endprice"))
        )
        return valid_df.select(
            upper("isin").alias("isin"), "trade_date", "trade_time", "endprice"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_periods(batch_df, "trade_date")
        months = set(map(month_of, days))
        closes_df = self.closes.read_partitions(months).filter(
            null_safe_isin("trade_date", days)
        )
        price_change = relative_change(col("endprice"), col("previous_close"))
        directions = array(
            when(price_change > self.threshold, "up"),
            when(price_change < -self.threshold, "down"),
        )
        # Bars are shuffled at most once and never sorted. Only rows that trigger an alert are held for deduplication.
        alerts_df = (
            join_lookup(
                batch_df, closes_df, closes_df.count(), ["isin", "trade_date"], "inner"
            )
            .withColumn("direction", explode(directions))
            .filter(col("direction").isNotNull())
            .select(*ALERTS_SCHEMA.names)
            .distinct()
        )
        existing_df = self.alerts.read_partitions(months).filter(
            null_safe_isin("trade_date", days)
        )
        append_and_compact(
            self.alerts,
            alerts_df.join(existing_df, ALERT_KEY_SCHEMA.names, "left_anti"),
            months,
        )

    def result(self) -> DataFrame:
        return self.alerts.read_or_empty().drop("month")
