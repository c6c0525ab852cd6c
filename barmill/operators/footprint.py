"""The scope of an incremental update: the stored bars that a new batch can affect."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from barmill.frames import null_safe_isin
from barmill.functions.keys import key_part
from barmill.operators.joins import BROADCAST_ROWS
from barmill.storage import materialize


@dataclass(frozen=True)
class Footprint:
    """The data to reprocess: some days in full, plus specific securities on other days, matched by normalized ISIN.

    A delivery typically holds one full day and a few late-arriving records for many earlier days. Tracking their keys
    in `stragglers` avoids deduplicating and aggregating those days in full again. Bars with a null date are always
    included: they supply the previous close for a security's first day, which the fact table doesn't store.
    """

    days: frozenset[date | None]
    whole_days: frozenset[date | None]
    stragglers: DataFrame | None = None

    @classmethod
    def of_days(cls, days: Collection[date | None]) -> "Footprint":
        """Build a footprint covering all securities on the given days."""
        return cls(frozenset({*days, None}), frozenset({*days, None}))

    @classmethod
    def of_bars(
        cls, bars: DataFrame, max_broadcast_keys: int = BROADCAST_ROWS
    ) -> "Footprint":
        """Build a batch's footprint, including its largest days in full until the remaining keys can be broadcast."""
        affected_keys = materialize(
            bars.select(key_part("isin").alias("key_isin"), "trade_date").distinct()
        )
        security_counts = dict(
            affected_keys.dropna().groupBy("trade_date").count().collect()
        )
        days_by_size = sorted(security_counts, key=security_counts.get)
        running_totals = accumulate(map(security_counts.get, days_by_size))
        partial_days = {
            day
            for day, total in zip(days_by_size, running_totals)
            if total <= max_broadcast_keys
        }
        days = frozenset({*security_counts, None})
        return cls(
            days,
            days - partial_days,
            affected_keys.filter(null_safe_isin("trade_date", partial_days)),
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the bars or daily rows that the batch can affect."""
        return self._marked(df).filter("is_inside").to(df.schema)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the bars or daily rows that the batch cannot affect."""
        return self._marked(df).filter("NOT is_inside").to(df.schema)

    def _marked(self, df: DataFrame) -> DataFrame:
        on_whole_day = null_safe_isin("trade_date", self.whole_days)
        if self.stragglers is None:
            return df.withColumn("is_inside", on_whole_day)
        partial_day_keys = broadcast(self.stragglers.withColumn("is_listed", lit(True)))
        joined = df.withColumn("key_isin", key_part("isin")).join(
            partial_day_keys, ["key_isin", "trade_date"], "left"
        )
        return joined.withColumn(
            "is_inside", on_whole_day | col("is_listed").isNotNull()
        )
