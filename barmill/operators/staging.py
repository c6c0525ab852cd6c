"""From delivered bars to one bar per security and minute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, col, lit, month, year

from barmill.functions.keys import (
    KEY_NULL_PLACEHOLDERS,
    bar_key,
    key_order,
    key_text,
    security_day_order,
)
from barmill.functions.prices import finite_or_null
from barmill.functions.reuse import built_once
from barmill.operators.layout import Layout, cluster_by_security
from barmill.operators.ranking import first_per_group, top_n_per_group
from barmill.schema import PRICE_COLUMNS, STAGED_BARS_SCHEMA, drop_fields

ANALYSIS_COLUMNS = ("isin", "trade_date", "trade_time", *PRICE_COLUMNS, "tradedvolume")
UNKEYED_BARS_SCHEMA = drop_fields(STAGED_BARS_SCHEMA, "bar_key")

# The key implies the date; naming the date lets a filter on it move below the shuffle to the scan.
DEDUP_PARTITION_COLUMNS = ("key_order", "bar_key", "trade_date")
# An append adds a file to a day for every so many rows. Smaller files would soon have to be compacted.
APPEND_TARGET_ROWS = 500_000


@built_once
def _finite_prices() -> dict[str, Column]:
    """The prices with NaN and infinity as null, so that those can't win a `min` or `max`."""
    return {name: finite_or_null(col(name)) for name in PRICE_COLUMNS}


def to_raw(bars: DataFrame) -> DataFrame:
    """Delivered bars as rows of the raw table: keyed, with finite prices, repeats kept."""
    return bars.withColumns(_finite_prices()).select(bar_key().alias("bar_key"), "*")


@built_once
def tie_break() -> list[Column]:
    """The order of a key's rows: lowest start price first, then the other columns, nulls last.

    It covers every staged column, so the winner doesn't depend on row order or partitioning.
    """
    others = [
        name
        for name in STAGED_BARS_SCHEMA.names
        if name not in ("bar_key", "startprice", "trade_date")
    ]
    return [asc_nulls_last(name) for name in ("startprice", *others)]


def top_n_per_key(raw: DataFrame, order: Sequence[Column], count: int = 1) -> DataFrame:
    """The first `count` rows of each `bar_key`, with the columns of `KEY_GROUP`, by which they are partitioned."""
    return top_n_per_group(
        raw.withColumn("key_order", key_order()), DEDUP_PARTITION_COLUMNS, order, count
    ).drop("place")


def deduplicate(raw: DataFrame, then: Sequence[str] = ()) -> DataFrame:
    """Keep one whole row per `bar_key`: the first by `tie_break`, and after that by the columns in `then`."""
    return top_n_per_key(raw, [*tie_break(), *map(asc_nulls_last, then)]).drop(
        "key_order"
    )


def stage_raw(raw: DataFrame) -> DataFrame:
    """The staging rows for keyed raw rows."""
    return deduplicate(raw.to(STAGED_BARS_SCHEMA))


def stage_delivered(
    bars: DataFrame, apart: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """The same rows as `stage(to_raw(bars))`, at less cost.

    Rows are grouped by the text of the key, so that the SHA-1 isn't shuffled, and isn't computed at all
    unless it is used. Rows that differ in a column of `apart`, such as `securityid`, are no copies of each other.
    Give a number of `tasks` for many bars: the session's shuffle partitions don't grow with them.
    """
    winners = (
        _deduplicate_by_security_day(bars, apart, tasks)
        if tasks
        else _deduplicate_delivered(bars, tie_break(), apart)
    )
    return winners.withColumn("bar_key", bar_key()).to(STAGED_BARS_SCHEMA)


def _deduplicate_by_security_day(
    bars: DataFrame, apart: Sequence[str], tasks: int
) -> DataFrame:
    """A security's day stays in one task, so daily aggregates shrink it to one row however many tasks there are.

    A day with very many rows goes key by key instead, and each task drops its copies before the shuffle.
    """
    day = security_day_order()
    hot_days = Layout.of(bars, "trade_date", day).hot_keys
    usual = bars.filter(~day.isin(hot_days)) if hot_days else bars
    spread = (
        cluster_by_security(usual)
        .withColumn("security_day", day)
        .repartition(tasks, "security_day")
    )
    winners = _deduplicate_delivered(
        spread, tie_break(), ["security_day", *apart]
    ).drop("security_day")
    if hot_days:
        return winners.unionByName(
            _deduplicate_delivered(bars.filter(day.isin(hot_days)), tie_break(), apart)
        )
    return winners


def stage_for_writing(bars: DataFrame) -> DataFrame:
    """The staging rows of raw or delivered bars, in partitions that can be written by day as they are.

    One shuffle, on the day and a bucket of the key, serves both the de-duplication and the write. Only the copies of
    hot keys take a detour, on which each task keeps just one of them. A raw row's `bar_key` follows from its other
    columns and doesn't compress, so it is made anew after the shuffle.
    """
    rows = bars.to(UNKEYED_BARS_SCHEMA)
    layout = Layout.of(rows, "trade_date", key_order())
    return _deduplicate_by_day(rows, layout, tie_break()).to(STAGED_BARS_SCHEMA)


def stage_for_appending(bars: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Like `stage_for_writing`, in few files per day, and without the keys that the staged bars `seen` have.

    Those take part in the one shuffle with just the columns of their key, and win it.
    """
    rows = bars.to(UNKEYED_BARS_SCHEMA).withColumn("is_new", lit(True))
    if seen is not None:
        rows = rows.unionByName(
            seen.select(*KEY_NULL_PLACEHOLDERS), allowMissingColumns=True
        )
    layout = Layout.of(rows, "trade_date", key_order(), APPEND_TARGET_ROWS)
    return (
        _deduplicate_by_day(rows, layout, [asc_nulls_first("is_new"), *tie_break()])
        .filter("is_new")
        .to(STAGED_BARS_SCHEMA)
    )


def _deduplicate_by_day(
    rows: DataFrame, layout: Layout, order: Sequence[Column]
) -> DataFrame:
    if layout.hot_keys:
        is_hot = key_order().isin(layout.hot_keys)
        rows = rows.filter(~is_hot).union(
            _deduplicate_delivered(rows.filter(is_hot), order).select(*rows.columns)
        )
    bucketed = cluster_by_security(rows).withColumn(
        "bucket", layout.bucket(key_order())
    )
    spread = bucketed.repartition(layout.tasks, "trade_date", "bucket")
    return _deduplicate_delivered(spread, order, ["bucket"]).withColumn(
        "bar_key", bar_key()
    )


def stage_null_identifiers(bars: DataFrame) -> DataFrame:
    """`without_identifier(stage_delivered(bars))`, from only the bars that can share a key with a null `isin`."""
    isin = col("isin")
    return filter_null_identifiers(
        stage_delivered(
            bars.filter(isin.isNull() | (isin == "") | isin.startswith("_"))
        )
    )


def get_staged_security_days(bars: DataFrame) -> DataFrame:
    """The distinct `isin` and `trade_date` of `stage_delivered(bars)`, from four columns instead of all.

    The first two terms of the tie-break, price and identifier, already settle which spelling wins a key.
    """
    return (
        _deduplicate_delivered(bars, tie_break()[:2])
        .select("isin", "trade_date")
        .distinct()
    )


def _deduplicate_delivered(
    bars: DataFrame, order: Sequence[Column], apart: Sequence[str] = ()
) -> DataFrame:
    parts = {"key_order": key_order(), "key_text": key_text()}
    return first_per_group(
        bars.withColumns(_finite_prices() | parts),
        [*parts, "trade_date", *apart],
        order,
    )


def filter_null_identifiers(staged: DataFrame) -> DataFrame:
    """The rows that fail the staging test: those with a null `isin`. Empty text passes."""
    return staged.filter(col("isin").isNull())


def with_calendar_parts(bars: DataFrame) -> DataFrame:
    """Add the year and the number of the month in which each bar was traded."""
    return bars.withColumns(
        {"trade_year": year("trade_date"), "month_no": month("trade_date")}
    )
