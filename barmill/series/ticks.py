"""Detect spikes and moves in each security's minute prices, across day boundaries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from barmill.functions.dates import format_minute_of_day
from barmill.functions.prices import relative_change
from barmill.functions.statistics import median_of
from barmill.operators.calendar import security_history_window
from barmill.operators.layout import repartition_by_key
from barmill.schema import DATE, DOUBLE, INT, LONG, STRING, columns
from barmill.series.candles import with_minute

PRICE_MOVES_SCHEMA = columns(
    isin=STRING,
    trade_date=DATE,
    minute=INT,
    endprice=DOUBLE,
    event_no=LONG,
    anchor_price=DOUBLE,
)


def _array_tail(values: Column, count: int) -> Column:
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def _range_exceeds(prices: Column, threshold: float) -> Column:
    """Check if the relative range exceeds `threshold`. A spike requires this, as the median lies within the range."""
    return relative_change(array_max(prices), array_min(prices)) > threshold


def _collect_daily_paths(clean_bars: DataFrame, tasks: int | None) -> DataFrame:
    """Return one row per security and day, with a time-ordered `path` array of (`minute`, `endprice`) structs."""
    # Repartition first: map-side aggregation with collect_list wouldn't reduce the shuffle size.
    grouped = repartition_by_key(
        with_minute(clean_bars), tasks, "isin", "trade_date"
    ).groupBy("isin", "trade_date")
    return grouped.agg(
        sort_array(collect_list(struct("minute", "endprice"))).alias("path")
    )


def _collect_spike_candidate_paths(
    clean_bars: DataFrame, radius: int, threshold: float, tasks: int | None
) -> DataFrame:
    """Return one row per security and day, with `minutes` and end `prices` arrays in time order.

    On days with a narrow price range, the middle bars are pruned: they can't be spikes or neighbours of a candidate.
    """
    daily_paths = _collect_daily_paths(clean_bars, tasks)
    path = col("path")
    edge_size = 2 * radius
    can_prune = (size(path) > 2 * edge_size) & ~_range_exceeds(
        path["endprice"], threshold
    )
    pruned_path = when(
        can_prune, concat(F.slice(path, 1, edge_size), _array_tail(path, edge_size))
    ).otherwise(path)
    return daily_paths.withColumn("path", pruned_path).select(
        "isin",
        "trade_date",
        path["minute"].alias("minutes"),
        path["endprice"].alias("prices"),
    )


def detect_price_spikes(
    clean_bars: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    threshold: float = 0.2,
    tasks: int | None = None,
) -> DataFrame:
    """Return bars that deviate by more than `threshold` from the median of the `radius` bars on each side.

    The window crosses day boundaries without shuffling all of a security's bars to one task. Each day is first
    pruned to the relevant bars, in parallel, then padded with boundary prices from the surrounding days.
    Both steps use `tasks` partitions, if given.
    """
    prices = col("prices")
    padded = col("padded")
    window = security_history_window()
    empty_array = array().cast("array<double>")
    preceding = concat(
        *[
            coalesce(lag("tail", offset).over(window), empty_array)
            for offset in range(radius, 0, -1)
        ]
    )
    following = concat(
        *[
            coalesce(lead("head", offset).over(window), empty_array)
            for offset in range(1, radius + 1)
        ]
    )
    candidate_days = (
        repartition_by_key(
            _collect_spike_candidate_paths(clean_bars, radius, threshold, tasks),
            tasks,
            "isin",
        )
        .withColumns(
            {"head": F.slice(prices, 1, radius), "tail": _array_tail(prices, radius)}
        )
        .withColumns({"earlier": preceding, "later": following})
        .withColumn("earlier", _array_tail(col("earlier"), radius))
        .withColumn("padded", concat("earlier", prices, F.slice("later", 1, radius)))
        .filter(_range_exceeds(padded, threshold))
    )
    index = size("earlier") + col("position") + 1
    num_preceding = least(index - 1, lit(radius))
    neighbours = concat(
        F.slice(padded, index - num_preceding, num_preceding),
        F.slice(padded, index + 1, radius),
    )
    bars = candidate_days.select(
        "*", posexplode(prices).alias("position", "endprice")
    ).withColumn("around", neighbours)
    scored_bars = bars.select(
        "isin",
        "trade_date",
        format_minute_of_day(get("minutes", "position")).alias("trade_time"),
        "endprice",
        size("around").alias("neighbours"),
        median_of(col("around")).alias("neighbour_median"),
    ).withColumn("deviation", relative_change(col("endprice"), col("neighbour_median")))
    return scored_bars.filter(
        (col("neighbours") >= min_neighbours) & (F.abs("deviation") > threshold)
    )


def detect_price_moves(
    clean_bars: DataFrame, threshold: float = 0.02, tasks: int | None = None
) -> DataFrame:
    """Return an event each time a security's price has moved by at least `threshold` since the previous event.

    Each event depends on the previous one. Bars are first collected per day, in parallel, with the daily low and high,
    so only one row per day is shuffled to the security's task. That task skips days within `threshold` of the anchor
    price and scans the rest with one vectorized operation per event. Both steps use `tasks` partitions, if given.
    """
    daily_paths = _collect_daily_paths(clean_bars, tasks).select(
        "isin",
        "trade_date",
        col("path.minute").alias("minutes"),
        col("path.endprice").alias("prices"),
        array_min("path.endprice").alias("low"),
        array_max("path.endprice").alias("high"),
    )
    sorted_paths = repartition_by_key(daily_paths, tasks, "isin").sortWithinPartitions(
        "isin", "trade_date"
    )
    events = sorted_paths.mapInArrow(
        partial(_scan_price_moves, threshold), PRICE_MOVES_SCHEMA
    )
    return events.select(
        "isin",
        "event_no",
        "trade_date",
        format_minute_of_day(col("minute")).alias("trade_time"),
        "anchor_price",
        "endprice",
        when(col("endprice") > col("anchor_price"), "up")
        .otherwise("down")
        .alias("direction"),
    )


def _scan_price_moves(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_isin = None
    anchor_price = 0.0
    event_no = 0
    for batch in batches:
        prices = batch["prices"].flatten().to_numpy()
        end_offsets = np.cumsum(batch["prices"].value_lengths()).tolist()
        daily_rows = zip(
            *(batch[name].to_pylist() for name in ("isin", "low", "high")),
            [0, *end_offsets],
            end_offsets,
        )
        events, anchor_prices = [], []
        for row_index, (isin, low, high, start, end) in enumerate(daily_rows):
            if isin != current_isin:
                current_isin = isin
                anchor_price = prices[start]
                event_no = 0
            while (
                start < end
                and max(high / anchor_price - 1, 1 - low / anchor_price) >= threshold
            ):
                has_moved = np.abs(prices[start:end] / anchor_price - 1) >= threshold
                if not has_moved[move_offset := has_moved.argmax()]:
                    break
                event_no += 1
                events.append((row_index, start + move_offset, event_no))
                anchor_prices.append(anchor_price)
                anchor_price = prices[start + move_offset]
                start = start + move_offset + 1
        row_indices, bar_indices, event_numbers = (
            np.array(events, np.int64).reshape(-1, 3).T
        )
        key_arrays = [
            batch["isin"].take(row_indices),
            batch["trade_date"].take(row_indices),
            batch["minutes"].flatten().take(bar_indices),
        ]
        yield pa.record_batch(
            [
                *key_arrays,
                prices[bar_indices],
                event_numbers,
                np.array(anchor_prices, np.float64),
            ],
            PRICE_MOVES_SCHEMA.names,
        )
