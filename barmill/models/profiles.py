"""Return histories as rows of a distributed securities-by-days matrix, and matrix products over it.

The matrix is never collected. Only sums over its rows are returned to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sqrt, try_divide, var_pop

from barmill.frames import collect_distinct_periods
from barmill.schema import DOUBLE, LONG, columns
from barmill.series.histories import Histories, collect_histories

MIN_RETURNS = 20


def _filter_eligible_returns(candles: DataFrame, min_returns: int) -> DataFrame:
    usable_return = col("usable_return")
    security_window = Window.partitionBy("isin")
    has_variance = F.min(usable_return).over(security_window) < F.max(
        usable_return
    ).over(security_window)
    is_eligible = has_variance & (
        count(usable_return).over(security_window) >= min_returns
    )
    return candles.withColumn("qualifies", is_eligible).filter("qualifies")


def build_return_histories(
    candles: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build packed histories for securities with at least `min_returns` usable returns and nonzero variance."""
    return collect_histories(
        _filter_eligible_returns(candles, min_returns), "usable_return"
    )


def build_return_profiles(
    candles: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build histories like `build_return_histories`, but mean-centred and L2-normalized. Missing days count as 0."""
    usable_return = col("usable_return")
    security_window = Window.partitionBy("isin")
    norm = sqrt(
        var_pop(usable_return).over(security_window)
        * count(usable_return).over(security_window)
    )
    normalized_return = try_divide(
        usable_return - avg(usable_return).over(security_window), norm
    )
    return collect_histories(
        _filter_eligible_returns(candles, min_returns), normalized_return
    )


def collect_calendar(histories: DataFrame) -> np.ndarray:
    """Collect the distinct days in the packed histories, as days since the Unix epoch."""
    return np.array(
        collect_distinct_periods(histories.select(explode("days").alias("day")), "day"),
        dtype=np.int32,
    )


def compute_gram_matrix(histories: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Compute X'X in one pass, where the rows of X are the packed `histories`. Its size is bounded by the calendar."""
    return sum_batch_matrices(
        histories, calendar, lambda matrix: matrix.T @ matrix, len(calendar)
    )


def sum_batch_matrices(
    histories: DataFrame,
    calendar: np.ndarray,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    num_rows: int,
) -> np.ndarray:
    """Apply `aggregate_batch` to each securities-by-days batch and sum the resulting `num_rows`-by-days matrices."""
    shape = num_rows, len(calendar)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (
                aggregate_batch(Histories.of(batch).on_calendar(calendar))
                for batch in batches
            ),
            np.zeros(shape),
        )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    partial_sums = histories.mapInArrow(sum_partition, columns(cell=LONG, value=DOUBLE))
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
