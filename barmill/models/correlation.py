"""Exact top-k search for each security's most correlated peers."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmill.models.matching import BLOCK_SIZE, top_k_all_pairs, block_count
from barmill.models.profiles import MIN_RETURNS, build_return_histories
from barmill.storage import materialize

# A variance this small relative to the sum of squares indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4
# Rows scored per batch, sized so that the intermediate sums stay in the CPU cache.
STRIP_ROWS = 64


def find_correlated_peers(
    candles: DataFrame,
    num_peers: int = 3,
    min_common_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each security's top `num_peers` peers by correlation of returns over their common days.

    Every pair is scored, so the cost is quadratic in the number of securities, though evenly distributed.
    See `barmill.models.similarity` for an approximate search that avoids this cost.
    """
    histories = materialize(build_return_histories(candles, min_common_days))
    num_blocks = block_count(histories.count(), block_size)
    matches = top_k_all_pairs(
        histories,
        num_blocks,
        partial(_pairwise_correlations, min_common_days),
        num_peers,
    )
    return matches.select(
        "isin", "place", "peer_isin", "common_days", col("score").alias("correlation")
    )


def _pairwise_correlations(
    min_common_days: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Pearson correlation of each row of `left` with each row of `right` over their common days."""
    has_y, y, y_squared = (
        np.ascontiguousarray(term.T) for term in _moment_terms(right)
    )
    scores = np.empty((len(left), len(right)))
    for start in range(0, len(left), STRIP_ROWS):
        batch = left[start : start + STRIP_ROWS]
        batch_scores = scores[start : start + STRIP_ROWS]
        has_x, x, x_squared = _moment_terms(batch)
        common_days = has_x @ has_y
        common_days[common_days < min_common_days] = np.nan
        sum_x = x @ has_y
        sum_y = has_x @ y
        sum_sq_x = x_squared @ has_y
        sum_sq_y = has_x @ y_squared
        sq_dev_x = sum_sq_x - sum_x * sum_x / common_days
        sq_dev_y = sum_sq_y - sum_y * sum_y / common_days
        with np.errstate(divide="ignore", invalid="ignore"):
            batch_scores[:] = (x @ y - sum_x * sum_y / common_days) / np.sqrt(
                sq_dev_x * sq_dev_y
            )

        is_unstable = (sq_dev_x <= CANCELLATION_THRESHOLD * sum_sq_x) | (
            sq_dev_y <= CANCELLATION_THRESHOLD * sum_sq_y
        )
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            batch_scores[row, is_unstable[row]] = _two_pass_correlations(
                batch[row], right[is_unstable[row]]
            )
    return scores.clip(-1, 1, out=scores)


def _moment_terms(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's validity mask, centred returns and squared centred returns, all 0 on missing days."""
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    return np.isfinite(returns).astype(float), centred, centred * centred


def _two_pass_correlations(returns: np.ndarray, peer_returns: np.ndarray) -> np.ndarray:
    """Compute stable two-pass correlations for pairs where a series is (nearly) constant over their common days."""

    def demean(series: np.ndarray) -> np.ndarray:
        common_returns = np.where(np.isnan(returns + peer_returns), np.nan, series)
        # Subtract the minimum first so that a constant series becomes exactly zero.
        shifted = common_returns - np.nanmin(common_returns, axis=1, keepdims=True)
        return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))

    x, y = demean(returns), demean(peer_returns)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
