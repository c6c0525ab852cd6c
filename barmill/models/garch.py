"""Per-security GARCH(1,1) volatility model with variance targeting (long-run variance fixed at the observed value)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, size

from barmill.schema import DOUBLE, LONG, STRING, columns
from barmill.series.histories import Histories, collect_histories

FITS_SCHEMA = columns(
    isin=STRING,
    observations=LONG,
    long_run_variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility=DOUBLE,
)

MAX_PERSISTENCE = 0.99
GRID_STEP = 0.05
# Number of local search rounds after the grid search. Each halves the step around the best (alpha, beta) so far.
REFINEMENTS = 6


def fit_garch(candles: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit `alpha` and `beta` to each security's usable returns by maximum likelihood and forecast next-day volatility.

    The likelihood of a short history has several local maxima, so a full grid search runs before local refinement.
    """
    returns = col("values")
    histories = collect_histories(candles, "usable_return").filter(
        (size(returns) >= min_observations) & exists(returns, lambda value: value != 0)
    )
    return histories.mapInArrow(_fit_batches, FITS_SCHEMA)


def _build_parameter_grid(values: np.ndarray) -> np.ndarray:
    """Return all (alpha, beta) combinations of `values` as an array of shape (2, 1, num_pairs)."""
    return np.stack(np.meshgrid(values, values)).reshape(2, 1, -1)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grid = _build_parameter_grid(np.arange(round(1 / GRID_STEP)) * GRID_STEP)
    grid = grid[:, :, grid.sum(axis=(0, 1)) <= MAX_PERSISTENCE]
    for returns in map(Histories.of, batches):
        variance = np.bincount(returns.owners, returns.values**2) / returns.lengths
        best_params, log_likelihood, next_variance = _select_best_parameters(
            returns, variance, np.repeat(grid, len(returns), axis=1)
        )
        for refinement in range(1, REFINEMENTS + 1):
            local_grid = best_params + _build_parameter_grid(
                np.array([0, -1, 1, -2, 2]) * GRID_STEP / 2**refinement
            )
            is_feasible = (local_grid.min(axis=0) >= 0) & (
                local_grid.sum(axis=0) <= MAX_PERSISTENCE
            )
            best_params, log_likelihood, next_variance = _select_best_parameters(
                returns, variance, np.where(is_feasible, local_grid, best_params)
            )
        alpha, beta = best_params[:, :, 0]
        fit_arrays = [
            returns.lengths.astype(np.int64),
            variance,
            alpha,
            beta,
            log_likelihood,
            np.sqrt(next_variance),
        ]
        yield pa.record_batch([returns.isins, *fit_arrays], FITS_SCHEMA.names)


def _select_best_parameters(
    returns: Histories, long_run_variance: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each security's best (alpha, beta) among `candidates`, with its log-likelihood and next-day variance."""
    alpha, beta = candidates
    omega = (1 - alpha - beta) * long_run_variance[:, None]
    variance = np.repeat(long_run_variance[:, None], alpha.shape[1], axis=1)
    deviance = np.zeros_like(variance)
    for rows, positions in returns.steps():
        squared_returns = returns.values[positions, None] ** 2
        current_variance = variance[rows]
        deviance[rows] += (
            np.log(2 * np.pi * current_variance) + squared_returns / current_variance
        )
        variance[rows] = (
            omega[rows] + alpha[rows] * squared_returns + beta[rows] * current_variance
        )
    rows = np.arange(len(returns))
    best_indices = deviance.argmin(axis=1)
    return (
        candidates[:, rows, best_indices, None],
        -0.5 * deviance[rows, best_indices],
        variance[rows, best_indices],
    )
