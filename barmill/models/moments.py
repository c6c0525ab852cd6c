"""Means and covariances of a few feature columns, computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit


@dataclass(frozen=True)
class Moments:
    """Sample size, mean vector and population covariance matrix. All are zero for an empty sample."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, column_names: Sequence[str]) -> Moments:
    """Compute the moments of the given columns, which must not contain nulls."""
    upper_indices = np.triu_indices(len(column_names))
    count, means, upper_covariances = df.agg(
        F.count("*"),
        array(*map(avg, column_names)),
        array(
            *[
                covar_pop(column_names[i], column_names[j])
                for i, j in zip(*upper_indices)
            ]
        ),
    ).first()
    covariance = np.zeros((len(column_names), len(column_names)))
    if not count:
        return Moments(0, np.zeros(len(column_names)), covariance)
    covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
    return Moments(count, np.array(means), covariance)


def weighted_sum(
    column_names: Sequence[str], weights: np.ndarray, intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the given columns plus `intercept`."""
    return sum(
        (col(name) * float(weight) for name, weight in zip(column_names, weights)),
        lit(float(intercept)),
    )
