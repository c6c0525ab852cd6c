"""Extract common factors from daily security returns."""

import numpy as np
from pyspark.sql import DataFrame

from barmill.frames import empty_frame, local_frame
from barmill.models.profiles import (
    collect_calendar,
    compute_gram_matrix,
    build_return_profiles,
)
from barmill.schema import DATE, DOUBLE, INT, columns
from barmill.storage import materialize

FACTORS_SCHEMA = columns(
    factor_no=INT, trade_date=DATE, score=DOUBLE, explained_share=DOUBLE
)

# Explained variance ratios below this are treated as floating-point error.
ZERO_TOLERANCE = 1e-11


def compute_common_factors(candles: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the top `num_factors` orthogonal daily factors and their explained variance ratios.

    The factors are the leading eigenvectors of the return profiles' Gram matrix. Each has unit norm, and its
    largest-magnitude entry is positive. Factors that explain no variance are omitted.
    """
    profiles = materialize(build_return_profiles(candles))
    num_securities = profiles.count()
    if not num_securities:
        return empty_frame(candles.sparkSession, FACTORS_SCHEMA)
    calendar = collect_calendar(profiles)
    variance_ratios, factors = np.linalg.eigh(
        compute_gram_matrix(profiles, calendar) / num_securities
    )
    variance_ratios, factors = (
        variance_ratios[::-1][:num_factors],
        factors[:, ::-1][:, :num_factors],
    )

    dates = calendar.astype("datetime64[D]").tolist()
    rows = [
        (factor_no, trade_date, score, variance_ratio)
        for factor_no, (variance_ratio, factor) in enumerate(
            zip(variance_ratios, factors.T), start=1
        )
        if variance_ratio > ZERO_TOLERANCE
        for trade_date, score in zip(
            dates, factor * np.sign(factor[np.abs(factor).argmax()])
        )
    ]
    return local_frame(candles.sparkSession, rows, FACTORS_SCHEMA)
