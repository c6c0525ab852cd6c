"""Daily volume models: a fixed-effects fit of expected volume and a next-day forecast."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    lag,
    log,
    log1p,
    row_number,
    sqrt,
    unix_date,
)

from barmill.frames import local_frame
from barmill.models.moments import compute_moments, weighted_sum
from barmill.models.profiles import compute_gram_matrix
from barmill.operators.calendar import security_history_window
from barmill.schema import DATE, DOUBLE, columns
from barmill.series.histories import collect_histories
from barmill.storage import materialize

# The fit has converged when no day's mean log-volume residual exceeds this in magnitude.
TOLERANCE = 1e-11

FORECAST_FROM = date(2022, 4, 1)
MIN_EARLIER_DAYS = 5
# Ridge penalty on the forecast weights, expressed as a number of zero-effect pseudo-observations.
RIDGE_ROWS = 10


def fit_expected_volumes(candles: DataFrame) -> DataFrame:
    """Fit log volume with security and day fixed effects, using exact least squares.

    Given the day effects, each security effect is a mean over that security's rows. Substituting it leaves one
    equation per trading day, regardless of the number of securities.
    """
    security_window = Window.partitionBy("isin")
    log_volume = log("volume")
    observations = materialize(
        candles.filter(col("volume") > 0).select(
            "isin",
            "trade_date",
            "volume",
            (log_volume - avg(log_volume).over(security_window)).alias("deviation"),
            (1 / sqrt(count("*").over(security_window))).alias("weight"),
        )
    )
    # Small enough to broadcast: one row per trading day.
    day_effects = broadcast(
        local_frame(
            candles.sparkSession,
            _fit_day_effects(observations),
            columns(trade_date=DATE, day_effect=DOUBLE),
        )
    )
    expected_volume = exp(
        avg(log_volume - col("day_effect")).over(security_window) + col("day_effect")
    )
    return (
        observations.join(day_effects, "trade_date")
        .select(
            "isin", "trade_date", "volume", expected_volume.alias("expected_volume")
        )
        .withColumn("volume_ratio", col("volume") / col("expected_volume"))
    )


def _fit_day_effects(observations: DataFrame) -> list[tuple[date, float]]:
    daily_totals = sorted(
        observations.groupBy(unix_date("trade_date"))
        .agg(count("*"), F.sum("deviation"))
        .collect()
    )
    if not daily_totals:
        return []
    calendar, security_counts, deviation_sums = map(np.array, zip(*daily_totals))
    day_effects = _solve_conjugate_gradient(
        np.diag(security_counts)
        - compute_gram_matrix(collect_histories(observations, "weight"), calendar),
        deviation_sums,
        security_counts,
    )
    return list(zip(calendar.astype("datetime64[D]").tolist(), day_effects))


def _solve_conjugate_gradient(
    matrix: np.ndarray, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve `matrix @ x = rhs` by preconditioned conjugate gradients. If the system is singular, return any solution."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    for _ in range(100 + 10 * len(rhs)):
        if np.abs(residual / preconditioner).max() <= TOLERANCE:
            return solution
        matvec = matrix @ direction
        rho = residual @ (residual / preconditioner)
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            residual / preconditioner
            + direction * (residual @ (residual / preconditioner)) / rho
        )
    raise ArithmeticError("The day effects of the volume fit didn't converge.")


def forecast_volumes(
    candles: DataFrame, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast daily log volume from `forecast_from` onward, using a model trained on earlier dates.

    The baseline is the security's trailing 20-day mean. A ridge regression corrects it using the deviations of
    the 1-day, 5-day and expanding means from that baseline. All features use earlier days only.
    """
    history_window = security_history_window()
    log_volume = log1p("volume")

    def trailing_mean(num_days: int | None, value: Column = log_volume) -> Column:
        return avg(value).over(
            history_window.rowsBetween(
                -num_days if num_days else Window.unboundedPreceding, -1
            )
        )

    baseline = trailing_mean(20)
    log_bar_count = log("bars")
    features = {
        "last_day": trailing_mean(1) - baseline,
        "last_week": trailing_mean(5) - baseline,
        "whole_past": trailing_mean(None) - baseline,
        "last_activity": trailing_mean(1, log_bar_count)
        - trailing_mean(20, log_bar_count),
    }
    examples = materialize(
        candles.select(
            "isin",
            "trade_date",
            log_volume.alias("actual_log_volume"),
            lag(log_volume).over(history_window).alias("naive_log_volume"),
            baseline.alias("level"),
            (log_volume - baseline).alias("surprise"),
            *[feature.alias(name) for name, feature in features.items()],
            row_number().over(history_window).alias("day_no"),
        ).filter(col("day_no") > MIN_EARLIER_DAYS)
    )

    is_training = col("trade_date") < forecast_from
    moments = compute_moments(examples.filter(is_training), [*features, "surprise"])
    scatter = moments.covariance * moments.count
    weights = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_ROWS * np.eye(len(features)), scatter[:-1, -1]
    )
    correction = weighted_sum(
        list(features), weights, moments.mean[-1] - weights @ moments.mean[:-1]
    )
    predicted = (col("level") + correction).alias("predicted_log_volume")
    return examples.filter(~is_training).select(
        "isin", "trade_date", "actual_log_volume", "naive_log_volume", predicted
    )
