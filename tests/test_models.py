"""Test fitted models against exact solutions, holdout data and injected anomalies."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from barmill.cli import named_queries
from barmill.frames import local_frame
from barmill.models import queries
from barmill.models.anomalies import score_days
from barmill.models.classifier import build_labeled_features, predict_types
from barmill.models.clusters import FEATURES, cluster_securities
from barmill.models.garch import fit_garch
from barmill.models.volume import fit_expected_volumes, forecast_volumes
from barmill.schema import DOUBLE, STRING, columns
from tests.builders import bar, candles, make_daily_bars, day, make_df, isin, rows
from tests.compare import assert_same_rows, run_reference_sql
from tests.odd_tables import write_edge_case_tables


def to_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


@pytest.fixture(scope="module")
def daily(data_dir):
    return run_reference_sql(data_dir, "daily_ohlcv").sort_values(
        ["isin", "trade_date"], ignore_index=True
    )


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if hasattr(queries, name)]
)
def test_models_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert (
        rows(
            getattr(queries, name)(
                spark, write_edge_case_tables(tmp_path, with_rows=False)
            )
        )
        == []
    )


def assert_least_squares(fitted: pd.DataFrame):
    design_matrix = pd.get_dummies(
        fitted[["isin", "trade_date"]], dtype=float
    ).to_numpy()
    effects = np.linalg.lstsq(design_matrix, np.log(fitted.volume))[0]
    np.testing.assert_allclose(
        fitted.expected_volume, np.exp(design_matrix @ effects), rtol=1e-7
    )
    np.testing.assert_allclose(
        fitted.volume_ratio, fitted.volume / fitted.expected_volume
    )


def test_expected_volumes_match_least_squares_fit(spark, data_dir, daily):
    fitted = to_pandas(
        queries.expected_volume_fit(spark, data_dir), "isin", "trade_date"
    )
    assert list(fitted.volume) == list(daily.volume[daily.volume > 0])
    assert_least_squares(fitted)


@pytest.mark.parametrize("links", [60, 3])
def test_expected_volumes_are_exact_for_sparsely_connected_and_disconnected_securities(
    spark, links
):
    rng = np.random.default_rng(8)
    bars = make_daily_bars("apart", [1, 1], [5, 0], first="12-01")
    for i in range(links):
        bars += make_daily_bars(
            isin(i), [None] * i + [1] * 3, rng.integers(1, 10**6, i + 3)
        )
    assert_least_squares(to_pandas(fit_expected_volumes(candles(spark, bars)), "isin"))


def test_forecasts_outperform_naive_baseline_on_holdout_days(spark, data_dir, daily):
    forecasts = to_pandas(
        queries.next_day_volume_forecast(spark, data_dir), "isin", "trade_date"
    )
    by_security = daily.groupby("isin")
    is_forecast = (by_security.cumcount() >= 5) & (daily.trade_date >= date(2022, 4, 1))
    np.testing.assert_allclose(
        forecasts.actual_log_volume, np.log1p(daily.volume[is_forecast])
    )
    np.testing.assert_allclose(
        forecasts.naive_log_volume, np.log1p(by_security.volume.shift()[is_forecast])
    )
    model_error = np.linalg.norm(
        forecasts.predicted_log_volume - forecasts.actual_log_volume
    )
    assert model_error <= 0.95 * np.linalg.norm(
        forecasts.naive_log_volume - forecasts.actual_log_volume
    )


@pytest.mark.parametrize(
    "forecast_from", ["01-03", "01-25"], ids=["untrained", "trained"]
)
def test_forecasts_have_no_lookahead_bias(spark, forecast_from):
    volumes = np.random.default_rng(9).integers(0, 1000, (4, 30))

    def forecast_through_january_28(volumes):
        bars = [
            row
            for i, history in enumerate(volumes)
            for row in make_daily_bars(isin(i), [1] * 30, history)
        ]
        forecasts_df = forecast_volumes(candles(spark, bars), day(forecast_from))
        return (
            forecasts_df.where("trade_date <= DATE '2022-01-28'")
            .drop("actual_log_volume")
            .toArrow()
        )

    baseline = forecast_through_january_28(volumes)
    assert np.isfinite(baseline["predicted_log_volume"]).all() and len(baseline)
    volumes[:, 25:] *= 50
    assert_same_rows(forecast_through_january_28(volumes), baseline)


def reference_garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and next-step volatility; `alpha` and `beta` may be arrays."""
    variance = long_run_variance = np.mean(returns**2)
    log_likelihood = 0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * math.pi * variance) + value**2 / variance
        )
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, data_dir, daily
):
    fits = {
        row["isin"]: row for row in queries.garch_volatility(spark, data_dir).collect()
    }
    grid = np.array(
        [(alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)]
    ).T
    for security, history in daily.groupby("isin"):
        returns = history.usable_return.dropna().to_numpy()
        if len(returns) >= 30 and returns.any():
            fit = fits.pop(security)
            assert (fit.observations, fit.long_run_variance) == (
                len(returns),
                pytest.approx(np.mean(returns**2)),
            )
            assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.99
            expected = reference_garch(returns, fit.alpha, fit.beta)
            assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(expected)
            assert fit.log_likelihood >= reference_garch(returns, *grid)[0].max() - 1e-9
    assert not fits


def test_garch_recovers_parameters_from_long_history(spark):
    returns, variance = [], 1e-4
    for shock in np.random.default_rng(3).normal(size=4000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.05 * 1e-4 + 0.12 * returns[-1] ** 2 + 0.83 * variance
    [fit] = fit_garch(
        candles(spark, make_daily_bars(isin(1), np.cumprod(1 + np.array(returns))))
    ).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.12, 0.83), abs=0.04)


def assert_cluster_quality(clustered: pd.DataFrame):
    points = clustered.sort_values(["activity", "isin"], ignore_index=True)
    scaled = (
        ((points[FEATURES] - points[FEATURES].mean()) / points[FEATURES].std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    labels = points.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(scaled)), labels]
    assert np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert sq_errors.sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(scaled, 5)
    )


def test_clusters_converge_and_are_no_worse_than_activity_quintiles(spark, sample_dir):
    clustered = to_pandas(queries.security_clusters(spark, sample_dir), "isin")
    daily = run_reference_sql(sample_dir, "daily_ohlcv")
    by_security = daily.assign(volume=np.log1p(daily.volume)).groupby("isin")
    features = [
        np.log(by_security.bars.mean()),
        by_security.volume.mean(),
        by_security.usable_return.std(ddof=0),
    ]
    expected = pd.concat(features, axis=1)[by_security.usable_return.count() >= 10]
    np.testing.assert_allclose(clustered[FEATURES], expected, atol=1e-12)
    assert_cluster_quality(clustered)


def make_features_df(spark, points):
    records = [(isin(i), *map(float, point)) for i, point in enumerate(points)]
    return local_frame(
        spark, records, columns(isin=STRING, **dict.fromkeys(FEATURES, DOUBLE))
    )


def test_clustering_handles_duplicate_points_and_is_independent_of_partitioning(spark):
    random_points = [
        (x, y, 2) for x, y in np.random.default_rng(6).uniform(1, 9, (25, 2))
    ]
    features_df = make_features_df(spark, [(0, 0, 2)] * 200 + random_points)
    clustered_df = cluster_securities(features_df)
    assert_cluster_quality(to_pandas(clustered_df, "isin"))
    assert_same_rows(cluster_securities(features_df.repartition(3)), clustered_df)


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    clustered_df = cluster_securities(
        make_features_df(spark, [(0.1, 1, 1)] * 7 + [(0.7, 1, 1)] * 6)
    )
    assert (
        len(set(rows(clustered_df, "activity", "cluster_no")))
        == len(set(rows(clustered_df, "cluster_no")))
        == 2
    )


def test_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = to_pandas(queries.security_type_classifier(spark, sample_dir), "isin")
    by_security = run_reference_sql(sample_dir, "clean_bars").groupby("isin")
    labels = by_security.securitytype.agg(
        lambda types: min(types.mode(), default="missing")
    )
    assert list(predictions.known_type.fillna("missing")) == list(
        labels[by_security.trade_date.nunique() >= 10]
    )
    train, holdout = (
        predictions[predictions.row_role == role] for role in ("train", "holdout")
    )
    baseline_error = (holdout.known_type != train.known_type.mode()[0]).mean()
    assert (
        holdout.known_type != holdout.predicted_type
    ).mean() <= 0.75 * baseline_error


def make_bars_with_security_types(get_security_type) -> list[dict]:
    """Build bars for 40 securities labeled by `get_security_type(i)`; odd-numbered ones have high volume."""
    return [
        row | {"securitytype": get_security_type(i)}
        for i in range(40)
        for row in make_daily_bars(
            isin(i), [50] * 10, [100 + i + 90_000 * (i % 2)] * 10
        )
    ]


def test_holdout_labels_do_not_leak_into_training(spark):
    def get_security_type(i):
        return (
            None
            if i == 39
            else "Leaked" if i % 10 < 3 else ["Common stock", "ETF"][i % 2]
        )

    predictions_df = predict_types(
        build_labeled_features(
            make_df(
                spark,
                make_bars_with_security_types(get_security_type)
                + make_daily_bars("short", [1] * 9),
            )
        )
    )
    assert rows(predictions_df, "isin", "row_role", "predicted_type") == [
        (
            isin(i),
            "unlabelled" if i == 39 else "holdout" if i % 10 < 3 else "train",
            ["Common stock", "ETF"][i % 2],
        )
        for i in range(40)
    ]


@pytest.mark.parametrize("only_type", ["ETF", None])
def test_classifier_handles_single_class_or_no_labels(spark, only_type):
    predictions_df = predict_types(
        build_labeled_features(
            make_df(spark, make_bars_with_security_types(lambda _: only_type))
        )
    )
    assert rows(predictions_df, "predicted_type") == [(only_type,)] * 40


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = np.random.default_rng(12)
    anomaly_date = day("01-23")
    bars = make_daily_bars("never moves", [10] * 40, [0] * 40) + make_daily_bars(
        "short history", [1, 50, 1]
    )
    for i, offset in np.ndindex(6, 40):
        trade_date = day("01-03") + timedelta(offset)
        anomaly_type = i if trade_date == anomaly_date else None
        for hour in range(18, 24) if anomaly_type == 2 else range(9, 15):
            price = 100 + rng.normal(0, 0.5)
            volume = int(rng.lognormal(6, 0.3) * (200 if anomaly_type == 0 else 1))
            high = price * (1.2 if anomaly_type == 1 else 1)
            bars.append(
                bar(
                    isin(i),
                    trade_date,
                    f"{hour:02}:00:00",
                    price,
                    volume,
                    maxprice=high,
                )
            )

    scored = to_pandas(score_days(make_df(spark, bars)), "score")
    assert len(scored) == 7 * 40 + 3 and np.isfinite(scored.score).all()
    assert 0.5 < scored.score.median() < 1.5
    top = scored.tail(5).sort_values("isin")
    assert list(top["isin"][3:]) == ["short history"] * 2
    top = top[:3]
    assert list(
        zip(top["isin"], top.trade_date, top.security_rank, top.main_reason)
    ) == [
        (isin(0), anomaly_date, 1, "volume"),
        (isin(1), anomaly_date, 1, "price_range"),
        (isin(2), anomaly_date, 1, "timing"),
    ]


def test_second_bar_of_thinly_traded_security_is_not_anomalous(spark):
    closes = 100 * np.exp(np.random.default_rng(1).normal(0, 0.02, 40).cumsum())
    second_bar = bar(isin(1), "01-23", "09:05:00", closes[20] * 1.02, volume=5)
    scored_df = score_days(
        make_df(spark, [*make_daily_bars(isin(1), closes), second_bar])
    )
    assert dict(rows(scored_df, "trade_date", "score"))[day("01-23")] < 3


def test_every_security_day_has_finite_score(spark, data_dir, daily):
    scored = to_pandas(
        queries.unusual_trading_days(spark, data_dir), "isin", "trade_date"
    )
    assert list(zip(scored["isin"], scored.trade_date)) == list(
        zip(daily["isin"], daily.trade_date)
    )
    assert np.isfinite(scored.score).all()


def test_short_history_is_scored_with_market_wide_dispersion(spark):
    stable_bars = make_daily_bars(isin(1), [100 + i % 2 for i in range(12)])
    scored_df = score_days(
        make_df(
            spark,
            [
                *stable_bars,
                *make_daily_bars(isin(2), [50, 50, 75]),
                *make_daily_bars(isin(3), [9]),
            ],
        )
    )
    assert scored_df.count() == 16
    top_row = scored_df.orderBy("score", ascending=False).first()
    assert (top_row["isin"], top_row["trade_date"].day, top_row["main_reason"]) == (
        isin(2),
        5,
        "overnight_gap",
    )
