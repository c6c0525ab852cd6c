"""Queries that fit models to the clean bars. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barmill.dataset import Dataset
from barmill.models import (
    anomalies,
    classifier,
    clusters,
    correlation,
    factors,
    garch,
    similarity,
    volume,
)


def most_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's top three peers by daily return correlation, using an exact search."""
    return correlation.find_correlated_peers(Dataset(spark, data_dir).candles())


def similar_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's ten approximate nearest neighbours by return history."""
    return similarity.find_similar_peers(Dataset(spark, data_dir).candles())


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common daily factors that best explain the securities' returns."""
    return factors.compute_common_factors(Dataset(spark, data_dir).candles())


def security_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into five groups by trading frequency, volume and volatility."""
    return clusters.cluster_securities(
        clusters.build_trading_features(Dataset(spark, data_dir).candles())
    )


def security_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's stated type and the type predicted from its trading behaviour."""
    return classifier.predict_types(
        classifier.build_labeled_features(Dataset(spark, data_dir).clean())
    )


def expected_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's expected daily volume from its typical volume and that day's market activity."""
    return volume.fit_expected_volumes(Dataset(spark, data_dir).candles())


def next_day_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each security's volume on its next trading day with a model trained on earlier months."""
    return volume.forecast_volumes(Dataset(spark, data_dir).candles())


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each security's daily returns and forecast next-day volatility."""
    return garch.fit_garch(Dataset(spark, data_dir).candles())


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per security and day from price path, volume and timing."""
    return anomalies.score_days(Dataset(spark, data_dir).clean())
