"""Predict security types from trading behaviour to impute missing types and flag likely mislabelled ones."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    least,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    substring,
    when,
)

from barmill.functions.prices import relative_change
from barmill.operators.calendar import security_history_window
from barmill.operators.ranking import first_per_group
from barmill.series.candles import MAX_USABLE_RETURN, with_minute
from barmill.storage import materialize

MIN_DAYS = 10
# The last character of an ISIN is its check digit, which gives a uniform, deterministic split.
HOLDOUT_DIGITS = ("0", "1", "2")
# Bar ranges above this limit are treated as bad ticks and clipped.
MAX_BAR_RANGE = 0.05


def build_labeled_features(clean_bars: DataFrame) -> DataFrame:
    """Return the `behaviour` feature array and most frequent `known_type` per security with at least `MIN_DAYS` days.

    The features are derived from prices, volumes, dates and times only.
    """
    daily_by_type = materialize(_aggregate_by_day_and_type(clean_bars))
    type_counts = (
        daily_by_type.dropna(subset="securitytype")
        .groupBy("isin", "securitytype")
        .agg(F.sum("bars").alias("bars"))
    )
    labels = first_per_group(type_counts, ["isin"], [desc("bars"), "securitytype"])
    return _build_behaviour_features(daily_by_type).join(
        labels.select("isin", col("securitytype").alias("known_type")), "isin", "left"
    )


def _bar_features() -> dict[str, Column]:
    bar_range = least(
        relative_change(col("maxprice"), col("minprice")), lit(MAX_BAR_RANGE)
    )
    log_volume = log1p("tradedvolume")
    return {
        "bar_range": bar_range,
        "is_flat": (bar_range == 0).cast("double"),
        "log_volume": log_volume,
        "squared_log_volume": log_volume * log_volume,
        "log_turnover": log_volume + log("endprice"),
    }


def _aggregate_by_day_and_type(clean_bars: DataFrame) -> DataFrame:
    """Aggregate bars by security, day and reported type. This is the only scan of the bars."""
    return (
        with_minute(clean_bars)
        .groupBy("isin", "trade_date", "securitytype")
        .agg(
            count("*").alias("bars"),
            F.max("minute").alias("last_minute"),
            max_by("endprice", "minute").alias("close"),
            *[F.sum(feature).alias(name) for name, feature in _bar_features().items()],
        )
    )


def _build_behaviour_features(daily_by_type: DataFrame) -> DataFrame:
    feature_names = list(_bar_features())
    daily_totals = (
        daily_by_type.repartition("isin")
        .groupBy("isin", "trade_date")
        .agg(
            max_by("close", "last_minute").alias("close"),
            *[F.sum(name).alias(name) for name in ["bars", *feature_names]],
        )
    )
    daily_return = relative_change(
        col("close"), lag("close").over(security_history_window())
    )
    bar_means = {name: F.sum(name) / F.sum("bars") for name in feature_names}
    features = [
        bar_means["bar_range"],
        bar_means["is_flat"],
        bar_means["log_turnover"],
        bar_means["squared_log_volume"] - bar_means["log_volume"] ** 2,
        coalesce(stddev_pop("change"), lit(0.0)),
        avg("bars"),
    ]
    return (
        daily_totals.withColumn(
            "change", when(F.abs(daily_return) <= MAX_USABLE_RETURN, daily_return)
        )
        .groupBy("isin")
        .agg(array(*features).alias("behaviour"), count("*").alias("days"))
        .filter(col("days") >= MIN_DAYS)
        .drop("days")
    )


def predict_types(
    securities: DataFrame, num_trees: int = 40, max_depth: int = 5
) -> DataFrame:
    """Assign a `row_role` and a random forest's `predicted_type` to each row from `build_labeled_features`.

    The model is fitted on the `train` rows only. The `holdout` rows can be used to estimate its accuracy on the
    `unlabelled` rows.
    """
    split = (
        when(col("known_type").isNull(), "unlabelled")
        .when(substring("isin", -1, 1).isin(*HOLDOUT_DIGITS), "holdout")
        .otherwise("train")
    )
    securities = materialize(securities.withColumn("row_role", split)).withColumn(
        "features", array_to_vector("behaviour")
    )
    train = securities.filter(col("row_role") == "train")
    classes = sorted(
        row.known_type for row in train.select("known_type").distinct().collect()
    )
    if len(classes) < 2:
        predictions = securities.withColumn(
            "predicted_type", lit(classes[0] if classes else None).cast("string")
        )
    else:
        label = (array_position(lit(classes), col("known_type")) - 1).cast("double")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        labelled = train.select(
            "features", label.alias("label", metadata=label_metadata)
        )
        # Disable bootstrap sampling so that the model doesn't depend on row order.
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, bootstrap=False, seed=0
        ).fit(labelled)
        predicted_type = get(lit(classes), col("prediction").cast("int"))
        predictions = model.transform(securities).withColumn(
            "predicted_type", predicted_type
        )
    return predictions.select("isin", "known_type", "row_role", "predicted_type")
