"""Forecast each station's hourly water level three hours ahead.

All stations share one autoregressive model. It uses level differences, so it is independent of the
gauge datum, and minimizes absolute error, so it is robust to spikes and sentinel values.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwell.functions.clock import from_epoch_hour
from stillwell.functions.levels import is_finite
from stillwell.models.linear import (
    LinearModel,
    clamp,
    date_to_epoch_hour,
    median_step,
    with_recent_steps,
)
from stillwell.operators.hourly import HourlyPageLayout
from stillwell.schemas import SERIES_KEY

HOURS_AHEAD = 3
FEATURES = (
    "trend",
    "rising_trend",
    "older_trend",
    "trend_change",
    "small_turn",
    "large_turn",
    "last_turn",
)
_HOUR_PAGES = HourlyPageLayout(before=8, after=HOURS_AHEAD)
# Largest plausible jump in a river's hourly change, in centimetres. Any excess is treated as sensor error.
_MAX_PLAUSIBLE_JUMP = 50
_IRLS_ITERATIONS = 3
# Fallback when there is no training data: extrapolate the current trend over half the forecast horizon.
_DEFAULT_MODEL = LinearModel({"trend": HOURS_AHEAD / 2})


def build_forecast_examples(hourly: DataFrame) -> DataFrame:
    """Build one example per series and hour with `level`, despiked `base`, `FEATURES` and the target `actual_level`."""
    df = with_recent_steps(
        _HOUR_PAGES.unpack(_HOUR_PAGES.pack(hourly, "level"), "level"),
        _HOUR_PAGES,
        "level",
        count=7,
    )
    step, trend = F.col("step0"), median_step(0)
    jump = step - median_step(1)
    columns = {
        "level": _HOUR_PAGES.at("level"),
        "base": _HOUR_PAGES.at("level")
        - jump
        + clamp(jump, -_MAX_PLAUSIBLE_JUMP, _MAX_PLAUSIBLE_JUMP),
        "actual_level": _HOUR_PAGES.at("level", HOURS_AHEAD),
        "trend": clamp(trend, -100, 100),
        "rising_trend": clamp(trend, 0, 100),
        "older_trend": clamp(median_step(4), -20, 20),
        "trend_change": clamp(trend - median_step(2), -10, 10),
        "small_turn": clamp(step - trend, -10, 10),
        "large_turn": clamp(step - trend, -40, 40),
        "last_turn": clamp(step - F.col("step1"), -5, 5),
    }
    return df.withColumns(columns).select(*SERIES_KEY, "hour", *columns)


def train_forecast(examples: DataFrame, before: date) -> LinearModel:
    """Fit by iteratively reweighted least squares on examples whose target hour precedes the `before` date."""
    is_trainable = (
        F.col("hour") + HOURS_AHEAD < date_to_epoch_hour(before)
    ) & is_finite(F.col("actual_level") - F.col("base"))
    train_df = examples.filter(is_trainable).withColumn(
        "label", clamp(F.col("actual_level") - F.col("base"), -1e6, 1e6)
    )
    model = _DEFAULT_MODEL
    if train_df.filter("label != 0").isEmpty():
        return model
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, regParam=0.01, weightCol="weight"
    )
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / F.greatest(F.abs(F.col("label") - model.score()), F.lit(2.0))
        model = LinearModel.fit(
            estimator, train_df.withColumn("weight", weight), FEATURES
        )
    return model


def forecast(examples: DataFrame, model: LinearModel, since: date) -> DataFrame:
    """Return `current_level`, `actual_level` and `forecast_level` for each series and hour on or after `since`."""
    predicted = F.col("base") + model.score()
    return examples.filter(F.col("hour") >= date_to_epoch_hour(since)).select(
        *SERIES_KEY,
        from_epoch_hour(F.col("hour")).alias("hour_start"),
        F.col("level").alias("current_level"),
        "actual_level",
        F.when(is_finite(predicted), predicted).otherwise(0.0).alias("forecast_level"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecasts and of a persistence (no-change) baseline."""

    def mean_absolute_error(prediction_column: str) -> Column:
        return F.avg(F.abs(F.col(prediction_column) - F.col("actual_level")))

    return forecasts.agg(
        F.count("actual_level").alias("n_checked"),
        mean_absolute_error("forecast_level").alias("forecast_error"),
        mean_absolute_error("current_level").alias("no_change_error"),
    )
