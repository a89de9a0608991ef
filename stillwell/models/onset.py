"""Predict the probability that a station below its first warning level reaches it within six hours."""

import math
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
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
from stillwell.operators.hourly import HourlyPageLayout, aggregate_hourly_levels
from stillwell.schemas import SERIES_KEY

HOURS_AHEAD = 6
FEATURES = (
    "log_headroom",
    "pace",
    "rising_pace",
    "steady_pace",
    "turn",
    "reach",
    "sustained_reach",
)
_HOUR_PAGES = HourlyPageLayout(before=4, after=HOURS_AHEAD)


def build_onset_examples(series: DataFrame) -> DataFrame:
    """Build an example with `FEATURES` and the label `reached` for each hour whose last point is below `level1`.

    `series` must have a `level1` column. Hours with no readings in the following six hours are dropped.
    """
    last_point_aggs = (
        F.max_by(name, "record_time").alias(name) for name in ("measurement", "level1")
    )
    hourly = aggregate_hourly_levels(
        series, *last_point_aggs, F.max("measurement").alias("peak")
    )
    unpacked = _HOUR_PAGES.unpack(
        _HOUR_PAGES.pack(hourly, "measurement", "level1", "peak"), "level1"
    )
    future_peak = F.greatest(
        *(_HOUR_PAGES.at("peak", hours) for hours in range(1, HOURS_AHEAD + 1))
    )
    outcome_columns = {
        "measurement": _HOUR_PAGES.at("measurement"),
        "level1": _HOUR_PAGES.at("level1"),
        "reached": future_peak >= _HOUR_PAGES.at("level1"),
    }
    examples = (
        with_recent_steps(unpacked, _HOUR_PAGES, "measurement", count=3)
        .withColumns(outcome_columns)
        .filter(
            is_finite("level1")
            & (F.col("measurement") < F.col("level1"))
            & F.isnotnull("reached")
        )
    )

    headroom = clamp(F.col("level1") - F.col("measurement"), 0, 1e6)
    step, prev_step = F.col("step0"), F.col("step1")
    features = {
        "log_headroom": F.log1p(headroom),
        "pace": F.asinh(step / 5),
        "rising_pace": F.asinh(F.greatest(step, F.lit(0.0)) / 5),
        "steady_pace": F.asinh(median_step(0) / 5),
        "turn": F.asinh((step - prev_step) / 5),
        # Projected rise over the horizon at the current rate, as a fraction of the headroom.
        "reach": clamp(HOURS_AHEAD * step / (headroom + 1), 0, 2),
        "sustained_reach": clamp(
            HOURS_AHEAD * F.least(step, prev_step) / (headroom + 1), 0, 2
        ),
    }
    return examples.withColumns(features).select(
        *SERIES_KEY, "hour", "measurement", "level1", "reached", *features
    )


def train_onset(examples: DataFrame, before: date) -> LinearModel:
    """Fit a logistic regression on examples whose entire six-hour label window precedes the `before` date."""
    train_df = examples.filter(F.col("hour") + HOURS_AHEAD < date_to_epoch_hour(before))
    n_positive, n_negative = train_df.agg(
        F.count_if("reached"), F.count_if(~F.col("reached"))
    ).first()
    if not (n_positive and n_negative):
        return LinearModel({}, math.log((n_positive + 1) / (n_negative + 1)))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=12, tol=1e-3
    )
    return LinearModel.fit(
        estimator,
        train_df.withColumn("label", F.col("reached").cast("double")),
        FEATURES,
    )


def predict_onset(examples: DataFrame, model: LinearModel, since: date) -> DataFrame:
    """Return the examples on or after `since` with their predicted `probability`."""
    return examples.filter(F.col("hour") >= date_to_epoch_hour(since)).select(
        *SERIES_KEY,
        from_epoch_hour(F.col("hour")).alias("hour_start"),
        "measurement",
        "level1",
        "reached",
        (1 / (1 + F.exp(-model.score()))).alias("probability"),
    )


def evaluate_onset(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the model and of a baseline that ranks by distance to the warning level."""

    def compute_auc(score_expr: str) -> float:
        scored = predictions.selectExpr(
            f"double({score_expr}) AS rawPrediction", "double(reached) AS label"
        )
        return BinaryClassificationEvaluator().evaluate(scored)

    has_both_classes = F.bool_or("reached") & ~F.bool_and("reached")
    return predictions.agg(
        F.count("*").alias("n_cases"),
        F.count_if("reached").alias("n_reached"),
        F.when(has_both_classes, compute_auc("probability")).alias("model_auc"),
        F.when(has_both_classes, compute_auc("measurement - level1")).alias(
            "headroom_auc"
        ),
    )
