"""Shared utilities for the water level models: lag features and linear models persisted as plain tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwell.operators.hourly import HourlyPageLayout
from stillwell.operators.rows import with_columns_evaluated_once
from stillwell.sources.sinks import read_or_empty, write_table

# Summation order across partitions is nondeterministic, so weights are rounded to make refits reproducible.
_DECIMALS = 6
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature column. Scoring is a column expression, so it uses Spark codegen."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        fitted = estimator.fit(
            examples.withColumn("features", array_to_vector(F.array(*features)))
        )
        weights = {
            name: round(float(weight), _DECIMALS)
            for name, weight in zip(features, fitted.coefficients)
        }
        return cls(weights, round(fitted.intercept, _DECIMALS))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        weights = dict(
            read_or_empty(spark, path, "feature STRING, weight DOUBLE").collect()
        )
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {**self.weights, _INTERCEPT: self.intercept}
        weight_map = F.map_from_arrays(
            F.lit(list(terms)), F.lit([float(weight) for weight in terms.values()])
        )
        write_table(
            spark.range(1, numPartitions=1).select(
                F.explode(weight_map).alias("feature", "weight")
            ),
            path,
        )

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )


def date_to_epoch_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


def with_recent_steps(
    df: DataFrame, layout: HourlyPageLayout, value_column: str, count: int
) -> DataFrame:
    """Add `step0`, `step1`, ... to unpacked pages, where `stepN` is the hourly change lagged by N hours.

    Single-hour gaps are interpolated. Steps that still can't be computed default to 0.
    """

    def step_at_lag(lag: int) -> Column:
        spans = [(-lag, 1), (-lag, 2), *([(1 - lag, 2)] if lag else [])]
        slopes = (
            (layout.at(value_column, end) - layout.at(value_column, end - hours))
            / hours
            for end, hours in spans
        )
        return F.coalesce(*slopes, F.lit(0.0))

    return with_columns_evaluated_once(
        df, **{f"step{lag}": clamp(step_at_lag(lag), -1e6, 1e6) for lag in range(count)}
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def median_step(start_lag: int) -> Column:
    """Return the median of three consecutive steps starting at `step<start_lag>`, which is robust to a single spike."""
    a, b, c = (f"step{start_lag + offset}" for offset in range(3))
    return F.expr(f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c}))")
