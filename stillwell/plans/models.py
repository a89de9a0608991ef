"""Jobs that train, save and apply the models. Each writes its `model`, plus a `report` if it has a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillwell.models import anomalies, forecast, onset, regimes
from stillwell.operators.hourly import compute_autocorrelations, aggregate_hourly_levels
from stillwell.operators.series import build_level_series
from stillwell.scratch import checkpoint, new_scratch_path, temporary_tables
from stillwell.sources.sinks import write_table
from stillwell.sources.sized_jobs import with_input_sizing
from stillwell.sources.tables import read_table

# Models are trained on points before this date, and applied and evaluated on points on or after it.
HOLDOUT_START = date(2024, 10, 21)


def forecast_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Forecast each station's hourly level three hours ahead and return the forecasts with the actual levels."""
    output = output or new_scratch_path(spark, "forecast")
    examples = checkpoint(
        forecast.build_forecast_examples(_load_hourly_levels(spark, data_dir))
    )
    model = forecast.train_forecast(examples, before=holdout_start)
    model.save(spark, f"{output}/model")
    forecasts = forecast.forecast(examples, model, since=holdout_start)
    write_table(forecast.evaluate_forecasts(forecasts), f"{output}/report")
    return forecasts


def predict_warning_onset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that a station below its first warning level reaches it within six hours."""
    output = output or new_scratch_path(spark, "onset")
    examples = checkpoint(
        onset.build_onset_examples(
            build_level_series(read_table(spark, data_dir, "point_log"), "level1")
        )
    )
    model = onset.train_onset(examples, before=holdout_start)
    model.save(spark, f"{output}/model")
    predictions = onset.predict_onset(examples, model, since=holdout_start)
    write_table(onset.evaluate_onset(predictions), f"{output}/report")
    return predictions


def cluster_station_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster stations into four regimes, such as tidal, flashy or slow, so that checks can be tuned per cluster."""
    output = output or new_scratch_path(spark, "regimes")
    autocorrelations = checkpoint(
        compute_autocorrelations(_load_hourly_levels(spark, data_dir), regimes.LAGS)
    )
    centroids = regimes.fit_centroids(autocorrelations)
    write_table(regimes.centroids_to_df(spark, centroids), f"{output}/model")
    return regimes.with_regime(autocorrelations, centroids)


@with_input_sizing("point_log")
def score_sensor_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each reading to distinguish sensor faults from real water level changes."""
    output = output or new_scratch_path(spark, "anomalies")
    with temporary_tables(spark) as materialize:
        series = materialize(
            build_level_series(read_table(spark, data_dir, "point_log"), "lon", "lat")
        )
        points = materialize(anomalies.with_context(series))
        profiles = write_table(anomalies.fit_profiles(points), f"{output}/model")
        return write_table(
            anomalies.score_points(points, profiles), new_scratch_path(spark, "scores")
        )


def _load_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_hourly_levels(
        build_level_series(read_table(spark, data_dir, "point_log"))
    )
